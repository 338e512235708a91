"""Signed audit log, pseudonymisation and the privacy log.

Signatures are HMAC-SHA256 over a canonical compact JSON text. Signing and JSON string
quoting, which escapes non-ASCII text, are vectorised helpers; the rest is built in.
"""

from __future__ import annotations

import datetime as _dt
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import hmac_sha256_hex, json_or_null


def audit_message(logs: DataFrame) -> DataFrame:
    """The signed text: keys in sorted order, no spaces; details verbatim."""
    parts = [
        F.lit('{"action":'), json_or_null(F.col("action")),
        F.lit(',"actor":'), json_or_null(F.col("actor")),
        F.lit(',"details":'), F.coalesce(F.col("details"), F.lit("null")),
        F.lit(',"entity":'), json_or_null(F.col("entity")),
        F.lit(',"entity_id":'), json_or_null(F.col("entity_id")),
        F.lit(',"ip_address":'), json_or_null(F.col("ip_address")),
        F.lit(',"timestamp":'), json_or_null(F.col("ts_text")),
        F.lit("}"),
    ]
    return logs.withColumn("message", F.concat(*parts))


def sign_audit(logs: DataFrame, key: str) -> DataFrame:
    m = audit_message(logs)
    return m.withColumn("signature", hmac_sha256_hex(F.col("message"), key))


def audit_validity(logs: DataFrame, key: str) -> DataFrame:
    """Per row: the stored signature equals the recomputed one exactly (null is invalid)."""
    signed = audit_message(logs).withColumn("_expected", hmac_sha256_hex(F.col("message"), key))
    valid = F.coalesce(F.col("signature") == F.col("_expected"), F.lit(False))
    return signed.select("log_id", valid.alias("valid"))


def verify_audit(logs: DataFrame, key: str) -> DataFrame:
    return integrity(audit_validity(logs, key))


def integrity(validity: DataFrame) -> DataFrame:
    """Summary of rows (log_id, valid)."""
    return validity.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("valid").alias("valid_rows"),
        F.count_if(~F.col("valid")).alias("invalid_rows"),
        F.array_sort(F.collect_list(F.when(~F.col("valid"), F.col("log_id")))).alias("invalid_ids"),
    ).select(
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "invalid_ids",
        F.when(F.col("total_rows") > 0, F.round(100.0 * F.col("valid_rows") / F.col("total_rows"), 2)).otherwise(0.0).alias("integrity_pct"),
    )


def audit_format_check(logs: DataFrame) -> DataFrame:
    sig = F.col("signature")
    ok = sig.isNotNull() & (F.length(sig) == 64) & sig.rlike("^[0-9a-f]{64}$")
    return logs.select("log_id", F.coalesce(ok, F.lit(False)).alias("well_formed"))


def pseudonym(value, salt: str, field: str):
    """'ANON_' + 16 hex digits of SHA-256(value + salt + '-' + field); empty, null and
    already pseudonymised values stay as they are."""
    hashed = F.concat(F.lit("ANON_"), F.substring(F.sha2(F.concat(value, F.lit(f"{salt}-{field}")), 256), 1, 16))
    keep = value.isNull() | (value == "") | value.startswith("ANON_")
    return F.when(keep, value).otherwise(hashed)


def pseudonymise(raw: DataFrame, as_of: _dt.datetime, salt: str, days: int = 90) -> DataFrame:
    """Requests older than the cutoff get pseudonymous card.user_id and context.ip;
    other rows and fields are unchanged. Applying it twice equals applying it once."""
    if not salt:
        raise ValueError("a salt is required")
    old = F.coalesce(F.col("ts") < F.lit(as_of - _dt.timedelta(days=days)), F.lit(False))
    user = F.when(old, pseudonym(F.col("card.user_id"), salt, "user_id")).otherwise(F.col("card.user_id"))
    ip = F.when(old, pseudonym(F.col("context.ip"), salt, "ip")).otherwise(F.col("context.ip"))
    return raw.withColumn("card", F.col("card").withField("user_id", user)).withColumn("context", F.col("context").withField("ip", ip))


def pseudonymise_changes(raw: DataFrame, as_of: _dt.datetime, salt: str, days: int = 90) -> DataFrame:
    """Per request: the resulting card user id and context ip, and whether either changed."""
    if not salt:
        raise ValueError("a salt is required")
    return _changes(raw, as_of, salt, days)


def _changes(raw: DataFrame, as_of: _dt.datetime, salt: str, days: int) -> DataFrame:
    old = F.coalesce(F.col("ts") < F.lit(as_of - _dt.timedelta(days=days)), F.lit(False))
    u0, ip0 = F.col("card.user_id"), F.col("context.ip")
    u1 = F.when(old, pseudonym(u0, salt, "user_id")).otherwise(u0)
    ip1 = F.when(old, pseudonym(ip0, salt, "ip")).otherwise(ip0)
    return raw.select(
        "event_id",
        "tenant_id",
        "received_at",
        u1.alias("user_id"),
        ip1.alias("ip"),
        (~u0.eqNullSafe(u1) | ~ip0.eqNullSafe(ip1)).alias("changed"),
    )


def pseudonymise_dry_run(raw: DataFrame, as_of: _dt.datetime, salt: str, days: int = 90) -> DataFrame:
    c = _changes(raw, as_of, salt, days)
    return c.agg(F.count(F.lit(1)).alias("rows"), F.count_if("changed").alias("rows_changed"))


def _redact_one(text, old):
    if text is None or not old:
        return text, False
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return text, False
    if not isinstance(obj, dict) or obj.get("ip_address", "ANONYMIZED") == "ANONYMIZED":
        return text, False
    obj["ip_address"] = "ANONYMIZED"
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":")), True


@F.pandas_udf(T.StructType([T.StructField("details", T.StringType()), T.StructField("redacted", T.BooleanType())]))
def _redact(details: pd.Series, old: pd.Series) -> pd.DataFrame:
    pairs = [_redact_one(t if isinstance(t, str) else None, bool(o)) for t, o in zip(details, old)]
    return pd.DataFrame({"details": [p[0] for p in pairs], "redacted": [p[1] for p in pairs]})


def redact_audit(logs: DataFrame, as_of: _dt.datetime, days: int = 90) -> DataFrame:
    """A copy of the log where a top-level ip_address inside old details reads
    'ANONYMIZED'. Signed columns are not touched; write the copy apart."""
    old = F.coalesce(F.col("ts") < F.lit(as_of - _dt.timedelta(days=days)), F.lit(False))
    # Only old rows whose details mention the key go through the JSON helper.
    candidate = old & F.coalesce(F.col("details").contains('"ip_address"'), F.lit(False))
    r = logs.withColumn("_r", _redact(F.col("details"), candidate))
    return r.select("log_id", F.col("_r.details").alias("details"), F.col("_r.redacted").alias("redacted"))


def privacy_log(challenges: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    sca = challenges.select(
        F.lit("SCA_TRIGGERED").alias("event"),
        F.col("decision_id").alias("ref_id"),
        F.col("created_at").alias("ts"),
        F.to_json(F.struct("challenge_type", "risk_score", "event_id"), {"ignoreNullFields": "false"}).alias("details"),
    )
    if runs is None:
        return sca
    anon = runs.filter(~F.col("dry_run")).select(
        F.lit("DATA_ANONYMIZATION").alias("event"),
        F.col("run_id").alias("ref_id"),
        F.col("run_at").alias("ts"),
        F.to_json(F.struct("rows", "rows_changed"), {"ignoreNullFields": "false"}).alias("details"),
    )
    return sca.unionByName(anon)


def compliance_summary(privacy: DataFrame, challenges: DataFrame, logs: DataFrame) -> DataFrame:
    """Three global aggregates; an empty input still gives its row (total 0)."""
    a = privacy.filter(F.col("event") == "DATA_ANONYMIZATION").agg(F.count(F.lit(1)).alias("total"), F.max("ts").alias("latest"))
    b = challenges.agg(F.count(F.lit(1)).alias("total"), F.max("created_at").alias("latest"))
    c = logs.agg(F.count(F.lit(1)).alias("total"), F.max("ts").alias("latest"))
    rows = [("anonymization_runs", a), ("sca_challenges", b), ("audit_entries", c)]
    out = None
    for name, df in rows:
        r = df.select(F.lit(name).alias("metric"), "total", "latest")
        out = r if out is None else out.unionByName(r)
    return out


AUDIT_FORMAT_CHECK_SQL = """
SELECT log_id, coalesce(signature IS NOT NULL AND length(signature) = 64 AND regexp_full_match(signature, '[0-9a-f]{64}'), false) AS well_formed
FROM audit_log
"""

PSEUDONYMISE_PAYMENTS_SQL = """
WITH p AS (SELECT event_id, tenant_id, received_at, card.user_id AS u, context.ip AS ip0,
                  coalesce(ts < TIMESTAMPTZ '2025-02-16 00:00:00+00', false) AS old FROM payment_requests),
r AS (SELECT *,
        CASE WHEN old AND u IS NOT NULL AND u <> '' AND NOT starts_with(u, 'ANON_') THEN 'ANON_' || left(sha256(u || 'test-salt-user_id'), 16) ELSE u END AS user_id,
        CASE WHEN old AND ip0 IS NOT NULL AND ip0 <> '' AND NOT starts_with(ip0, 'ANON_') THEN 'ANON_' || left(sha256(ip0 || 'test-salt-ip'), 16) ELSE ip0 END AS ip
      FROM p)
SELECT event_id, tenant_id, received_at, user_id, ip, (u IS DISTINCT FROM user_id) OR (ip0 IS DISTINCT FROM ip) AS changed FROM r
"""

COMPLIANCE_SUMMARY_SQL = """
SELECT 'anonymization_runs' AS metric, CAST(0 AS BIGINT) AS total, CAST(NULL AS TIMESTAMPTZ) AS latest
UNION ALL
SELECT 'sca_challenges', count(*), max(created_at) FROM decision_log WHERE score > 0.3
UNION ALL
SELECT 'audit_entries', count(*), max(ts) FROM audit_log
"""


def _privacy_log_sql() -> str:
    from .decisions import ISSUE_CHALLENGES_SQL

    return "WITH c AS (" + ISSUE_CHALLENGES_SQL + """)
SELECT 'SCA_TRIGGERED' AS event, decision_id AS ref_id, created_at AS ts,
       CAST(json_object('challenge_type', challenge_type, 'risk_score', risk_score, 'event_id', event_id) AS VARCHAR) AS details
FROM c
"""


PRIVACY_LOG_SQL = _privacy_log_sql()
