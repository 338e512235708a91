"""Intake of payment requests: flatten, validate, drop retries, store, publish.

The request table is the largest input and has hot keys (the guest user, popular
merchants), so nothing here collects a whole group: retries are found with
partial aggregates per (tenant_id, event_id), and only keys whose retries span
more than the time-to-live go through the exact per-key fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import HOUR, blank, micros

PAYMENT_KEY = ["tenant_id", "event_id"]
ROW_KEY = ["tenant_id", "event_id", "received_at"]

FLAT_COLUMNS = [
    "event_id",
    "tenant_id",
    "idempotency_key",
    "event_type",
    "ts",
    "received_at",
    "amount",
    "currency",
    "merchant_id",
    "merchant_name",
    "mcc",
    "merchant_country",
    "merchant_lat",
    "merchant_lon",
    "card_id",
    "user_id",
    "card_type",
    "card_bin",
    "card_country",
    "ip_address",
    "client_geo",
    "device_id",
    "channel",
    "user_agent",
    "proxy_vpn_flag",
    "user_lat",
    "user_lon",
    "has_initial_2fa",
    "metadata",
    "geo",
    "merchant_category",
    "payment_method",
]


def parse_payments(raw: DataFrame) -> DataFrame:
    """Nested requests to flat rows, with the scoring service's defaults and rule aliases.

    Defaults: tenant 'default', currency 'EUR', both flags false, an empty user id
    becomes 'unknown'. Aliases seen by rules: geo (merchant country),
    merchant_category (mcc), payment_method (card type). Nothing else is repaired.
    """
    user = F.col("card.user_id")
    return raw.select(
        "event_id",
        F.coalesce("tenant_id", F.lit("default")).alias("tenant_id"),
        "idempotency_key",
        "event_type",
        "ts",
        "received_at",
        "amount",
        F.coalesce("currency", F.lit("EUR")).alias("currency"),
        F.col("merchant.id").alias("merchant_id"),
        F.col("merchant.name").alias("merchant_name"),
        F.col("merchant.mcc").alias("mcc"),
        F.col("merchant.country").alias("merchant_country"),
        F.col("merchant.lat").alias("merchant_lat"),
        F.col("merchant.lon").alias("merchant_lon"),
        F.col("card.card_id").alias("card_id"),
        F.when(user == F.lit(""), F.lit("unknown")).otherwise(user).alias("user_id"),
        F.col("card.type").alias("card_type"),
        F.col("card.bin").alias("card_bin"),
        F.col("card.country").alias("card_country"),
        F.col("context.ip").alias("ip_address"),
        F.col("context.geo").alias("client_geo"),
        F.col("context.device_id").alias("device_id"),
        F.col("context.channel").alias("channel"),
        F.col("context.user_agent").alias("user_agent"),
        F.coalesce("context.proxy_vpn_flag", F.lit(False)).alias("proxy_vpn_flag"),
        F.col("context.lat").alias("user_lat"),
        F.col("context.lon").alias("user_lon"),
        F.coalesce("has_initial_2fa", F.lit(False)).alias("has_initial_2fa"),
        "metadata",
        F.col("merchant.country").alias("geo"),
        F.col("merchant.mcc").alias("merchant_category"),
        F.col("card.type").alias("payment_method"),
    )


# Checks of the scoring request, in the order their codes are reported.
REQUIRED_TEXT = [
    ("missing_merchant_id", "merchant_id"),
    ("missing_mcc", "mcc"),
    ("missing_merchant_country", "merchant_country"),
    ("missing_card_id", "card_id"),
    ("missing_user_id", "user_id"),
    ("missing_card_type", "card_type"),
    ("missing_channel", "channel"),
]

# Published request envelope: id patterns and enumerations used by strict mode.
STRICT_PATTERNS = [
    ("bad_event_id_format", "event_id", r"^[A-Za-z0-9_-]{1,64}$"),
    ("bad_currency", "currency", r"^[A-Z]{3}$"),
    ("bad_mcc_format", "mcc", r"^[0-9]{4}$"),
    ("bad_merchant_country", "merchant_country", r"^[A-Z]{2}$"),
]
STRICT_ENUMS = [
    ("bad_card_type", "card_type", ["physical", "virtual"]),
    ("bad_channel", "channel", ["app", "web", "pos", "atm"]),
]


def _checks(strict: bool) -> list[tuple[str, Column]]:
    amount = F.col("amount")
    checks = [
        ("missing_event_id", blank("event_id")),
        ("missing_ts", F.col("ts").isNull()),
        ("bad_amount", amount.isNull() | F.isnan(amount) | ~(amount > 0)),
    ]
    checks += [(code, blank(c)) for code, c in REQUIRED_TEXT]
    if strict:
        checks += [(code, F.col(c).isNotNull() & ~F.col(c).rlike(p)) for code, c, p in STRICT_PATTERNS]
        checks += [(code, F.col(c).isNotNull() & ~F.col(c).isin(*vals)) for code, c, vals in STRICT_ENUMS]
    return checks


def validate_payments(flat: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``valid`` and ``reject_reasons`` (every failed check, in check order).

    Built with ``concat`` of one-element arrays so the projection stays inside
    whole-stage code generation (no lambda ``filter``).
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(cond, F.array(F.lit(code))).otherwise(empty) for code, cond in _checks(strict)]
    reasons = F.concat(*parts)
    return flat.withColumn("reject_reasons", reasons).withColumn("valid", F.size("reject_reasons") == 0).select(
        *flat.columns, "valid", "reject_reasons"
    )


def valid_payments(validated: DataFrame) -> DataFrame:
    return validated.filter("valid").drop("valid", "reject_reasons")


def rejected_payments(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("valid"))


def validation_counts(validated: DataFrame) -> DataFrame:
    return validated.agg(
        F.count_if(F.col("valid")).alias("valid_rows"),
        F.count_if(~F.col("valid")).alias("rejected_rows"),
    )


def _first_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` then by every other column.

    A ``min`` over a struct is a plain aggregate with a map-side partial step,
    so a hot key is reduced before the shuffle and ties are broken the same way
    whatever the input order or partitioning.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def first_received(payments: DataFrame) -> DataFrame:
    """The earliest-received row per (tenant_id, event_id)."""
    return _first_rows(payments, PAYMENT_KEY, ["received_at"])


def dedupe_payments(valid: DataFrame, ttl_hours: float = 24) -> DataFrame:
    """Drop client retries: per (tenant_id, event_id), the first request is accepted
    and opens a window of ``ttl`` from its arrival; retries inside it are dropped
    and do not extend it; the first request at or after its end is accepted again.

    Counts and arrival times per key decide what is accepted, without the other columns.
    Most keys have one request, which passes as it is; only accepted rows of the others
    are compared whole, since several may have arrived at the same time. Keys whose
    requests reach past the first window fold their sorted arrival times with ``aggregate``.
    """
    ttl = int(ttl_hours * HOUR)
    rx = micros("received_at")
    per_key = valid.groupBy(*PAYMENT_KEY).agg(F.count("*").alias("_n"), F.min(rx).alias("_first"), F.max(rx).alias("_last"))
    repeated = per_key.filter("_n > 1")
    span = F.coalesce(F.col("_last") - F.col("_first"), F.lit(0))
    short = repeated.filter(span < F.lit(ttl)).select(*PAYMENT_KEY, F.array("_first").alias("_times"))

    # Keys are compared with nulls equal, as grouping does.
    renamed = [F.col(c).alias(f"_{c}") for c in PAYMENT_KEY]
    same_key = F.col("tenant_id").eqNullSafe(F.col("_tenant_id")) & F.col("event_id").eqNullSafe(F.col("_event_id"))
    long_keys = repeated.filter(span >= F.lit(ttl)).select(*renamed)
    times = valid.select(*PAYMENT_KEY, rx.alias("_rx")).join(long_keys, same_key, "left_semi").groupBy(*PAYMENT_KEY).agg(F.array_sort(F.collect_set("_rx")).alias("_times"))
    # Fold: keep a time when it is at or after the last kept time plus ttl.
    kept = F.aggregate(
        "_times",
        F.array().cast("array<bigint>"),
        lambda acc, t: F.when(
            (F.size(acc) == 0) | (t >= F.element_at(acc, -1) + F.lit(ttl)), F.concat(acc, F.array(t))
        ).otherwise(acc),
    )
    accepted = short.unionByName(times.select(*PAYMENT_KEY, kept.alias("_times")))
    # The small side is hashed, so that whole rows are shuffled once and never sorted.
    marked = valid.join(accepted.select(*renamed, "_times").hint("shuffle_hash"), same_key, "left")
    once = marked.filter(F.col("_times").isNull()).select(*valid.columns)
    # ``coalesce`` keeps Spark from filtering one branch before the shuffle that both share.
    again = marked.filter(F.coalesce(F.array_contains("_times", rx), F.lit(False))).select(*valid.columns)
    return once.unionByName(_first_rows(again, ROW_KEY, []))


def replay_decisions(valid: DataFrame, accepted: DataFrame, decisions: DataFrame) -> DataFrame:
    """Classify each valid request as 'new', 'replayed' (answered by its latest stored
    decision made at or before its arrival) or 'rescore' (a retry with no stored decision).
    """
    acc = accepted.select(*ROW_KEY).distinct().withColumn("_new", F.lit(True))
    retries = valid.select(*ROW_KEY).distinct().join(acc, ROW_KEY, "left_anti")
    d = decisions.select(*PAYMENT_KEY, "created_at", "decision_id", "decision")
    best = (
        retries.join(d, PAYMENT_KEY)
        .filter(F.col("created_at") <= F.col("received_at"))
        .groupBy(*ROW_KEY)
        .agg(F.max(F.struct("created_at", "decision_id", "decision")).alias("_d"))
    )
    out = valid.select(*ROW_KEY).join(acc, ROW_KEY, "left").join(best, ROW_KEY, "left")
    outcome = F.when(F.col("_new"), "new").when(F.col("_d").isNotNull(), "replayed").otherwise("rescore")
    return out.select(
        "tenant_id",
        "event_id",
        "received_at",
        outcome.alias("outcome"),
        F.col("_d.decision_id").alias("decision_id"),
        F.col("_d.decision").alias("decision"),
    )


def _sorted_struct(df: DataFrame, name: str) -> Column:
    """A struct of the column's fields in name order, recursively, for canonical JSON."""
    dtype = df.schema[name].dataType if "." not in name else None
    from pyspark.sql.types import StructType

    def build(path: str, t) -> Column:
        if isinstance(t, StructType):
            return F.struct(*[build(f"{path}.{f.name}", f.dataType).alias(f.name) for f in sorted(t.fields, key=lambda f: f.name)])
        return F.col(path)

    return build(name, dtype)


PAYLOAD_FIELDS = ["amount", "card", "context", "currency", "event_type", "has_initial_2fa", "merchant", "metadata"]


def _fingerprint(events: DataFrame) -> tuple[Column, Column]:
    """The key-sorted JSON payload of an event and the hash over the whole event."""
    fields = sorted(PAYLOAD_FIELDS)
    payload = F.to_json(
        F.struct(*[(_sorted_struct(events, f) if f in ("card", "context", "merchant") else F.col(f)).alias(f) for f in fields]),
        {"ignoreNullFields": "false"},
    )
    iso = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    digest = F.sha2(
        F.concat(F.coalesce("event_id", F.lit("")), F.coalesce("tenant_id", F.lit("default")), F.coalesce(iso, F.lit("")), payload),
        256,
    )
    return payload, digest


def fingerprint_events(raw: DataFrame) -> DataFrame:
    """SHA-256 over event id, tenant, ISO-8601 UTC time and the key-sorted JSON payload,
    concatenated without separators. Expects a UTC session for the time text.
    """
    payload, digest = _fingerprint(raw)
    return raw.select("event_id", "tenant_id", "received_at", "ts", payload.alias("payload_json"), digest.alias("hash"))


def with_event_hash(raw: DataFrame) -> DataFrame:
    """The events with their fingerprint in ``hash``, to be stored together."""
    return raw.withColumn("hash", _fingerprint(raw)[1])


def altered_events(stored: DataFrame) -> DataFrame:
    """Stored events whose columns no longer give the hash stored with them. A missing
    hash counts as altered."""
    payload, digest = _fingerprint(stored)
    altered = stored.filter(~F.col("hash").eqNullSafe(digest))
    return altered.select("event_id", "tenant_id", "received_at", "ts", payload.alias("payload_json"), "hash")


EVENT_COLUMNS = [
    "event_id",
    "tenant_id",
    "ts",
    "event_type",
    "idempotency_key",
    "amount",
    "currency",
    "merchant_id",
    "mcc",
    "merchant_country",
    "card_id",
    "user_id",
    "channel",
    "ip_address",
    "device_id",
]


def new_events(accepted: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows to append to the events table: the earliest-received accepted row per
    (tenant_id, event_id) whose key is not stored yet."""
    from ..functions.columns import utc_date

    first = first_received(accepted.select(*EVENT_COLUMNS, "received_at")).drop("received_at")
    if stored is not None:
        first = first.join(stored.select(*PAYMENT_KEY), PAYMENT_KEY, "left_anti")
    return first.withColumn("event_date", utc_date("ts"))


def new_decisions(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Decisions whose decision_id is not stored yet; stored rows are never touched."""
    from ..functions.columns import utc_date

    rows = _first_rows(batch, ["decision_id"], ["created_at"]) if batch.columns else batch
    if stored is not None:
        rows = rows.join(stored.select("decision_id"), "decision_id", "left_anti")
    return rows.withColumn("created_date", utc_date("created_at"))


def decision_messages(decisions: DataFrame) -> DataFrame:
    """One keyed JSON message per decision (key = event_id), nulls kept as JSON null."""
    value = F.to_json(
        F.struct(
            "event_id",
            "decision_id",
            "decision",
            F.col("score").cast("double").alias("score"),
            "tenant_id",
            F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
            F.struct("reasons", "rule_hits").alias("metadata"),
        ),
        {"ignoreNullFields": "false"},
    )
    return decisions.select("decision_id", F.col("event_id").alias("key"), value.alias("value"))


def check_constraints(decisions: DataFrame, cases: DataFrame, labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Key, reference and domain violations of the decision, case and label tables."""
    known = payments.select("event_id").filter(F.col("event_id").isNotNull()).distinct()

    def dup_rows(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).count().filter("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))

    def orphans(df: DataFrame) -> DataFrame:
        return df.select("event_id").join(known, "event_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))

    def domain(df: DataFrame, c: str, values: list[str]) -> DataFrame:
        return df.agg(F.count_if(~F.coalesce(F.col(c).isin(*values), F.lit(False))).alias("n"))

    def out_of_range(df: DataFrame) -> DataFrame:
        s = F.col("score")
        return df.agg(F.count_if(s.isNotNull() & ((s < 0) | (s > 1))).alias("n"))

    def dup_event(df: DataFrame) -> DataFrame:
        per = df.groupBy("event_id").agg(F.count(F.lit(1)).alias("c"), F.count_distinct("case_id").alias("k"))
        return per.filter("k > 1").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))

    parts = [
        ("decision_log", "duplicate_key", dup_rows(decisions, ["decision_id"])),
        ("decision_log", "orphan_event", orphans(decisions)),
        ("decision_log", "bad_decision", domain(decisions, "decision", ["ALLOW", "CHALLENGE", "DENY"])),
        ("decision_log", "score_out_of_range", out_of_range(decisions)),
        ("cases", "duplicate_key", dup_rows(cases, ["case_id"])),
        ("cases", "orphan_event", orphans(cases)),
        ("cases", "bad_status", domain(cases, "status", ["open", "in_progress", "closed"])),
        ("cases", "duplicate_event", dup_event(cases)),
        ("fraud_labels", "duplicate_key", dup_rows(labels, ["event_id", "label", "source"])),
        ("fraud_labels", "orphan_event", orphans(labels)),
        ("fraud_labels", "bad_label", domain(labels, "label", ["fraud", "legit", "chargeback", "fp"])),
    ]
    out = None
    for table, check, df in parts:
        row = df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("n").cast("bigint").alias("bad_rows"))
        out = row if out is None else out.unionByName(row)
    return out


IDENTITY_COLUMNS = ["DeviceType", "DeviceInfo", "id_01", "id_02", "id_12", "id_31"]


def load_training_set(history: DataFrame, identity: DataFrame) -> DataFrame:
    """Labelled training transactions left-joined with their identity rows."""
    return history.join(identity, "TransactionID", "left").select(*history.columns, *IDENTITY_COLUMNS)


LOAD_TRAINING_SET_SQL = """
SELECT h.*, i.DeviceType, i.DeviceInfo, i.id_01, i.id_02, i.id_12, i.id_31
FROM txn_history h LEFT JOIN txn_identity i ON h.TransactionID = i.TransactionID
"""


# Reference SQL (DuckDB) for intake: the same checks and the anchored retry window,
# as common table expressions that the payment-based reports build on.
VALID_PAYMENTS_CTE = """
flat AS (
  SELECT event_id, coalesce(tenant_id, 'default') AS tenant_id, idempotency_key, event_type, ts, received_at, amount,
         coalesce(currency, 'EUR') AS currency, merchant.id AS merchant_id, merchant.name AS merchant_name, merchant.mcc AS mcc,
         merchant.country AS merchant_country, merchant.lat AS merchant_lat, merchant.lon AS merchant_lon, card.card_id AS card_id,
         CASE WHEN card.user_id = '' THEN 'unknown' ELSE card.user_id END AS user_id,
         card.type AS card_type, card.bin AS card_bin, card.country AS card_country, context.ip AS ip_address,
         context.geo AS client_geo, context.device_id AS device_id, context.channel AS channel, context.user_agent AS user_agent,
         coalesce(context.proxy_vpn_flag, false) AS proxy_vpn_flag, context.lat AS user_lat, context.lon AS user_lon,
         coalesce(has_initial_2fa, false) AS has_initial_2fa, metadata, merchant.country AS geo, merchant.mcc AS merchant_category,
         card.type AS payment_method
  FROM payment_requests
),
valid AS (
  SELECT * FROM flat
  WHERE coalesce(event_id, '') <> '' AND ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
    AND coalesce(merchant_id, '') <> '' AND coalesce(mcc, '') <> '' AND coalesce(merchant_country, '') <> ''
    AND coalesce(card_id, '') <> '' AND coalesce(user_id, '') <> '' AND coalesce(card_type, '') <> ''
    AND coalesce(channel, '') <> ''
)"""

ACCEPTED_PAYMENTS_CTE = VALID_PAYMENTS_CTE + """,
chain(tenant_id, event_id, rx) AS (
  SELECT tenant_id, event_id, min(received_at) FROM valid GROUP BY tenant_id, event_id
  UNION ALL
  SELECT c.tenant_id, c.event_id,
         (SELECT min(v.received_at) FROM valid v
          WHERE v.tenant_id = c.tenant_id AND v.event_id = c.event_id AND v.received_at >= c.rx + INTERVAL 24 HOUR)
  FROM chain c WHERE c.rx IS NOT NULL
),
accepted AS (
  SELECT v.* FROM valid v JOIN (SELECT DISTINCT tenant_id, event_id, rx FROM chain WHERE rx IS NOT NULL) c
    ON v.tenant_id = c.tenant_id AND v.event_id = c.event_id AND v.received_at = c.rx
  QUALIFY row_number() OVER (PARTITION BY v.tenant_id, v.event_id, v.received_at ORDER BY v.amount, v.ts) = 1
),
first_payments AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY received_at, amount, ts) = 1
)"""

DEDUPE_PAYMENTS_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """
SELECT * FROM accepted
"""

PARSE_PAYMENTS_SQL = "WITH " + VALID_PAYMENTS_CTE + """
SELECT * FROM flat
"""

VALIDATE_PAYMENTS_SQL = "WITH " + VALID_PAYMENTS_CTE + """,
checked AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(event_id, '') = '' THEN 'missing_event_id' END,
      CASE WHEN ts IS NULL THEN 'missing_ts' END,
      CASE WHEN amount IS NULL OR isnan(amount) OR NOT amount > 0 THEN 'bad_amount' END,
      CASE WHEN coalesce(merchant_id, '') = '' THEN 'missing_merchant_id' END,
      CASE WHEN coalesce(mcc, '') = '' THEN 'missing_mcc' END,
      CASE WHEN coalesce(merchant_country, '') = '' THEN 'missing_merchant_country' END,
      CASE WHEN coalesce(card_id, '') = '' THEN 'missing_card_id' END,
      CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user_id' END,
      CASE WHEN coalesce(card_type, '') = '' THEN 'missing_card_type' END,
      CASE WHEN coalesce(channel, '') = '' THEN 'missing_channel' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
  FROM flat
)
SELECT * EXCLUDE (reject_reasons), len(reject_reasons) = 0 AS valid, reject_reasons FROM checked
"""

APPEND_EVENTS_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """
SELECT event_id, tenant_id, ts, event_type, idempotency_key, amount, currency, merchant_id, mcc, merchant_country, card_id,
       user_id, channel, ip_address, device_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM first_payments
"""

APPEND_DECISIONS_SQL = """
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date FROM decision_log
"""

CHECK_CONSTRAINTS_SQL = """
WITH known AS (SELECT DISTINCT event_id FROM payment_requests WHERE event_id IS NOT NULL)
SELECT 'decision_log' AS table_name, 'duplicate_key' AS check_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM decision_log GROUP BY decision_id HAVING count(*) > 1)), 0) AS BIGINT) AS bad_rows
UNION ALL SELECT 'decision_log', 'orphan_event', (SELECT count(*) FROM decision_log d WHERE d.event_id IS NULL OR d.event_id NOT IN (SELECT event_id FROM known))
UNION ALL SELECT 'decision_log', 'bad_decision', (SELECT count(*) FROM decision_log WHERE decision IS NULL OR decision NOT IN ('ALLOW', 'CHALLENGE', 'DENY'))
UNION ALL SELECT 'decision_log', 'score_out_of_range', (SELECT count(*) FROM decision_log WHERE score IS NOT NULL AND (score < 0 OR score > 1))
UNION ALL SELECT 'cases', 'duplicate_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM cases GROUP BY case_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'cases', 'orphan_event', (SELECT count(*) FROM cases c WHERE c.event_id IS NULL OR c.event_id NOT IN (SELECT event_id FROM known))
UNION ALL SELECT 'cases', 'bad_status', (SELECT count(*) FROM cases WHERE status IS NULL OR status NOT IN ('open', 'in_progress', 'closed'))
UNION ALL SELECT 'cases', 'duplicate_event', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM cases GROUP BY event_id HAVING count(DISTINCT case_id) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'fraud_labels', 'duplicate_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fraud_labels GROUP BY event_id, label, source HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'fraud_labels', 'orphan_event', (SELECT count(*) FROM fraud_labels l WHERE l.event_id IS NULL OR l.event_id NOT IN (SELECT event_id FROM known))
UNION ALL SELECT 'fraud_labels', 'bad_label', (SELECT count(*) FROM fraud_labels WHERE label IS NULL OR label NOT IN ('fraud', 'legit', 'chargeback', 'fp'))
"""

REPLAY_DECISIONS_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """,
acc AS (SELECT DISTINCT tenant_id, event_id, received_at FROM accepted),
retry AS (SELECT DISTINCT v.tenant_id, v.event_id, v.received_at FROM valid v
          WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.tenant_id = v.tenant_id AND a.event_id = v.event_id AND a.received_at = v.received_at)),
best AS (SELECT r.tenant_id, r.event_id, r.received_at, d.decision_id, d.decision FROM retry r
         JOIN decision_log d ON d.tenant_id = r.tenant_id AND d.event_id = r.event_id AND d.created_at <= r.received_at
         QUALIFY row_number() OVER (PARTITION BY r.tenant_id, r.event_id, r.received_at ORDER BY d.created_at DESC, d.decision_id DESC) = 1)
SELECT v.tenant_id, v.event_id, v.received_at,
       CASE WHEN a.event_id IS NOT NULL THEN 'new' WHEN b.decision_id IS NOT NULL THEN 'replayed' ELSE 'rescore' END AS outcome,
       CASE WHEN a.event_id IS NULL THEN b.decision_id END AS decision_id,
       CASE WHEN a.event_id IS NULL THEN b.decision END AS decision
FROM valid v
LEFT JOIN acc a ON a.tenant_id = v.tenant_id AND a.event_id = v.event_id AND a.received_at = v.received_at
LEFT JOIN best b ON b.tenant_id = v.tenant_id AND b.event_id = v.event_id AND b.received_at = v.received_at
"""

DECISION_MESSAGES_SQL = """
SELECT decision_id, event_id AS key,
       CAST(json_object('event_id', event_id, 'decision_id', decision_id, 'decision', decision, 'score', CAST(score AS DOUBLE),
                        'tenant_id', tenant_id, 'timestamp', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
                        'metadata', json_object('reasons', reasons, 'rule_hits', rule_hits)) AS VARCHAR) AS value
FROM decision_log
"""
