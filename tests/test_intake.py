"""Validation, anchored-TTL dedup, replay classification and append-only storage."""

import datetime as dt

from pyspark.sql import functions as F

from payscreen.operators import ingest
from payscreen.plans import jobs
from payscreen.plans.pipeline import Pipeline

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
FLAT = "event_id string, tenant_id string, received_at timestamp, ts timestamp, amount double"


def test_anchored_ttl_keeps_first_and_after_expiry(spark):
    rows = [("e1", "t", T0 + dt.timedelta(hours=h), T0, 10.0) for h in (0, 20, 30)]
    rows += [("e2", "t", T0, T0, 5.0), ("e2", "t", T0, T0, 5.0)]  # delivered twice exactly
    df = spark.createDataFrame(rows, FLAT)
    kept = sorted((r["event_id"], r["received_at"]) for r in ingest.dedupe_payments(df).collect())
    assert kept == [("e1", T0.replace(tzinfo=None)), ("e1", (T0 + dt.timedelta(hours=30)).replace(tzinfo=None)), ("e2", T0.replace(tzinfo=None))]


def test_ttl_chain_of_retries(spark):
    # Retries every 23 h: kept at 0, 46, 92 (each window is anchored, never extended).
    rows = [("e", "t", T0 + dt.timedelta(hours=h), T0, 1.0) for h in (0, 23, 46, 69, 92)]
    kept = sorted(r["received_at"] for r in ingest.dedupe_payments(spark.createDataFrame(rows, FLAT)).collect())
    assert [(k - T0.replace(tzinfo=None)).total_seconds() / 3600 for k in kept] == [0, 46, 92]


def test_dedupe_ignores_partitioning(spark, sf01):
    p = Pipeline(spark, sf01)
    a = ingest.dedupe_payments(p.valid).select(*ingest.ROW_KEY)
    b = ingest.dedupe_payments(p.valid.repartition(13, "amount")).select(*ingest.ROW_KEY)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_validation_reports_every_failed_check(spark, sf01):
    v = Pipeline(spark, sf01).validated
    bad = v.filter(~F.col("valid")).select("reject_reasons").collect()
    assert bad and all(len(r[0]) > 0 for r in bad)
    codes = {c for r in bad for c in r[0]}
    assert {"missing_event_id", "bad_amount"} <= codes
    assert v.filter(F.col("valid") & (F.size("reject_reasons") > 0)).count() == 0


def test_spaces_are_present_values(spark):
    from payscreen.sources.tables import PAYMENT_REQUESTS

    row = {
        "event_id": " ", "tenant_id": None, "idempotency_key": "k", "event_type": "card_payment", "ts": T0, "received_at": T0,
        "amount": 1.0, "currency": None,
        "merchant": {"id": "m", "name": "n", "mcc": "5411", "country": "FR", "lat": None, "lon": None},
        "card": {"card_id": "c", "user_id": "", "type": "physical", "bin": None, "country": "FR"},
        "context": {"ip": None, "geo": None, "device_id": None, "channel": "app", "user_agent": None, "proxy_vpn_flag": None, "lat": None, "lon": None},
        "has_initial_2fa": None, "metadata": None,
    }
    flat = ingest.parse_payments(spark.createDataFrame([row], PAYMENT_REQUESTS))
    r = ingest.validate_payments(flat).collect()[0]
    assert r["valid"] and r["user_id"] == "unknown" and r["tenant_id"] == "default" and r["currency"] == "EUR"
    assert r["proxy_vpn_flag"] is False and r["has_initial_2fa"] is False


def test_replay_outcomes(spark, sf01):
    out = jobs.replay_decisions(spark, sf01)
    kinds = {r[0] for r in out.select("outcome").distinct().collect()}
    assert kinds <= {"new", "replayed", "rescore"} and "new" in kinds
    assert out.filter((F.col("outcome") != "replayed") & F.col("decision_id").isNotNull()).count() == 0


def test_append_events_rerun_adds_nothing(spark, sf01, tmp_path):
    p = Pipeline(spark, sf01)
    target = str(tmp_path / "events")
    first = jobs.store_events(spark, p.accepted, target).count()
    keys = p.accepted.select("tenant_id", "event_id").distinct().count()
    assert first == keys
    assert jobs.store_events(spark, p.accepted, target).count() == 0
    assert spark.read.parquet(target).count() == keys


def test_append_decisions_rerun_adds_nothing(spark, sf01, tmp_path):
    dec = Pipeline(spark, sf01).tables.decision_log
    target = str(tmp_path / "decisions")
    assert jobs.store_decisions(spark, dec, target).count() == dec.count()
    assert jobs.store_decisions(spark, dec, target).count() == 0


def test_dedupe_shuffles_whole_rows_once_and_never_sorts_them_first(spark, sf01):
    valid = Pipeline(spark, sf01).valid
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ingest.dedupe_payments(valid)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "ShuffledHashJoin" in plan and "ReusedExchange" in plan


def test_dedupe_treats_missing_tenants_as_one_key(spark):
    t = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(None, "e", t, 1.0), (None, "e", t, 2.0), (None, "e", t + dt.timedelta(hours=25), 3.0), ("a", "e", t, 4.0)]
    accepted = ingest.dedupe_payments(spark.createDataFrame(rows, "tenant_id string, event_id string, received_at timestamp, amount double"))
    assert sorted(row.amount for row in accepted.collect()) == [1.0, 3.0, 4.0]
