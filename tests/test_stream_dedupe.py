"""Retry dedup on a stream: the anchored window holds across micro-batches and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from payscreen.operators import ingest
from payscreen.sources.tables import PAYMENT_REQUESTS
from payscreen.streaming import jobs, stateful

START = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def requests(spark, arrivals):
    """Made-up valid requests: (event, hours after the start)."""
    person = {"card_id": "c", "user_id": "u", "type": "physical", "country": "FR"}
    shop = {"id": "m", "name": "m", "mcc": "5411", "country": "FR"}
    rows = [
        {"event_id": event, "tenant_id": "t", "event_type": "card_payment", "ts": START, "received_at": START + dt.timedelta(hours=hour), "amount": 1.0,
         "currency": "EUR", "merchant": shop, "card": person, "context": {"channel": "app"}, "has_initial_2fa": False}
        for event, hour in arrivals
    ]
    return spark.createDataFrame(rows, PAYMENT_REQUESTS)


def test_retries_are_dropped_across_batches(spark, tmp_path):
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    deliveries = [[("a", 0), ("b", 1), ("b", 26)], [("a", 20), ("a", 30), ("c", 30)], [("a", 53), ("a", 54), ("b", 49), ("c", 29)], [("a", 0), ("b", 1), ("b", 26)]]
    for rows in deliveries:
        requests(spark, rows).repartition(3).write.mode("append").parquet(source)
        jobs.run_dedupe(spark, source, out, state, 100)
    hours = ((F.unix_timestamp("received_at") - F.unix_timestamp(F.lit(START))) / 3600).cast("int").alias("hour")
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("event_id", hours).collect())
    assert got == [("a", 0), ("a", 30), ("a", 54), ("b", 1), ("b", 26), ("c", 30)]


def test_dedupe_makes_no_python_call_per_payment(spark):
    valid = ingest.valid_payments(ingest.validate_payments(ingest.parse_payments(requests(spark, [("a", 0)]))))
    plan = stateful.stream_dedupe(valid, valid)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
