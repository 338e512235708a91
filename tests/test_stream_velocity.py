"""Velocity on a stream: every accepted payment ends up in the result or the late folder."""

import datetime as dt
import os

from payscreen.streaming import jobs, stateful


def test_no_payment_is_lost_or_doubled(spark, tmp_path):
    # Made-up payments of one busy user: three batches, the last two with rows hours late.
    start = dt.datetime(2025, 2, 1, 12)
    minute = dt.timedelta(minutes=1)
    batches = [
        [(f"a{i}", start + i * minute) for i in range(30)],
        [("late1", start - 300 * minute), *((f"b{i}", start + (60 + i) * minute) for i in range(30))],
        [("late2", start - 200 * minute), ("end", start + 5000 * minute)],
    ]
    source, out, late = (str(tmp_path / name) for name in ("accepted", "out", "late"))
    for rows in batches:
        data = [("t", event, ts, ts, "unknown", 2.0) for event, ts in rows]
        spark.createDataFrame(data, stateful.DEDUPE_OUT).coalesce(1).write.mode("append").parquet(source)
        jobs.run_velocity(spark, source, out, late, os.path.join(str(tmp_path), "state"))
    counted = {r.event_id: r.tx_count_1h for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == len(counted) == 60
    assert {r.event_id for r in spark.read.parquet(late).collect()} == {"late1", "late2"}
    assert counted["a0"] == 1 and counted["a29"] == 30 and counted["b0"] == 30 and counted["b29"] == 30


def test_late_rows_are_judged_by_order_of_arrival(spark, tmp_path):
    # Made-up payments in one batch: (name, minute of arrival, minute of payment).
    rows = [("a", 0, 0), ("b", 30, 30), ("edge", 31, 20), ("late", 32, 19), ("c", 90, 90), ("late2", 200, 30), ("tie", 300, 300), ("tie2", 300, 100), ("end", 9000, 9000)]
    at = lambda minute: dt.datetime(2025, 2, 1, 12) + dt.timedelta(minutes=minute)
    source, out, late = (str(tmp_path / name) for name in ("accepted", "out", "late"))
    data = [("t", name, at(arrival), at(paid), "u", 1.0) for name, arrival, paid in rows]
    spark.createDataFrame(data, stateful.DEDUPE_OUT).write.parquet(source)
    jobs.run_velocity(spark, source, out, late, str(tmp_path / "state"))
    assert {r.event_id for r in spark.read.parquet(late).collect()} == {"late", "late2"}
    assert {r.event_id: r.tx_count_1h for r in spark.read.parquet(out).collect()} == {"a": 1, "edge": 2, "b": 3, "c": 1, "tie2": 2, "tie": 1}


def test_redaction_reports_only_changes(spark):
    from payscreen.operators.compliance import redact_audit

    # Made-up audit details.
    rows = [(1, '{"ip_address":"ANONYMIZED"}'), (2, '{"ip_address":"10.1.1.1"}'), (3, "{}")]
    logs = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), d) for i, d in rows], "log_id long, ts timestamp, details string")
    got = {r.log_id: r.redacted for r in redact_audit(logs, dt.datetime(2025, 1, 1)).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_threshold_sweep_without_fraud(spark):
    from payscreen.operators.evaluation import threshold_sweep

    scored = spark.createDataFrame([(0.2, 0), (0.7, 0)], "score double, y int")
    rows = threshold_sweep(scored).collect()
    assert len(rows) == 101 and all(r.lift is None for r in rows)
