"""Exact medians without sorting whole groups, and the export of users' data."""

import datetime as dt
import json
import random
import statistics

from payscreen.operators import data_export, effectiveness
from payscreen.plans import jobs


def test_exact_median_equals_direct(spark):
    r = random.Random(2)
    groups = {"one": [5], "even": [1, 9_000_000], "ties": [7] * 6 + [8], "many": [r.randrange(20_000_000) for _ in range(500)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), (None, 3)]
    got = effectiveness.exact_median(spark.createDataFrame(rows, "k string, v long"), "k", "v")
    assert {r.k: r["median"] for r in got.where("k is not null").collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_records_of_several_users_go_to_nobody(spark):
    # Made-up payments: e1 is ann's, e2 is shared by two tenants' users, e3 is the guest's.
    pay = spark.createDataFrame(
        [("t", "e1", "ann", 1.0), ("t", "e1", "ann", 1.0), ("t", "e2", "ann", 2.0), ("u", "e2", "bob", 3.0), ("t", "e3", "unknown", 4.0), ("u", "e1", "ann", 5.0)],
        "tenant_id string, event_id string, user_id string, amount double",
    ).selectExpr("*", "timestamp'2025-02-01' as ts")
    dec = spark.createDataFrame([("d1", "t", "e1"), ("d2", "u", "e2"), ("d3", "t", "e3")], "decision_id string, tenant_id string, event_id string")
    cases = spark.createDataFrame([("c1", "e1"), ("c2", "e2")], "case_id string, event_id string")
    dated = lambda rows: rows.selectExpr("*", "timestamp'2025-02-02' as created_at")
    labels = spark.createDataFrame([("e1", "fraud"), ("e1", "fraud"), ("e2", "legit")], "event_id string, label string").selectExpr("*", "timestamp'2025-02-03' as ts")
    got = data_export.user_records(pay, dated(dec), dated(cases), labels).collect()
    found = sorted((r.user_id, r.record_type, r.record_id) for r in got)
    assert found == [
        ("ann", "case", "c1"), ("ann", "decision", "d1"), ("ann", "label", "e1"),
        ("ann", "payment", "e1"), ("ann", "payment", "e1"), ("ann", "payment", "e1"), ("ann", "payment", "e2"),
        ("bob", "decision", "d2"), ("bob", "payment", "e2"),
    ]
    assert all(json.loads(r.content).get("user_id", r.user_id) == r.user_id for r in got)


def test_one_part_of_a_stored_export(spark, sf001, tmp_path):
    target, log = str(tmp_path / "export"), str(tmp_path / "log")
    export = jobs.user_data_export(spark, sf001, target, log)
    users = export.groupBy("user_id").count().collect()
    assert len(users) > 10 and "unknown" not in {u.user_id for u in users}
    entries = {r.ref_id: (r.event, json.loads(r.details)["records"]) for r in spark.read.parquet(log).collect()}
    assert entries == {u.user_id: ("DATA_EXPORT", u["count"]) for u in users}
    part = data_export.part_of(spark, target, users[0].user_id)
    assert part.count() == users[0]["count"] and part.columns == export.columns
    assert part.select("user_id").distinct().count() == 1
    assert isinstance(part.head().ts, dt.datetime)
