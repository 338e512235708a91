"""Case folding semantics and the shape of the batch plans."""

import datetime as dt

from payscreen.operators import cases
from payscreen.plans import jobs

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
CASES = (
    "case_id string, event_id string, queue string, status string, assignee string, priority int, notes string, "
    "created_at timestamp, updated_at timestamp, closed_at timestamp, resolution string"
)
PATCHES = "patch_id bigint, case_id string, ts timestamp, actor string, body string"


def test_patches_fold_in_order_and_nulls_clear(spark):
    c = spark.createDataFrame([("c1", "e1", "review", "open", "ann", 0, "n", T0, T0, None, None)], CASES)
    h = [T0 + dt.timedelta(hours=i) for i in range(5)]
    p = spark.createDataFrame(
        [
            (1, "c1", h[1], "x", '{"status": "in_progress", "priority": 2}'),
            (2, "c1", h[2], "x", '{"assignee": null}'),
            (2, "c1", h[2], "x", '{"assignee": null}'),
            (3, "c1", h[3], "x", "not json"),
            (4, "zz", h[4], "x", '{"status": "closed"}'),
            (5, "c1", h[2], "x", '{"closed_at": "2025-02-01T05:00:00Z", "resolution": "fraud_confirmed"}'),
        ],
        PATCHES,
    )
    r = cases.update_cases(c, p).collect()[0]
    assert (r["status"], r["priority"], r["assignee"], r["resolution"]) == ("in_progress", 2, None, "fraud_confirmed")
    assert r["updated_at"] == h[2].replace(tzinfo=None) and r["queue"] == "review" and r["notes"] == "n"
    assert r["closed_at"] == dt.datetime(2025, 2, 1, 5)
    rejected = {x["patch_id"]: x["reason"] for x in cases.rejected_patches(p, c).collect()}
    assert rejected == {3: "not_a_json_object", 4: "unknown_case"}


def test_open_cases_skip_events_with_cases(spark, sf01):
    t = jobs.Pipeline(spark, sf01).tables
    new = cases.open_cases(t.decision_log, t.cases)
    assert new.join(t.cases, "event_id", "left_semi").count() == 0
    assert new.select("event_id").distinct().count() == new.count()
    assert new.join(t.cases.select("case_id"), "case_id", "left_semi").count() == 0


def test_case_stats_rate_may_exceed_case_rate(spark, sf01):
    r = jobs.case_stats(spark, sf01).collect()[0]
    assert r["total_cases"] == r["open_cases"] + r["in_progress_cases"] + r["closed_cases"]
    assert r["fraud_rate_rows"] >= r["fraud_rate_cases"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_matching_plan_has_no_python_or_cartesian(spark, sf01):
    p = jobs.Pipeline(spark, sf01)
    plan = _plan(p.rule_matches) + _plan(p.list_matches) + _plan(p.with_velocity)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_velocity_windows_are_partitioned_by_key_and_slice(spark, sf01):
    plan = _plan(jobs.Pipeline(spark, sf01).with_velocity)
    assert "Window" in plan and "SinglePartition" not in plan
