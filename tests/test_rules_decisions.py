"""Rule dry run and matching, list folding, screening and decision branches."""

import datetime as dt

from pyspark.sql import functions as F

from payscreen.operators import decisions, rules
from payscreen.plans import jobs

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
RULES = "id string, name string, expression string, action string, priority int, enabled boolean, description string, metadata string"


def _ctx(spark):
    return spark.createDataFrame(
        [("t", "e1", T0, 1500.0, "RU", "US", "x1"), ("t", "e2", T0, 10.0, "FR", "FR", "5411")],
        "tenant_id string, event_id string, received_at timestamp, amount double, geo string, user_home_geo string, mcc string",
    )


def test_check_rules_flags_invalid_conditions(spark):
    r = spark.createDataFrame(
        [
            ("ok", "ok", "amount > 1000 AND geo != user_home_geo", "review", 1, True, None, None),
            ("empty", "empty", "  ", "review", 1, True, None, None),
            ("quote", "quote", "geo = 'RU", "review", 1, True, None, None),
            ("andor", "andor", "amount > 1 AND OR geo = 'RU'", "deny", 1, True, None, None),
            ("unknown", "unknown", "velocity_score > 3", "review", 1, True, None, None),
            ("notbool", "notbool", "amount + 1", "review", 1, True, None, None),
            ("cast", "cast", "CAST(mcc AS INT) > 0", "review", 1, True, None, None),
        ],
        RULES,
    )
    checks = {c.id: c for c in rules.check_rules(_ctx(spark), r)}
    assert checks["ok"].valid and checks["ok"].hit_count == 1
    for bad in ("empty", "quote", "andor", "unknown", "notbool"):
        assert not checks[bad].valid and checks[bad].error and checks[bad].hit_count is None
    ansi = spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert checks["cast"].valid is (not ansi)


def test_apply_rules_orders_by_priority_and_skips_disabled(spark):
    r = spark.createDataFrame(
        [
            ("a", "low", "amount > 1", "review", 1, True, None, None),
            ("b", "high", "amount > 1", "deny", 10, True, "big", '{"k":1}'),
            ("c", "off", "amount > 1", "deny", 99, False, None, None),
        ],
        RULES,
    )
    ctx = _ctx(spark)
    usable = rules.usable_rules(r, rules.check_rules(ctx, r))
    out = {row["event_id"]: row["rule_matches"] for row in rules.apply_rules(ctx, usable).collect()}
    assert [m["id"] for m in out["e1"]] == ["b", "a"]
    assert out["e1"][1]["reason"] == "Rule low matched" and out["e1"][0]["reason"] == "big"


OPS = "op_id bigint, list_type string, field string, value string, op string, ttl_seconds bigint, ts timestamp, actor string, reason string"


def test_list_folding(spark):
    def h(n):
        return T0 + dt.timedelta(hours=n)

    ops = spark.createDataFrame(
        [
            (1, "deny", "user_id", "u1", "add", None, h(0), "a", None),
            (2, "deny", "user_id", "u2", "add", 3600, h(0), "a", None),
            (3, "deny", "user_id", "u3", "add", None, h(0), "a", None),
            (4, "deny", "user_id", "u3", "remove", None, h(1), "a", None),
            (5, "deny", "ip_address", "1.2.3.4", "add", None, h(0), "a", None),
            (6, "deny", "ip_address", None, "clear", None, h(2), "a", None),
            (7, "deny", "ip_address", "5.6.7.8", "add", None, h(3), "a", None),
            (7, "deny", "ip_address", "5.6.7.8", "add", None, h(3), "a", None),
        ],
        OPS,
    )
    members = {(r["field"], r["value"]) for r in rules.list_membership(ops, h(5)).collect()}
    assert members == {("user_id", "u1"), ("ip_address", "5.6.7.8")}


def _screened(spark, deny, hits, score, two_fa):
    df = spark.createDataFrame(
        [(deny, hits, score, two_fa)], "should_deny boolean, rule_hits array<string>, score double, has_initial_2fa boolean"
    )
    return decisions.decide(df).collect()[0]


def test_decision_branches_with_and_without_2fa(spark):
    scores = [0.49, 0.50, 0.70, 0.71, None]
    with_2fa = [_screened(spark, False, [], s, True)["decision"] for s in scores]
    without = [_screened(spark, False, [], s, False)["decision"] for s in scores]
    assert with_2fa == ["ALLOW", "ALLOW", "ALLOW", "CHALLENGE", "CHALLENGE"]
    assert without == ["ALLOW", "CHALLENGE", "CHALLENGE", "CHALLENGE", "CHALLENGE"]


def test_decision_reasons(spark):
    r = _screened(spark, True, ["A", "B", "C", "D"], 0.1, False)
    assert r["decision"] == "DENY" and r["reasons"] == ["Critical security rule triggered", "Rules: A, B, C"] and not r["requires_2fa"]
    r = _screened(spark, False, ["A", "B", "C"], 0.805, False)
    assert r["reasons"] == ["High risk score: 0.81", "Risk factors: amount_category, trans_hour, amt", "Rules triggered: A, B, C"]
    assert r["requires_2fa"]
    r = _screened(spark, False, [], 0.2, False)
    assert r["reasons"] == ["Low risk score: 0.20", "No security rules triggered"]
    r = _screened(spark, False, ["A", "B", "C"], 0.2, False)
    assert r["reasons"] == ["Low risk score: 0.20", "Minor rules triggered: A, B"]
    assert _screened(spark, False, [], None, True)["reasons"] == ["Unable to compute risk score"]


def test_challenge_types(spark):
    dec = spark.createDataFrame(
        [(f"d{i}", f"e{i}", "t", s, T0) for i, (s, _) in enumerate([(0.30, 100), (0.95, 25), (0.45, 150), (0.65, 1500), (0.85, 5000), (0.31, 15000)])],
        "decision_id string, event_id string, tenant_id string, score double, created_at timestamp",
    )
    pay = spark.createDataFrame(
        [(f"e{i}", "t", float(a), "u") for i, a in enumerate([100, 25, 150, 1500, 5000, 15000])], "event_id string, tenant_id string, amount double, user_id string"
    )
    out = {r["decision_id"]: r["challenge_type"] for r in decisions.issue_challenges(dec, pay).collect()}
    assert out == {"d1": "NONE", "d2": "OTP_SMS", "d3": "BIOMETRIC", "d4": "PUSH_NOTIFICATION", "d5": "HARDWARE_TOKEN"}


def test_first_outcome_after_the_challenge_moves_it(spark, sf01):
    # Made-up challenges and answers for the test.
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    challenges = spark.createDataFrame([(d, "PENDING", T0) for d in "abcd"], "decision_id string, status string, created_at timestamp")
    answers = [("a", "FAILED", at(2)), ("a", "COMPLETED", at(1)), ("b", "COMPLETED", at(-1)), ("b", "FAILED", at(3)), ("c", "FAILED", at(-1)), ("x", "FAILED", at(1))]
    outcomes = spark.createDataFrame(answers, "decision_id string, outcome string, ts timestamp")
    got = {r.decision_id: r.status for r in decisions.resolve_challenges(challenges, outcomes).collect()}
    assert got == {"a": "COMPLETED", "b": "FAILED", "c": "PENDING", "d": "PENDING"}
    stored = {r.status for r in jobs.resolve_challenges(spark, sf01).select("status").distinct().collect()}
    assert stored == {"PENDING", "COMPLETED", "FAILED"}


def test_screening_end_to_end(spark, sf01):
    s = jobs.screen_payments(spark, sf01)
    assert s.filter("allow_listed AND (should_deny OR size(rule_hits) > 0)").count() == 0
    assert s.filter("allow_listed").count() > 0 and s.filter("should_deny").count() > 0
    listed = s.filter("allow_listed").select("reasons").first()[0]
    assert listed == ["Transaction on allow list"]
    d = jobs.decide_payments(spark, sf01)
    assert {r[0] for r in d.select("decision").distinct().collect()} == {"ALLOW", "CHALLENGE", "DENY"}
    assert d.filter(F.col("requires_2fa") != (F.col("decision") == "CHALLENGE")).count() == 0
