"""Screening outcome, explained decisions, score blending and step-up challenges."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ingest import ACCEPTED_PAYMENTS_CTE, PAYMENT_KEY, ROW_KEY
from .rules import LIST_FIELDS

ALLOW_LIST_REASON = "Transaction on allow list"


def _field_rank(c: Column) -> Column:
    ranks = F.create_map(*[x for i, f in enumerate(LIST_FIELDS) for x in (F.lit(f), F.lit(i))])
    return F.element_at(ranks, c)


def screen(payments: DataFrame, list_matches: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Combine list and rule matches per payment.

    An allow match without a deny match skips the rules. Otherwise should_deny is a
    deny match or a matched 'deny' rule, should_review a matched 'review' rule, and
    the reasons are deny-list reasons, allow-list reasons (each in field order),
    then rule reasons in rule order. The per-payment list matches are at most one
    per (list, field), so the collected arrays are bounded.
    """
    lists = list_matches.groupBy(*ROW_KEY).agg(
        F.array_sort(
            F.collect_list(F.when(F.col("list_type") == "deny", F.struct(_field_rank(F.col("field")).alias("r"), F.col("reason"))))
        ).alias("_deny"),
        F.array_sort(
            F.collect_list(F.when(F.col("list_type") == "allow", F.struct(_field_rank(F.col("field")).alias("r"), F.col("reason"))))
        ).alias("_allow"),
    )
    j = payments.select(*ROW_KEY).join(rule_matches, ROW_KEY, "left").join(lists, ROW_KEY, "left")
    deny = F.coalesce(F.transform("_deny", lambda x: x["reason"]), F.array().cast("array<string>"))
    allow = F.coalesce(F.transform("_allow", lambda x: x["reason"]), F.array().cast("array<string>"))
    matches = F.coalesce(F.col("rule_matches"), F.array())
    allow_listed = (F.size(allow) > 0) & (F.size(deny) == 0)
    rule_deny = F.exists(matches, lambda m: m["action"] == "deny")
    rule_review = F.exists(matches, lambda m: m["action"] == "review")
    return j.select(
        *ROW_KEY,
        allow_listed.alias("allow_listed"),
        F.when(allow_listed, F.lit(False)).otherwise((F.size(deny) > 0) | rule_deny).alias("should_deny"),
        F.when(allow_listed, F.lit(False)).otherwise(rule_review).alias("should_review"),
        F.when(allow_listed, F.array().cast("array<string>")).otherwise(F.transform(matches, lambda m: m["name"])).alias("rule_hits"),
        F.when(allow_listed, F.array(F.lit(ALLOW_LIST_REASON))).otherwise(
            F.concat(deny, allow, F.transform(matches, lambda m: m["reason"]))
        ).alias("reasons"),
        F.when(allow_listed, F.array()).otherwise(matches).alias("_matches"),
    )


def latest_scores(decisions: DataFrame) -> DataFrame:
    """The score of the latest stored decision (created_at, then decision_id) per payment key."""
    return decisions.groupBy(*PAYMENT_KEY).agg(F.max(F.struct("created_at", "decision_id", "score")).alias("_d")).select(
        *PAYMENT_KEY, F.col("_d.score").cast("double").alias("score")
    )


def _two_places(score: Column) -> Column:
    """Score as text with two places, rounded half up on its decimal value."""
    return F.round(score.cast("decimal(20,10)"), 2).cast("decimal(12,2)").cast("string")


TOP_FEATURES = "amount_category, trans_hour, amt"


def decide(
    screened: DataFrame,
    low: float = 0.5,
    high: float = 0.7,
    high_risk_action: str = "CHALLENGE",
    top_features: str = TOP_FEATURES,
) -> DataFrame:
    """Decision, 2FA flag and ordered reasons; the first matching line wins.

    Needs should_deny, score (double, null when no model score), rule_hits and
    has_initial_2fa. NaN scores are treated as missing. A high score gives
    CHALLENGE by default (``high_risk_action='DENY'`` is the stricter policy).
    """
    score = F.when(~F.isnan("score"), F.col("score"))
    s = _two_places(score)
    hits = F.coalesce(F.col("rule_hits"), F.array().cast("array<string>"))
    has_hits = F.size(hits) > 0
    first3 = F.array_join(F.slice(hits, 1, 3), ", ")
    first2 = F.array_join(F.slice(hits, 1, 2), ", ")
    none = F.array().cast("array<string>")

    def when_hits(text: Column) -> Column:
        return F.when(has_hits, F.array(text)).otherwise(none)

    two_fa = F.coalesce(F.col("has_initial_2fa"), F.lit(False))
    decision = (
        F.when(F.col("should_deny"), "DENY")
        .when(score.isNull(), "CHALLENGE")
        .when(score > high, high_risk_action)
        .when((score >= low) & two_fa, "ALLOW")
        .when(score >= low, "CHALLENGE")
        .otherwise("ALLOW")
    )
    reasons = (
        F.when(F.col("should_deny"), F.concat(F.array(F.lit("Critical security rule triggered")), when_hits(F.concat(F.lit("Rules: "), first3))))
        .when(score.isNull(), F.array(F.lit("Unable to compute risk score")))
        .when(
            score > high,
            F.concat(
                F.array(F.concat(F.lit("High risk score: "), s)),
                F.array(F.lit(f"Risk factors: {top_features}")) if top_features else none,
                when_hits(F.concat(F.lit("Rules triggered: "), first3)),
            ),
        )
        .when((score >= low) & two_fa, F.array(F.concat(F.lit("Medium risk score: "), s), F.lit("2FA already validated")))
        .when(score >= low, F.array(F.concat(F.lit("Medium risk score: "), s), F.lit("2FA required for verification")))
        .otherwise(
            F.array(
                F.concat(F.lit("Low risk score: "), s),
                F.when(has_hits, F.concat(F.lit("Minor rules triggered: "), first2)).otherwise(F.lit("No security rules triggered")),
            )
        )
    )
    return screened.withColumn("decision", decision).withColumn("requires_2fa", F.col("decision") == "CHALLENGE").withColumn(
        "reasons", reasons
    )


SEVERITY_SCORE = {"high": 0.9, "medium": 0.6, "low": 0.3}
ACTION_SCORE = {"deny": 1.0, "challenge": 0.7, "review": 0.5, "allow": 0.0}


def rule_scores(rules: DataFrame) -> dict[str, float]:
    """A score per rule id: metadata ``score`` if given, else from metadata severity,
    else from the action. The rule table is small and read on the driver."""
    rows = rules.select(
        "id",
        "action",
        F.get_json_object("metadata", "$.score").alias("score"),
        F.get_json_object("metadata", "$.severity").alias("severity"),
    ).collect()
    out = {}
    for r in rows:
        value = None
        if r["score"] is not None:
            try:
                value = float(r["score"])
            except ValueError:
                value = None
        if value is None and r["severity"] in SEVERITY_SCORE:
            value = SEVERITY_SCORE[r["severity"]]
        if value is None:
            value = ACTION_SCORE.get(r["action"], 0.0)
        out[r["id"]] = value
    return out


def blend_scores(decisions: DataFrame, scores: dict[str, float], model_weight: float = 0.7) -> DataFrame:
    """rule_score = highest score among the decision's matched rules (0 if none);
    blended = model_weight * model score + (1 - model_weight) * rule_score.

    The rule scores are a literal map in the expression: no join, no shuffle.
    """
    lookup = F.create_map(*[x for k, v in sorted(scores.items()) for x in (F.lit(k), F.lit(float(v)))]) if scores else None
    hits = F.coalesce(F.col("rule_hits"), F.array().cast("array<string>"))
    if lookup is None:
        rule_score = F.lit(0.0)
    else:
        rule_score = F.coalesce(F.array_max(F.transform(hits, lambda h: F.try_element_at(lookup, h))), F.lit(0.0))
    model = F.col("score").cast("double")
    return decisions.select(
        "decision_id",
        "event_id",
        model.alias("model_score"),
        rule_score.alias("rule_score"),
        (F.lit(model_weight) * model + F.lit(1 - model_weight) * rule_score).alias("blended_score"),
    )


def screening_counts(screened: DataFrame, list_matches: DataFrame) -> DataFrame:
    """Counters of the screening step: outcomes, rule matches by action, list matches."""
    outcome = (
        F.when(F.col("allow_listed"), "allowed")
        .when(F.col("should_deny"), "denied")
        .when(F.col("should_review"), "review")
        .otherwise("approved")
    )
    outcomes = screened.groupBy(outcome.alias("value")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("outcome").alias("dimension"), "value", "count"
    )
    rules = (
        screened.filter(~F.col("allow_listed"))
        .select(F.explode(F.array_distinct(F.transform("_matches", lambda m: F.concat(m["id"], F.lit(":"), m["action"])))).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("rule").alias("dimension"), "value", "count")
    )
    lists = list_matches.groupBy(F.col("list_type").alias("value")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("list").alias("dimension"), "value", "count"
    )
    return outcomes.unionByName(rules).unionByName(lists).filter("count > 0")


# --- Strong customer authentication ---------------------------------------


def challenge_type(amount: Column, score: Column, use_amount: bool = True) -> Column:
    by_score = (
        F.when(score < 0.3, "NONE")
        .when(score < 0.5, "OTP_SMS")
        .when(score < 0.7, "BIOMETRIC")
        .when(score < 0.9, "PUSH_NOTIFICATION")
        .otherwise("HARDWARE_TOKEN")
    )
    if not use_amount:
        return by_score
    return F.when(amount < 30, "NONE").when(amount > 10000, "HARDWARE_TOKEN").otherwise(by_score)


def issue_challenges(decisions: DataFrame, first_payments: DataFrame, threshold: float = 0.3, use_amount: bool = True) -> DataFrame:
    """One PENDING challenge per decision scored above ``threshold``, whatever the
    decision; even a NONE challenge is issued. Amount and user come from the
    payment's earliest-received accepted request."""
    pay = first_payments.select(*PAYMENT_KEY, "amount", "user_id")
    d = decisions.filter(F.col("score") > F.lit(threshold)).join(pay, PAYMENT_KEY, "left")
    risk = F.col("score").cast("double")
    return d.select(
        "decision_id",
        "event_id",
        "user_id",
        risk.alias("risk_score"),
        challenge_type(F.col("amount"), risk, use_amount).alias("challenge_type"),
        F.lit("PENDING").alias("status"),
        "created_at",
    )


def resolve_challenges(challenges: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current state: only PENDING challenges move, to COMPLETED or FAILED; the first
    outcome (by time, then by status text) wins and later ones are ignored. An outcome
    dated before its challenge finds nothing to move."""
    key = ["decision_id", "created_at"]
    first = (
        outcomes.filter(F.col("outcome").isin("COMPLETED", "FAILED"))
        .select("decision_id", "outcome", "ts")
        .join(challenges.select(*key).distinct(), "decision_id")
        .filter(F.col("ts") >= F.col("created_at"))
        .groupBy(*key)
        .agg(F.min(F.struct("ts", "outcome")).alias("_o"))
    )
    j = challenges.join(first, key, "left")
    moves = (F.col("status") == "PENDING") & F.col("_o").isNotNull()
    return j.select(
        *[c for c in challenges.columns if c != "status"],
        F.when(moves, F.col("_o.outcome")).otherwise(F.col("status")).alias("status"),
        F.when(moves, F.col("_o.ts")).alias("completed_at"),
    )


def pending_challenges(challenges: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Pending challenges by type created in (as_of - 24 h, as_of]."""
    since = as_of - _dt.timedelta(days=1)
    c = F.col("created_at")
    return (
        challenges.filter((F.col("status") == "PENDING") & (c > F.lit(since)) & (c <= F.lit(as_of)))
        .groupBy("challenge_type")
        .agg(F.count(F.lit(1)).alias("pending"))
    )


ISSUE_CHALLENGES_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """
SELECT d.decision_id, d.event_id, f.user_id, CAST(d.score AS DOUBLE) AS risk_score,
       CASE WHEN f.amount < 30 THEN 'NONE' WHEN f.amount > 10000 THEN 'HARDWARE_TOKEN'
            WHEN d.score < 0.3 THEN 'NONE' WHEN d.score < 0.5 THEN 'OTP_SMS' WHEN d.score < 0.7 THEN 'BIOMETRIC'
            WHEN d.score < 0.9 THEN 'PUSH_NOTIFICATION' ELSE 'HARDWARE_TOKEN' END AS challenge_type,
       'PENDING' AS status, d.created_at
FROM decision_log d LEFT JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
WHERE d.score > 0.3
"""

PENDING_CHALLENGES_SQL = "WITH c AS (" + ISSUE_CHALLENGES_SQL.replace("WITH RECURSIVE ", "WITH RECURSIVE ", 1) + """)
SELECT challenge_type, count(*) AS pending FROM c
WHERE created_at > TIMESTAMPTZ '2025-03-02 00:00:00+00' AND created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00'
GROUP BY challenge_type
"""

RESOLVE_CHALLENGES_SQL = "WITH c AS (" + ISSUE_CHALLENGES_SQL + """)
, o AS (SELECT c.decision_id, a.outcome, a.ts, row_number() OVER (PARTITION BY c.decision_id ORDER BY a.ts, a.outcome) AS n
      FROM c JOIN challenge_outcomes a ON a.decision_id = c.decision_id AND a.ts >= c.created_at WHERE a.outcome IN ('COMPLETED', 'FAILED'))
SELECT c.decision_id, event_id, user_id, risk_score, challenge_type, created_at, coalesce(o.outcome, status) AS status, o.ts AS completed_at
FROM c LEFT JOIN o ON o.decision_id = c.decision_id AND o.n = 1
"""

BLEND_SCORES_SQL = """
WITH rs AS (
  SELECT id, coalesce(TRY_CAST(json_extract_string(metadata, '$.score') AS DOUBLE),
                      CASE json_extract_string(metadata, '$.severity') WHEN 'high' THEN 0.9 WHEN 'medium' THEN 0.6 WHEN 'low' THEN 0.3 END,
                      CASE action WHEN 'deny' THEN 1.0 WHEN 'challenge' THEN 0.7 WHEN 'review' THEN 0.5 ELSE 0.0 END) AS rule_score
  FROM fraud_rules
),
hits AS (SELECT d.decision_id, max(rs.rule_score) AS rule_score
         FROM (SELECT decision_id, unnest(rule_hits) AS rule_id FROM decision_log) d JOIN rs ON rs.id = d.rule_id GROUP BY d.decision_id)
SELECT d.decision_id, d.event_id, CAST(d.score AS DOUBLE) AS model_score, coalesce(h.rule_score, 0.0) AS rule_score,
       0.7 * CAST(d.score AS DOUBLE) + 0.3 * coalesce(h.rule_score, 0.0) AS blended_score
FROM decision_log d LEFT JOIN hits h ON d.decision_id = h.decision_id
"""
