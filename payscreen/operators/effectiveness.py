"""What rules and strong authentication achieve, judged by fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .decisions import ISSUE_CHALLENGES_SQL


def fraud_events(labels: DataFrame) -> DataFrame:
    """Every labelled event once, with fraud: whether any label says fraud or chargeback."""
    return labels.groupBy("event_id").agg(F.max(F.col("label").isin("fraud", "chargeback")).alias("fraud"))


def rule_effectiveness(dec: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Hits of every rule, how many were fraud, and the fraud that no other rule caught.

    Rules never hit have zero counts; rules that only decisions name have no name."""
    ids = F.array_distinct(F.filter("rule_hits", lambda r: r.isNotNull()))
    rows = dec.select("event_id", ids.alias("ids")).join(fraud_events(labels), "event_id", "left")
    # The null entry counts each decision once, for the total that recall needs.
    every = F.array_append("ids", F.lit(None).cast("string"))
    hits = rows.select("fraud", (F.size("ids") == 1).alias("sole"), F.explode(every).alias("rule_id"))
    counts = hits.groupBy("rule_id").agg(
        F.count("*").alias("hits"),
        F.count("fraud").alias("labelled_hits"),
        F.count_if("fraud").alias("fraud_hits"),
        F.count_if(F.col("fraud") & F.col("sole")).alias("sole_fraud_hits"),
    )
    known = rules.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"), "enabled")
    total = F.max(F.when(F.col("rule_id").isNull(), F.col("fraud_hits"))).over(Window.partitionBy())
    zero = F.lit(0).cast("long")
    table = known.join(counts, "rule_id", "full").withColumn("total", total).where("rule_id is not null")
    table = table.fillna(0, ["hits", "labelled_hits", "fraud_hits", "sole_fraud_hits"])
    return table.select(
        "rule_id", "rule_name", "enabled", "hits", "labelled_hits", "fraud_hits",
        (F.col("fraud_hits") / F.nullif("labelled_hits", zero)).alias("precision"),
        (F.col("fraud_hits") / F.nullif("total", zero)).alias("recall"),
        "sole_fraud_hits",
    )


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Median of a whole-number column per key: the mean of the middle two for an even number.

    Values are counted in bins of a million; only the bins that hold the middle are ranked,
    so no group is sorted or held as a whole."""
    rows = rows.where(F.col(value).isNotNull()).select(key, value, F.floor(F.col(value) / 1_000_000).alias("bin"))
    upto = Window.partitionBy(key).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = rows.groupBy(key, "bin").agg(F.count("*").alias("n"))
    bins = bins.select(key, "bin", (F.sum("n").over(upto) - F.col("n")).alias("before"), "n", F.sum("n").over(Window.partitionBy(key)).alias("many"))
    low, high = F.floor((F.col("many") + 1) / 2), F.floor(F.col("many") / 2) + 1
    inside = lambda place: (place > F.col("before")) & (place <= F.col("before") + F.col("n"))
    middle = rows.join(bins.where(inside(low) | inside(high)), [key, "bin"])
    place = F.col("before") + F.row_number().over(Window.partitionBy(key, "bin").orderBy(value))
    return middle.withColumn("place", place).where((F.col("place") == low) | (F.col("place") == high)).groupBy(key).agg(F.avg(value).alias("median"))


def challenge_results(challenges: DataFrame, outcomes: DataFrame, labels: DataFrame) -> DataFrame:
    """Per challenge type: passed, failed and unanswered challenges, the median time to answer,
    and fraud that passed anyway. The first answer after a challenge settles it."""
    asked = challenges.select("decision_id", "event_id", "challenge_type", "created_at")
    answers = outcomes.join(asked.select("decision_id", "created_at"), "decision_id").where("ts >= created_at")
    first = answers.groupBy("decision_id").agg(F.min(F.struct("ts", "outcome_id", "outcome")).alias("first"))
    rows = asked.join(first, "decision_id", "left").join(fraud_events(labels), "event_id", "left")
    took = F.unix_micros("first.ts") - F.unix_micros("created_at")
    rows = rows.select("challenge_type", "fraud", F.col("first.outcome").alias("outcome"), took.alias("took"))
    completed, failed = F.count_if(F.col("outcome") == "COMPLETED"), F.count_if(F.col("outcome") == "FAILED")
    counts = rows.groupBy("challenge_type").agg(
        F.count("*").alias("issued"),
        completed.alias("completed"),
        failed.alias("failed"),
        (F.count("*") - completed - failed).alias("pending"),
        F.count_if((F.col("outcome") == "COMPLETED") & F.col("fraud")).alias("fraud_completed"),
    )
    settled = F.nullif(F.col("completed") + F.col("failed"), F.lit(0).cast("long"))
    return counts.join(exact_median(rows, "challenge_type", "took"), "challenge_type", "left").select(
        "challenge_type", "issued", "completed", "failed", "pending",
        (F.col("completed") / settled).alias("success_rate"),
        (F.col("median") / 1_000_000).alias("median_answer_s"),
        "fraud_completed",
    )


RULE_EFFECTIVENESS_SQL = """
WITH l AS (SELECT event_id, bool_or(label IN ('fraud', 'chargeback')) AS fraud FROM fraud_labels GROUP BY event_id),
d AS (SELECT decision_id, list_distinct(rule_hits) AS ids, fraud FROM decision_log LEFT JOIN l USING (event_id)),
h AS (SELECT unnest(ids) AS rule_id, len(ids) = 1 AS sole, fraud FROM d),
c AS (SELECT rule_id, count(*) AS hits, count(fraud) AS labelled_hits, count(*) FILTER (WHERE fraud) AS fraud_hits,
             count(*) FILTER (WHERE fraud AND sole) AS sole_fraud_hits FROM h GROUP BY rule_id)
SELECT coalesce(r.id, c.rule_id) AS rule_id, r.name AS rule_name, r.enabled, coalesce(hits, 0) AS hits,
       coalesce(labelled_hits, 0) AS labelled_hits, coalesce(fraud_hits, 0) AS fraud_hits,
       fraud_hits / nullif(labelled_hits, 0) AS precision,
       coalesce(fraud_hits, 0) / nullif((SELECT count(*) FROM d WHERE fraud), 0) AS recall,
       coalesce(sole_fraud_hits, 0) AS sole_fraud_hits
FROM fraud_rules r FULL JOIN c ON r.id = c.rule_id
"""

CHALLENGE_RESULTS_SQL = "WITH c AS (" + ISSUE_CHALLENGES_SQL + """),
l AS (SELECT event_id, bool_or(label IN ('fraud', 'chargeback')) AS fraud FROM fraud_labels GROUP BY event_id),
a AS (SELECT o.decision_id, o.outcome, o.ts FROM challenge_outcomes o JOIN c ON c.decision_id = o.decision_id AND o.ts >= c.created_at
      QUALIFY row_number() OVER (PARTITION BY o.decision_id ORDER BY o.ts, o.outcome_id) = 1)
SELECT challenge_type, count(*) AS issued, count(*) FILTER (WHERE outcome = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed, count(*) FILTER (WHERE outcome IS NULL) AS pending,
       count(*) FILTER (WHERE outcome = 'COMPLETED') / nullif(count(outcome), 0) AS success_rate,
       median(epoch_us(ts) - epoch_us(created_at)) / 1e6 AS median_answer_s,
       count(*) FILTER (WHERE outcome = 'COMPLETED' AND fraud) AS fraud_completed
FROM c LEFT JOIN a USING (decision_id) LEFT JOIN l USING (event_id) GROUP BY challenge_type
"""
