"""Evaluation of stored scores against fraud feedback.

A labelled score is a decision with a score whose event has at least one label;
y = 1 when any label of the event is 'fraud' or 'chargeback'. Exact metrics that
need ranks (AUC, sweeps) aggregate to one row per distinct score first: stored
scores have four decimal places, so there are at most 10,001 of them whatever
the volume, and the ordered pass runs over that small table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .ingest import ACCEPTED_PAYMENTS_CTE, VALID_PAYMENTS_CTE


def event_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("event_id").agg(F.max(F.col("label").isin("fraud", "chargeback").cast("int")).alias("y"))


def labelled_scores(dec: DataFrame, labels: DataFrame) -> DataFrame:
    d = dec.filter(F.col("score").isNotNull()).select("decision_id", "tenant_id", "event_id", F.col("score").cast("double").alias("score"), "created_at")
    return d.join(event_labels(labels), "event_id")


def _auc_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """AUC per group from (group, score, pos, neg) rows, ties counting half."""
    w = Window.partitionBy(*by).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    c = counts.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    g = c.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return g.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def score_counts(scored: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(scored: DataFrame, label: str = "y", score: str = "score") -> DataFrame:
    counts = score_counts(scored, label, score).withColumn("_g", F.lit(0))
    return _auc_from_counts(counts, ["_g"]).drop("_g")


def rolling_auc(scored: DataFrame, days: int = 7) -> DataFrame:
    """AUC per day over the trailing ``days`` days (the day itself included)."""
    per_day = scored.groupBy(utc_date("created_at").alias("_d"), "score").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    target_days = per_day.select(F.col("_d").alias("day")).distinct()
    spread = per_day.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_o"), "_d", "score", "pos", "neg").select(
        F.date_add("_d", F.col("_o")).alias("day"), "score", "pos", "neg"
    )
    counts = spread.join(target_days, "day", "left_semi").groupBy("day", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_counts(counts, ["day"])


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = F.col("score") > threshold
    y = F.col("y") == 1
    m = scored.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    rows = m.select(
        "tp", "fp", "tn", "fn",
        F.array(
            F.struct(F.lit("legit").alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
            F.struct(F.lit("fraud").alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
            F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"), n.alias("support")),
            F.struct(
                F.lit("weighted avg").alias("class"),
                div(p0 * s0 + p1 * s1, n).alias("precision"),
                div(r0 * s0 + r1 * s1, n).alias("recall"),
                div(f0 * s0 + f1 * s1, n).alias("f1"),
                n.alias("support"),
            ),
            F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), div(tp + tn, n).alias("f1"), n.alias("support")),
        ).alias("_r"),
    )
    return rows.select(F.explode("_r").alias("r"), "tp", "fp", "tn", "fn").select(
        "r.class", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"), "tp", "fp", "tn", "fn"
    )


def _confusion(score, y, threshold: float) -> dict:
    """Counts of right and wrong predictions, as aggregates by name."""
    pred, fraud = score > threshold, y == 1
    cells = {"tp": pred & fraud, "fp": pred & ~fraud, "tn": ~pred & ~fraud, "fn": ~pred & fraud}
    return {name: F.count_if(cell).alias(name) for name, cell in cells.items()}


def _rates() -> list:
    """False-positive rate and recall from the counts, null where there is nothing to count."""
    return [F.try_divide("fp", F.col("fp") + F.col("tn")).alias("fpr"), F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall")]


#: How payments are cut up to see where scores go wrong.
SEGMENTS = {"country": "merchant_country", "channel": "channel", "merchant_category": "mcc"}


def segment_error_rates(scored: DataFrame, first_payments: DataFrame, threshold: float = 0.5, max_fpr: float = 0.05) -> DataFrame:
    """Errors of labelled scores for each value of each segment, in one pass.

    ``scored`` has tenant_id, event_id, score and y. A score without a payment counts under the
    value null, so each segment adds up to all scores. A value is flagged if its
    false-positive rate is above ``max_fpr``."""
    names = list(SEGMENTS)
    # Only the payments that have a labelled score are paired with it.
    keys = scored.select("tenant_id", "event_id").distinct()
    payments = first_payments.select("tenant_id", "event_id", *[F.col(c).alias(name) for name, c in SEGMENTS.items()]).join(keys, ["tenant_id", "event_id"], "left_semi")
    rows = scored.join(payments, ["tenant_id", "event_id"], "left")
    cut = rows.groupingSets([[F.col(name)] for name in names], *names)
    counts = cut.agg(*_confusion(F.col("score"), F.col("y"), threshold).values(), *[F.grouping(name).alias(f"_without_{name}") for name in names])
    which = F.coalesce(*[F.when(F.col(f"_without_{name}") == 0, F.lit(name)) for name in names])
    value = F.coalesce(*[F.when(F.col(f"_without_{name}") == 0, F.col(name)) for name in names])
    out = counts.select(which.alias("segment"), value.alias("value"), "tp", "fp", "tn", "fn", *_rates())
    return out.withColumn("flagged", F.coalesce(F.col("fpr") > max_fpr, F.lit(False)))


def model_versions(dec: DataFrame, labels: DataFrame, baseline: str, threshold: float = 0.5, bins: int = 10) -> DataFrame:
    """Model versions side by side: latency, decisions, score drift from ``baseline`` (KL
    divergence of smoothed histograms) and errors on labelled scores."""
    rows = dec.join(event_labels(labels), "event_id", "left").withColumn("score", F.col("score").cast("double"))
    labelled = F.when(F.col("score").isNotNull(), F.col("y"))
    share = lambda decision: (100 * F.count_if(F.col("decision") == decision) / F.count("*")).alias(f"{decision.lower()}_pct")
    bin_ = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1))
    in_bin = [F.count_if(bin_ == b) for b in range(bins)]
    each = rows.groupBy("model_version").agg(
        F.count("*").alias("decisions"),
        F.percentile("latency_ms", F.lit(0.95)).alias("p95_latency_ms"),
        F.avg("score").alias("mean_score"),
        share("ALLOW"),
        share("CHALLENGE"),
        share("DENY"),
        F.array(*in_bin).alias("own"),
        F.count("score").alias("scores"),
        *_confusion(F.col("score"), labelled, threshold).values(),
    )
    # One row per version; the baseline's histogram joins them all.
    base = each.where(F.col("model_version") == baseline).select(F.lit(1).alias("one"), F.col("own").alias("base"), F.col("scores").alias("base_scores"))
    both = each.withColumn("one", F.lit(1)).join(base, "one", "left")
    p = lambda counts, total: F.transform(counts, lambda n: (n + 1) / (F.col(total) + bins))
    terms = F.zip_with(p("base", "base_scores"), p("own", "scores"), lambda p, q: q * F.log(q / p))
    drift = F.when((F.col("scores") > 0) & (F.col("base_scores") > 0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x))
    return both.select("model_version", "decisions", "p95_latency_ms", "mean_score", "allow_pct", "challenge_pct", "deny_pct", drift.alias("score_drift"), *_rates())


def band_mix(scored: DataFrame, low: float = 0.5, high: float = 0.7) -> DataFrame:
    s = F.col("score")
    return scored.groupBy("y").agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(100 * F.avg((s < low).cast("double")), 2).alias("low_pct"),
        F.round(100 * F.avg(((s >= low) & (s < high)).cast("double")), 2).alias("mid_pct"),
        F.round(100 * F.avg((s >= high).cast("double")), 2).alias("high_pct"),
    ).select(F.col("y").cast("int"), "rows", "low_pct", "mid_pct", "high_pct")


def fit_stretch(scored: DataFrame, legit_q: float = 0.9, fraud_q: float = 0.5, legit_to: float = 0.5, fraud_to: float = 0.75) -> DataFrame:
    """Linear calibration mapping the legitimate 90th percentile to 0.50 and the
    fraud median to 0.75. Fails when a class is empty or the percentiles do not
    increase, instead of returning a degenerate calibration."""
    row = scored.agg(
        F.percentile(F.when(F.col("y") == 0, F.col("score")), F.lit(legit_q)).alias("legit_p90"),
        F.percentile(F.when(F.col("y") == 1, F.col("score")), F.lit(fraud_q)).alias("fraud_p50"),
    ).collect()[0]
    lp, fp = row["legit_p90"], row["fraud_p50"]
    if lp is None or fp is None:
        raise ValueError("calibration needs both classes")
    if not fp - lp > 0:
        raise ValueError(f"calibration denominator not positive: fraud median {fp} <= legit p90 {lp}")
    scale = (fraud_to - legit_to) / (fp - lp)
    offset = legit_to - scale * lp
    spark = scored.sparkSession
    return spark.createDataFrame([(float(lp), float(fp), float(scale), float(offset))], "legit_p90 double, fraud_p50 double, scale double, offset double")


def calibrate(score, scale: float | None, offset: float | None):
    """clip(scale * score + offset, 0, 1); a null or NaN score stays null (never 0)."""
    s = F.when(~F.isnan(score), score)
    v = s if scale is None else F.lit(scale) * s + F.lit(offset or 0.0)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))


def score_separation(scored: DataFrame, scale: float, offset: float) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.9)])
    staged = scored.select("y", F.lit("raw").alias("stage"), F.col("score").alias("s")).unionByName(
        scored.select("y", F.lit("calibrated").alias("stage"), calibrate(F.col("score"), scale, offset).alias("s"))
    )
    g = staged.groupBy("stage", "y").agg(F.count(F.lit(1)).alias("rows"), F.avg("s").alias("mean"), F.percentile("s", qs).alias("_q"))
    return g.select("stage", F.col("y").cast("int"), "rows", "mean", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def calibration_report(scored: DataFrame, bins: int = 10, flag_gap: float = 0.10) -> DataFrame:
    s = F.col("score")
    b = (F.least(F.floor(s * bins), F.lit(bins - 1)) + 1).cast("int")
    g = scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s).alias("mean_score"),
        F.avg(F.col("y").cast("double")).alias("fraud_rate"),
        F.sum(F.pow(s - F.col("y"), 2)).alias("_sq"),
    )
    # At most ten bin rows: the overall Brier score is a window over them.
    everything = Window.partitionBy()
    brier = F.sum("_sq").over(everything) / F.sum("rows").over(everything)
    gap = F.abs(F.col("mean_score") - F.col("fraud_rate"))
    return g.select("bin", "rows", "mean_score", "fraud_rate", gap.alias("gap"), (gap > flag_gap).alias("flagged"), brier.alias("brier"))


def fit_calibrator(scored: DataFrame, method: str = "isotonic") -> DataFrame:
    """Calibrated probabilities from MLlib's isotonic regression (pool adjacent
    violators, distributed) or Platt scaling (logistic regression on the score)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import IsotonicRegression

    data = VectorAssembler(inputCols=["score"], outputCol="_f").transform(scored.withColumn("_y", F.col("y").cast("double")))
    if method == "isotonic":
        model = IsotonicRegression(featuresCol="_f", labelCol="_y", predictionCol="_p", isotonic=True).fit(data)
        out = model.transform(data).withColumn("calibrated", F.least(F.greatest(F.col("_p"), F.lit(0.0)), F.lit(1.0)))
    elif method == "platt":
        model = LogisticRegression(featuresCol="_f", labelCol="_y", probabilityCol="_prob", regParam=0.0, maxIter=100).fit(data)
        out = model.transform(data).withColumn("calibrated", vector_to_array("_prob")[1])
    else:
        raise ValueError("method must be 'isotonic' or 'platt'")
    return out.select("decision_id", "score", F.col("y").cast("int"), "calibrated")


def threshold_sweep(scored: DataFrame, fp_cost: float = 1.0, fn_cost: float = 10.0, max_fpr: float = 0.02, steps: int = 100) -> DataFrame:
    """Metrics at thresholds 0, 1/steps, ..., 1 (predicted when score >= t); the
    cheapest threshold with FPR under the cap is marked chosen (ties to the lowest).

    Scores are bucketed to the grid step they reach; suffix sums over the
    (steps + 1)-row grid give every threshold's counts in one pass."""
    spark = scored.sparkSession
    # Number of grid thresholds a score reaches: k/steps <= score <=> k <= floor(score * steps).
    # Scores below 0 reach none; they share bucket -1 so they still count in the totals.
    reach = F.floor(F.col("score").cast("decimal(20,10)") * steps).cast("int")
    per = scored.groupBy(F.greatest(F.least(reach, F.lit(steps)), F.lit(-1)).alias("k")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    grid = spark.range(-1, steps + 1).select(F.col("id").cast("int").alias("k"))
    # Grid and bucket counts are tiny (steps + 2 rows): one ordered partition.
    j = grid.join(per, "k", "left").fillna(0, ["pos", "neg"])
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    j = (
        j.withColumn("tp", F.sum("pos").over(w))
        .withColumn("fp", F.sum("neg").over(w))
        .withColumn("P", F.sum("pos").over(everything))
        .withColumn("N", F.sum("neg").over(everything))
        .filter(F.col("k") >= 0)
    )
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("P") - tp
    tn = F.col("N") - fp
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when(F.col("P") > 0, tp / F.col("P"))
    fpr = F.when(F.col("N") > 0, fp / F.col("N"))
    base = F.nullif(F.try_divide(F.col("P"), F.col("P") + F.col("N")), F.lit(0.0))
    cost = fp * fp_cost + fn * fn_cost
    m = j.select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        precision.alias("precision"),
        recall.alias("recall"),
        fpr.alias("fpr"),
        (precision / base).alias("lift"),
        cost.cast("double").alias("cost"),
    )
    wc = Window.orderBy(F.when(F.col("fpr") <= max_fpr, 0).otherwise(1), F.col("cost").asc(), F.col("threshold").asc())
    return m.withColumn("_r", F.row_number().over(wc)).select(
        *[c for c in m.columns], ((F.col("_r") == 1) & (F.col("fpr") <= max_fpr)).alias("chosen")
    )


def training_window_split(labels: DataFrame, first_by_event: DataFrame, as_of: _dt.datetime, windows=((8, 30, "train"), (4, 7, "validate"), (1, 3, "test"))) -> DataFrame:
    """Labels reduced to one per event, joined to the payment, split by payment age in days."""
    y = event_labels(labels)
    j = y.join(first_by_event.select("event_id", "tenant_id", "ts"), "event_id")
    age = F.datediff(F.lit(as_of.date()), utc_date("ts"))
    split = None
    for lo, hi, name in windows:
        cond = (age >= lo) & (age <= hi)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    return j.select("event_id", "tenant_id", F.col("y").cast("int"), age.cast("int").alias("age_days"), split.alias("split")).filter(
        F.col("split").isNotNull()
    )



LABELLED_SCORES_SQL = """
WITH y AS (SELECT event_id, max(CASE WHEN label IN ('fraud', 'chargeback') THEN 1 ELSE 0 END) AS y FROM fraud_labels GROUP BY event_id)
SELECT d.decision_id, CAST(d.score AS DOUBLE) AS score, y.y, d.created_at
FROM decision_log d JOIN y ON d.event_id = y.event_id WHERE d.score IS NOT NULL
"""

BAND_MIX_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL})
SELECT y, count(*) AS rows,
       round(100 * avg(CASE WHEN score < 0.5 THEN 1.0 ELSE 0.0 END), 2) AS low_pct,
       round(100 * avg(CASE WHEN score >= 0.5 AND score < 0.7 THEN 1.0 ELSE 0.0 END), 2) AS mid_pct,
       round(100 * avg(CASE WHEN score >= 0.7 THEN 1.0 ELSE 0.0 END), 2) AS high_pct
FROM s GROUP BY y
"""

ROC_AUC_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
c AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r
"""

FIT_STRETCH_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
q AS (SELECT quantile_cont(score, 0.9) FILTER (WHERE y = 0) AS legit_p90, quantile_cont(score, 0.5) FILTER (WHERE y = 1) AS fraud_p50 FROM s)
SELECT legit_p90, fraud_p50, 0.25 / (fraud_p50 - legit_p90) AS scale, 0.5 - 0.25 / (fraud_p50 - legit_p90) * legit_p90 AS "offset" FROM q
"""

CALIBRATION_REPORT_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
b AS (SELECT CAST(least(floor(score * 10), 9) + 1 AS INTEGER) AS bin, score, y FROM s)
SELECT bin, count(*) AS rows, avg(score) AS mean_score, avg(CAST(y AS DOUBLE)) AS fraud_rate,
       abs(avg(score) - avg(CAST(y AS DOUBLE))) AS gap, abs(avg(score) - avg(CAST(y AS DOUBLE))) > 0.10 AS flagged,
       (SELECT avg((score - y) * (score - y)) FROM s) AS brier
FROM b GROUP BY bin
"""

def _training_window_split_sql() -> str:
    return "WITH " + VALID_PAYMENTS_CTE + """,
y AS (SELECT event_id, max(CASE WHEN label IN ('fraud', 'chargeback') THEN 1 ELSE 0 END) AS y FROM fraud_labels GROUP BY event_id),
p AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, tenant_id) = 1),
j AS (SELECT y.event_id, p.tenant_id, y.y, CAST(DATE '2025-03-03' - CAST(p.ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
      FROM y JOIN p ON y.event_id = p.event_id)
SELECT event_id, tenant_id, CAST(y AS INTEGER) AS y, age_days,
       CASE WHEN age_days BETWEEN 8 AND 30 THEN 'train' WHEN age_days BETWEEN 4 AND 7 THEN 'validate' ELSE 'test' END AS split
FROM j WHERE age_days BETWEEN 1 AND 30
"""


TRAINING_WINDOW_SPLIT_SQL = _training_window_split_sql()

CLASSIFICATION_REPORT_SQL = "WITH s AS (" + LABELLED_SCORES_SQL + """),
m AS (SELECT count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE NOT score > 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE NOT score > 0.5 AND y = 1) AS fn FROM s),
k AS (SELECT *,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
        tp + fn AS s1, tn + fp AS s0 FROM m),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0, s0 + s1 AS n FROM k)
SELECT 'legit' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support, tp, fp, tn, fn FROM f
UNION ALL SELECT 'fraud', p1, r1, f1_1, s1, tp, fp, tn, fn FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n, tp, fp, tn, fn FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END, CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END,
                 CASE WHEN n > 0 THEN (f1_0 * s0 + f1_1 * s1) / n ELSE 0.0 END, n, tp, fp, tn, fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END, n, tp, fp, tn, fn FROM f
"""

THRESHOLD_SWEEP_SQL = "WITH s AS (" + LABELLED_SCORES_SQL + """),
t AS (SELECT CAST(range AS DOUBLE) / 100 AS threshold FROM range(0, 101)),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM s),
c AS (SELECT t.threshold, count(*) FILTER (WHERE s.y = 1 AND s.score >= t.threshold) AS tp,
             count(*) FILTER (WHERE s.y = 0 AND s.score >= t.threshold) AS fp
      FROM t, s GROUP BY t.threshold),
m AS (SELECT c.threshold, c.tp, c.fp, tot.P - c.tp AS fn, tot.N - c.fp AS tn,
             CASE WHEN c.tp + c.fp > 0 THEN c.tp / (c.tp + c.fp) ELSE 0.0 END AS precision,
             CASE WHEN tot.P > 0 THEN c.tp / tot.P END AS recall,
             CASE WHEN tot.N > 0 THEN c.fp / tot.N END AS fpr,
             (CASE WHEN c.tp + c.fp > 0 THEN c.tp / (c.tp + c.fp) ELSE 0.0 END) / (tot.P / (tot.P + tot.N)) AS lift,
             CAST(c.fp * 1.0 + (tot.P - c.tp) * 10.0 AS DOUBLE) AS cost
      FROM c, tot)
SELECT threshold, tp, fp, fn, tn, precision, recall, fpr, lift, cost,
       row_number() OVER (ORDER BY CASE WHEN fpr <= 0.02 THEN 0 ELSE 1 END, cost, threshold) = 1 AND fpr <= 0.02 AS chosen
FROM m
"""

SCORE_SEPARATION_SQL = "WITH s AS (" + LABELLED_SCORES_SQL + """),
q AS (SELECT quantile_cont(score, 0.9) FILTER (WHERE y = 0) AS lp, quantile_cont(score, 0.5) FILTER (WHERE y = 1) AS fp FROM s),
k AS (SELECT 0.25 / (fp - lp) AS scale, 0.5 - 0.25 / (fp - lp) * lp AS off FROM q),
staged AS (SELECT 'raw' AS stage, y, score AS v FROM s
           UNION ALL SELECT 'calibrated', y, least(greatest(k.scale * s.score + k.off, 0.0), 1.0) FROM s, k)
SELECT stage, CAST(y AS INTEGER) AS y, count(*) AS rows, avg(v) AS mean, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90
FROM staged GROUP BY stage, y
"""

ROLLING_AUC_SQL = "WITH s AS (" + LABELLED_SCORES_SQL + """),
sd AS (SELECT score, y, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM s),
days AS (SELECT DISTINCT d AS day FROM sd),
c AS (SELECT days.day, sd.score, count(*) FILTER (WHERE sd.y = 1) AS pos, count(*) FILTER (WHERE sd.y = 0) AS neg
      FROM days JOIN sd ON sd.d BETWEEN days.day - INTERVAL 6 DAY AND days.day GROUP BY days.day, sd.score),
r AS (SELECT day, pos, neg, coalesce(sum(neg) OVER (PARTITION BY day ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT day, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY day
"""

COUNTRY_ERROR_RATES_SQL = """
WITH RECURSIVE """ + ACCEPTED_PAYMENTS_CTE + """,
y AS (SELECT event_id, max(CASE WHEN label IN ('fraud', 'chargeback') THEN 1 ELSE 0 END) AS y FROM fraud_labels GROUP BY event_id),
s AS (SELECT f.merchant_country AS country, d.score > 0.5 AS hit, y.y
      FROM decision_log d JOIN y ON d.event_id = y.event_id
      LEFT JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id WHERE d.score IS NOT NULL),
c AS (SELECT country, count(*) FILTER (WHERE hit AND y = 1) AS tp, count(*) FILTER (WHERE hit AND y = 0) AS fp,
             count(*) FILTER (WHERE NOT hit AND y = 0) AS tn, count(*) FILTER (WHERE NOT hit AND y = 1) AS fn FROM s GROUP BY country)
SELECT country, tp, fp, tn, fn, fp / nullif(fp + tn, 0) AS fpr, tp / nullif(tp + fn, 0) AS recall, coalesce(fp / nullif(fp + tn, 0) > 0.05, false) AS flagged FROM c
"""

MODEL_VERSIONS_SQL = """
WITH y AS (SELECT event_id, max(CASE WHEN label IN ('fraud', 'chargeback') THEN 1 ELSE 0 END) AS y FROM fraud_labels GROUP BY event_id),
d AS (SELECT d.*, y.y, CAST(least(floor(d.score * 10), 9) AS INTEGER) AS bin FROM decision_log d LEFT JOIN y ON d.event_id = y.event_id),
v AS (SELECT model_version, count(*) AS decisions, quantile_cont(latency_ms, 0.95) AS p95_latency_ms, avg(CAST(score AS DOUBLE)) AS mean_score,
             100 * count(*) FILTER (WHERE decision = 'ALLOW') / count(*) AS allow_pct,
             100 * count(*) FILTER (WHERE decision = 'CHALLENGE') / count(*) AS challenge_pct,
             100 * count(*) FILTER (WHERE decision = 'DENY') / count(*) AS deny_pct, count(score) AS scores,
             count(*) FILTER (WHERE score > 0.5 AND y = 0) / nullif(count(*) FILTER (WHERE score IS NOT NULL AND y = 0), 0) AS fpr,
             count(*) FILTER (WHERE score > 0.5 AND y = 1) / nullif(count(*) FILTER (WHERE score IS NOT NULL AND y = 1), 0) AS recall
      FROM d GROUP BY model_version),
b AS (SELECT v.model_version, v.scores, k.bin, count(d.bin) AS n FROM v CROSS JOIN (SELECT unnest(range(10)) AS bin) k
      LEFT JOIN d ON d.model_version = v.model_version AND d.bin = k.bin GROUP BY 1, 2, 3),
q AS (SELECT own.model_version, sum((own.n + 1) / (own.scores + 10) * ln((own.n + 1) / (own.scores + 10) / ((base.n + 1) / (base.scores + 10)))) AS drift
      FROM b own JOIN b base ON base.bin = own.bin AND base.model_version = 'gbt-2025.01.3' WHERE own.scores > 0 AND base.scores > 0 GROUP BY 1)
SELECT v.model_version, decisions, p95_latency_ms, mean_score, allow_pct, challenge_pct, deny_pct, q.drift AS score_drift, fpr, recall
FROM v LEFT JOIN q ON v.model_version = q.model_version
"""
