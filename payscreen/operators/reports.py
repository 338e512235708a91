"""Periodic reports over stored decisions and accepted payments.

"N days" windows start at midnight (UTC) of the as-of date minus N days and end at
as_of inclusive; "last N hours" windows start at as_of minus N hours. Average
scores round to four places, other averages and percentages to two. Every top-k
breaks ties by an id so results are deterministic. Decisions join payments on
(tenant_id, event_id) against the earliest-received accepted request, which is
one row per key, so the join cannot multiply decisions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import HOUR, MINUTE, utc_date, utc_hour, utc_truncate
from .features import TrailingWindow, trailing_window_stats
from .ingest import ACCEPTED_PAYMENTS_CTE, PAYMENT_KEY


def _since_midnight(df: DataFrame, c: str, as_of: _dt.datetime, days: int) -> DataFrame:
    start = as_of.replace(hour=0, minute=0, second=0, microsecond=0) - _dt.timedelta(days=days)
    return df.filter((F.col(c) >= F.lit(start)) & (F.col(c) <= F.lit(as_of)))


def _avg_score(c: str = "score", places: int = 4) -> Column:
    """Mean score rounded half up. Stored scores are decimals, so the mean is exact
    and does not depend on the order in which partitions are summed."""
    return F.round(F.avg(F.col(c)), places).cast("double")


def _count_of(c: str, value: str) -> Column:
    return F.count_if(F.col(c) == value).cast("bigint")


def _pct(num: Column, den: Column) -> Column:
    return F.round(F.lit(100.0) * num / den, 2)


def decisions_by_day(dec: DataFrame, as_of: _dt.datetime, days: int = 30) -> DataFrame:
    d = _since_midnight(dec, "created_at", as_of, days)
    return d.groupBy(utc_date("created_at").alias("day"), "decision").agg(
        F.count(F.lit(1)).alias("decisions"), _avg_score().alias("avg_score")
    )


DECISIONS_BY_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, decision, count(*) AS decisions,
       CASE WHEN count(score) > 0 THEN CAST((2 * CAST(sum(score) * 10000 AS HUGEINT) + count(score)) // (2 * count(score)) AS DOUBLE) / 10000 END AS avg_score
FROM decision_log
WHERE created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at >= TIMESTAMPTZ '2025-01-31 00:00:00+00'
GROUP BY 1, 2
"""


def hourly_decisions(dec: DataFrame, as_of: _dt.datetime, hours: int = 24) -> DataFrame:
    c = F.col("created_at")
    d = dec.filter((c <= F.lit(as_of)) & (c >= F.lit(as_of - _dt.timedelta(hours=hours))))
    return d.groupBy(utc_truncate("created_at", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("total"),
        _count_of("decision", "ALLOW").alias("allow"),
        _count_of("decision", "CHALLENGE").alias("challenge"),
        _count_of("decision", "DENY").alias("deny"),
    ).withColumn("deny_pct", _pct(F.col("deny"), F.col("total")))


def score_histogram(dec: DataFrame) -> DataFrame:
    """Ten buckets of width 0.1 on [0, 1); 1.0 (and above) is bucket 11, below 0 is 0."""
    s = F.col("score")
    b = F.when(s.isNull(), None).when(s < 0, 0).when(s >= 1, 11).otherwise(F.floor(s * 10).cast("int") + 1)
    return (
        dec.groupBy(b.cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("decisions"))
        .select(
            "bucket",
            ((F.col("bucket") - 1) / 10.0).alias("lower"),
            (F.col("bucket") / 10.0).alias("upper"),
            "decisions",
        )
    )


SCORE_HISTOGRAM_SQL = """
SELECT bucket, (bucket - 1) / 10.0 AS lower, bucket / 10.0 AS upper, count(*) AS decisions
FROM (SELECT CASE WHEN score IS NULL THEN NULL WHEN score < 0 THEN 0 WHEN score >= 1 THEN 11
                  ELSE CAST(floor(score * 10) AS INTEGER) + 1 END AS bucket FROM decision_log)
GROUP BY bucket
"""

LATENCY_QS = [0.5, 0.9, 0.95, 0.99]


def latency_percentiles(dec: DataFrame, as_of: _dt.datetime, days: int = 7, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Daily latency: count, mean, p50/p90/p95/p99 and max. Exact percentiles
    interpolate between order statistics; ``approximate`` uses a bounded-error
    sketch that returns observed values (for very large days)."""
    d = _since_midnight(dec, "created_at", as_of, days)
    lat = F.col("latency_ms")
    if approximate:
        qs = F.percentile_approx(lat, LATENCY_QS, accuracy)
    else:
        qs = F.percentile(lat, F.array(*[F.lit(q) for q in LATENCY_QS]))
    g = d.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.round(F.avg(lat), 2).alias("mean_ms"),
        qs.alias("_q"),
        F.max(lat).alias("max_ms"),
    )
    names = ["p50_ms", "p90_ms", "p95_ms", "p99_ms"]
    cols = [F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    if approximate:
        return g.select("day", "decisions", *cols, "max_ms")
    return g.select("day", "decisions", "mean_ms", *cols, "max_ms")


LATENCY_PERCENTILES_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS decisions,
       round(avg(latency_ms), 2) AS mean_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.9) AS p90_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
       max(latency_ms) AS max_ms
FROM decision_log
WHERE created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at >= TIMESTAMPTZ '2025-02-24 00:00:00+00'
GROUP BY 1
"""


def slow_decisions(dec: DataFrame, as_of: _dt.datetime, ms: int = 100, k: int = 50, days: int = 1) -> DataFrame:
    d = _since_midnight(dec, "created_at", as_of, days).filter(F.col("latency_ms") > ms)
    return d.orderBy(F.col("latency_ms").desc(), F.col("decision_id").asc()).limit(k).select(
        "decision_id", "event_id", "decision", "score", "latency_ms", "created_at"
    )


SLOW_DECISIONS_SQL = """
SELECT decision_id, event_id, decision, score, latency_ms, created_at FROM decision_log
WHERE created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
  AND latency_ms > 100
ORDER BY latency_ms DESC, decision_id ASC LIMIT 50
"""


def daily_summary(dec: DataFrame, as_of: _dt.datetime, days: int = 30) -> DataFrame:
    d = _since_midnight(dec, "created_at", as_of, days)
    return d.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        _count_of("decision", "ALLOW").alias("allow"),
        _count_of("decision", "CHALLENGE").alias("challenge"),
        _count_of("decision", "DENY").alias("deny"),
        _avg_score().alias("avg_score"),
        F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
    )


DAILY_SUMMARY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE decision = 'ALLOW') AS allow,
       count(*) FILTER (WHERE decision = 'CHALLENGE') AS challenge,
       count(*) FILTER (WHERE decision = 'DENY') AS deny,
       CASE WHEN count(score) > 0 THEN CAST((2 * CAST(sum(score) * 10000 AS HUGEINT) + count(score)) // (2 * count(score)) AS DOUBLE) / 10000 END AS avg_score, round(avg(latency_ms), 2) AS avg_latency_ms
FROM decision_log
WHERE created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at >= TIMESTAMPTZ '2025-01-31 00:00:00+00'
GROUP BY 1
"""


def decision_stats(dec: DataFrame) -> DataFrame:
    """Per decision: count, share of all rows, and average, minimum and maximum score."""
    g = dec.groupBy("decision").agg(
        F.count(F.lit(1)).alias("decisions"),
        _avg_score().alias("avg_score"),
        F.min("score").cast("double").alias("min_score"),
        F.max("score").cast("double").alias("max_score"),
    )
    # One row per decision value: the grand total is a window over those few rows.
    total = F.sum("decisions").over(Window.partitionBy())
    return g.select("decision", "decisions", _pct(F.col("decisions"), total).alias("pct"), "avg_score", "min_score", "max_score")


DECISION_STATS_SQL = """
SELECT decision, count(*) AS decisions, round(100.0 * count(*) / (SELECT count(*) FROM decision_log), 2) AS pct,
       CASE WHEN count(score) > 0 THEN CAST((2 * CAST(sum(score) * 10000 AS HUGEINT) + count(score)) // (2 * count(score)) AS DOUBLE) / 10000 END AS avg_score, CAST(min(score) AS DOUBLE) AS min_score,
       CAST(max(score) AS DOUBLE) AS max_score
FROM decision_log GROUP BY decision
"""


def most_recent(df: DataFrame, ts: str, tie: str, k: int = 10) -> DataFrame:
    """The k newest rows (ties by id), numbered from 1."""
    top = df.orderBy(F.col(ts).desc(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(ts).desc(), F.col(tie).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def most_recent_decisions(dec: DataFrame, k: int = 10) -> DataFrame:
    return most_recent(dec, "created_at", "decision_id", k).select(
        "rank", "decision_id", "event_id", "decision", "score", "created_at"
    )


MOST_RECENT_DECISIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, decision_id ASC) AS INTEGER) AS rank,
       decision_id, event_id, decision, score, created_at
FROM decision_log ORDER BY created_at DESC, decision_id ASC LIMIT 10
"""


def with_payment(dec: DataFrame, first_payments: DataFrame, cols: list[str]) -> DataFrame:
    """Decisions paired with their payment's earliest accepted request; unpaired dropped."""
    return dec.join(first_payments.select(*PAYMENT_KEY, *cols), PAYMENT_KEY)


def deny_rate_by_hour(dec: DataFrame, first_payments: DataFrame) -> DataFrame:
    d = with_payment(dec, first_payments, ["ts"])
    return d.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("total"), _count_of("decision", "DENY").alias("denied")
    ).withColumn("deny_pct", _pct(F.col("denied"), F.col("total")))


def riskiest_payments(dec: DataFrame, first_payments: DataFrame, above: float = 0.7, k: int = 20) -> DataFrame:
    d = with_payment(dec.filter(F.col("score") > F.lit(above)), first_payments, ["amount", "currency"])
    top = most_recent(d, "score", "decision_id", k)
    return top.select("rank", "decision_id", "event_id", "score", "decision", "amount", "currency", "created_at")


def top_merchants(dec: DataFrame, first_payments: DataFrame, as_of: _dt.datetime, days: int = 7, k: int = 20) -> DataFrame:
    d = with_payment(_since_midnight(dec, "created_at", as_of, days), first_payments, ["merchant_id", "amount"])
    g = d.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
        F.sum("amount").alias("total_amount"),
        _avg_score().alias("avg_score"),
    )
    top = g.orderBy(F.col("payments").desc(), F.col("merchant_id").asc()).limit(k)
    w = Window.orderBy(F.col("payments").desc(), F.col("merchant_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_id", "payments", "avg_amount", "total_amount", "avg_score")


def rule_frequency(dec: DataFrame, rules: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Distinct decisions per enabled rule id found in rule_hits; the array is exploded
    and joined on equality (an array-containment join would be a nested loop)."""
    d = _since_midnight(dec, "created_at", as_of, days).select("decision_id", F.explode("rule_hits").alias("rule_id"))
    r = rules.filter(F.col("enabled")).select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"))
    return d.join(r, "rule_id").groupBy("rule_id", "rule_name").agg(F.count_distinct("decision_id").alias("hits"))


RULE_FREQUENCY_SQL = """
SELECT r.id AS rule_id, r.name AS rule_name, count(DISTINCT d.decision_id) AS hits
FROM (SELECT decision_id, unnest(rule_hits) AS rule_id FROM decision_log
      WHERE created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at >= TIMESTAMPTZ '2025-02-24 00:00:00+00') d
JOIN fraud_rules r ON r.id = d.rule_id AND r.enabled
GROUP BY 1, 2
"""


def amount_buckets(accepted: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    d = _since_midnight(accepted, "ts", as_of, days)
    a = F.col("amount")
    band = F.when(a < 50, "<50").when(a < 200, "50-200").when(a < 1000, "200-1000").otherwise("1000+")
    return d.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.round(F.avg(a), 2).alias("avg_amount"),
        F.sum(a).alias("total_amount"),
        F.min(a).alias("min_amount"),
    )


# --- Fraud patterns --------------------------------------------------------


def risky_merchants(dec: DataFrame, first_payments: DataFrame, as_of: _dt.datetime, days: int = 30, min_payments: int = 10, above: float = 0.5) -> DataFrame:
    d = with_payment(_since_midnight(dec, "created_at", as_of, days), first_payments, ["merchant_id"])
    g = d.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.col("score").cast("double")).alias("_mean"),
        _avg_score().alias("avg_score"),
        _count_of("decision", "DENY").alias("denied"),
    )
    return g.filter((F.col("_mean") > above) & (F.col("payments") >= min_payments)).select(
        "merchant_id", "payments", "avg_score", "denied", _pct(F.col("denied"), F.col("payments")).alias("deny_pct")
    )


def repeat_risk_cards(dec: DataFrame, first_payments: DataFrame, as_of: _dt.datetime, days: int = 1, above: float = 0.7, min_count: int = 2) -> DataFrame:
    d = with_payment(_since_midnight(dec, "created_at", as_of, days).filter(F.col("score") > above), first_payments, ["card_id", "amount"])
    return (
        d.groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("high_risk_count"), _avg_score().alias("avg_score"), F.sum("amount").alias("total_amount"))
        .filter(F.col("high_risk_count") >= min_count)
    )


def card_bursts(accepted: DataFrame, as_of: _dt.datetime, lookback: _dt.timedelta = _dt.timedelta(hours=1), span_minutes: int = 5, above: int = 3) -> DataFrame:
    """Peak count of a card's payments in any closed span [t - 5 min, t] over the
    look-back, reported where it exceeds ``above``. The look-back filter applies first."""
    t = F.col("ts")
    recent = accepted.filter((t >= F.lit(as_of - lookback)) & (t <= F.lit(as_of))).select("card_id", "ts")
    span = span_minutes * MINUTE
    counted = trailing_window_stats(recent, ["card_id"], "ts", [TrailingWindow(span, {"_n": F.lit(1)}, left_closed=True)], slice_len=span)
    return counted.groupBy("card_id").agg(F.max(F.col("_n").cast("bigint")).alias("peak")).filter(F.col("peak") > above)


def multi_country_cards(accepted: DataFrame, as_of: _dt.datetime, days: int = 1, min_countries: int = 3) -> DataFrame:
    """Cards seen in at least three merchant countries. ``collect_set`` per card is
    bounded by the number of countries, whatever the card's volume."""
    d = _since_midnight(accepted, "ts", as_of, days)
    g = d.groupBy("card_id").agg(
        F.array_sort(F.collect_set("merchant_country")).alias("_c"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("total_amount"),
    )
    return g.select(
        "card_id", F.array_join("_c", ", ").alias("countries"), F.size("_c").cast("bigint").alias("n_countries"), "payments", "total_amount"
    ).filter(F.col("n_countries") >= min_countries)


def duplicate_rate(valid: DataFrame, accepted: DataFrame, flag_above: float = 0.05) -> DataFrame:
    """Per UTC hour of arrival: valid requests, retries dropped by dedup, and the rate."""
    h = utc_truncate("received_at", HOUR).alias("hour")
    req = valid.groupBy(h).agg(F.count(F.lit(1)).alias("requests"))
    kept = accepted.groupBy(utc_truncate("received_at", HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("_kept"))
    j = req.join(kept, "hour", "left")
    retries = (F.col("requests") - F.coalesce("_kept", F.lit(0))).cast("bigint")
    rate = retries / F.col("requests")
    return j.select("hour", "requests", retries.alias("retries"), rate.alias("retry_rate"), (rate > flag_above).alias("flagged"))


RETENTION_DAYS = {"payment_requests": 90, "cases": 365, "decision_log": 730, "audit_log": 2555}


def retention_split(tables: dict[str, tuple[DataFrame, str]], as_of: _dt.datetime, periods: dict[str, int] | None = None) -> DataFrame:
    """Rows to keep and to archive per table; a row is archived when its time is
    before as_of minus the table's retention period (null times are kept)."""
    periods = periods or RETENTION_DAYS
    out = None
    for name, (df, c) in tables.items():
        cutoff = as_of - _dt.timedelta(days=periods[name])
        old = F.col(c) < F.lit(cutoff)
        row = df.agg(
            F.count_if(~F.coalesce(old, F.lit(False))).alias("keep_rows"), F.count_if(F.coalesce(old, F.lit(False))).alias("archive_rows")
        ).select(F.lit(name).alias("table_name"), "keep_rows", "archive_rows")
        out = row if out is None else out.unionByName(row)
    return out


def archived_rows(df: DataFrame, c: str, as_of: _dt.datetime, days: int) -> DataFrame:
    return df.filter(F.col(c) < F.lit(as_of - _dt.timedelta(days=days)))


def kept_rows(df: DataFrame, c: str, as_of: _dt.datetime, days: int) -> DataFrame:
    return df.filter(~F.coalesce(F.col(c) < F.lit(as_of - _dt.timedelta(days=days)), F.lit(False)))





HOURLY_DECISIONS_SQL = """
SELECT timezone('UTC', date_trunc('hour', created_at AT TIME ZONE 'UTC')) AS hour, count(*) AS total,
       count(*) FILTER (WHERE decision = 'ALLOW') AS allow,
       count(*) FILTER (WHERE decision = 'CHALLENGE') AS challenge,
       count(*) FILTER (WHERE decision = 'DENY') AS deny,
       round(100.0 * count(*) FILTER (WHERE decision = 'DENY') / count(*), 2) AS deny_pct
FROM decision_log
WHERE created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND created_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
GROUP BY 1
"""

RETENTION_SPLIT_SQL = """
SELECT 'payment_requests' AS table_name,
       count(*) FILTER (WHERE NOT coalesce(received_at < TIMESTAMPTZ '2024-12-03 00:00:00+00', false)) AS keep_rows,
       count(*) FILTER (WHERE coalesce(received_at < TIMESTAMPTZ '2024-12-03 00:00:00+00', false)) AS archive_rows
FROM payment_requests
UNION ALL
SELECT 'cases', count(*) FILTER (WHERE NOT coalesce(created_at < TIMESTAMPTZ '2024-03-03 00:00:00+00', false)),
       count(*) FILTER (WHERE coalesce(created_at < TIMESTAMPTZ '2024-03-03 00:00:00+00', false)) FROM cases
UNION ALL
SELECT 'decision_log', count(*) FILTER (WHERE NOT coalesce(created_at < TIMESTAMPTZ '2023-03-04 00:00:00+00', false)),
       count(*) FILTER (WHERE coalesce(created_at < TIMESTAMPTZ '2023-03-04 00:00:00+00', false)) FROM decision_log
UNION ALL
SELECT 'audit_log', count(*) FILTER (WHERE NOT coalesce(ts < TIMESTAMPTZ '2018-03-05 00:00:00+00', false)),
       count(*) FILTER (WHERE coalesce(ts < TIMESTAMPTZ '2018-03-05 00:00:00+00', false)) FROM audit_log
"""


_PAY = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE

AMOUNT_BUCKETS_SQL = _PAY + """
SELECT CASE WHEN amount < 50 THEN '<50' WHEN amount < 200 THEN '50-200' WHEN amount < 1000 THEN '200-1000' ELSE '1000+' END AS band,
       count(*) AS payments, round(avg(amount), 2) AS avg_amount, sum(amount) AS total_amount, min(amount) AS min_amount
FROM accepted WHERE ts >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-03-03 00:00:00+00'
GROUP BY 1
"""

TOP_MERCHANTS_SQL = _PAY + """,
d AS (SELECT d.*, f.merchant_id, f.amount FROM decision_log d JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
      WHERE d.created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND d.created_at >= TIMESTAMPTZ '2025-02-24 00:00:00+00'),
g AS (SELECT merchant_id, count(*) AS payments, round(avg(amount), 2) AS avg_amount, sum(amount) AS total_amount,
             CASE WHEN count(score) > 0 THEN CAST((2 * CAST(sum(score) * 10000 AS HUGEINT) + count(score)) // (2 * count(score)) AS DOUBLE) / 10000 END AS avg_score FROM d GROUP BY merchant_id)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, merchant_id ASC) AS INTEGER) AS rank, * FROM g
ORDER BY payments DESC, merchant_id ASC LIMIT 20
"""

DENY_RATE_BY_HOUR_SQL = _PAY + """
SELECT CAST(hour(f.ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS total, count(*) FILTER (WHERE d.decision = 'DENY') AS denied,
       round(100.0 * count(*) FILTER (WHERE d.decision = 'DENY') / count(*), 2) AS deny_pct
FROM decision_log d JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
GROUP BY 1
"""

RISKIEST_PAYMENTS_SQL = _PAY + """
SELECT CAST(row_number() OVER (ORDER BY d.score DESC, d.decision_id ASC) AS INTEGER) AS rank,
       d.decision_id, d.event_id, d.score, d.decision, f.amount, f.currency, d.created_at
FROM decision_log d JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
WHERE d.score > 0.7 ORDER BY d.score DESC, d.decision_id ASC LIMIT 20
"""

RISKY_MERCHANTS_SQL = _PAY + """
SELECT f.merchant_id, count(*) AS payments, CASE WHEN count(d.score) > 0 THEN CAST((2 * CAST(sum(d.score) * 10000 AS HUGEINT) + count(d.score)) // (2 * count(d.score)) AS DOUBLE) / 10000 END AS avg_score,
       count(*) FILTER (WHERE d.decision = 'DENY') AS denied,
       round(100.0 * count(*) FILTER (WHERE d.decision = 'DENY') / count(*), 2) AS deny_pct
FROM decision_log d JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
WHERE d.created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND d.created_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
GROUP BY f.merchant_id HAVING avg(CAST(d.score AS DOUBLE)) > 0.5 AND count(*) >= 10
"""

REPEAT_RISK_CARDS_SQL = _PAY + """
SELECT f.card_id, count(*) AS high_risk_count, CASE WHEN count(d.score) > 0 THEN CAST((2 * CAST(sum(d.score) * 10000 AS HUGEINT) + count(d.score)) // (2 * count(d.score)) AS DOUBLE) / 10000 END AS avg_score, sum(f.amount) AS total_amount
FROM decision_log d JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
WHERE d.created_at <= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND d.created_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND d.score > 0.7
GROUP BY f.card_id HAVING count(*) >= 2
"""

CARD_BURSTS_SQL = _PAY + """,
r AS (SELECT card_id, ts FROM accepted WHERE ts >= TIMESTAMPTZ '2025-03-02 23:00:00+00' AND ts <= TIMESTAMPTZ '2025-03-03 00:00:00+00'),
c AS (SELECT card_id, count(*) OVER (PARTITION BY card_id ORDER BY epoch_us(ts) RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS n FROM r)
SELECT card_id, max(n) AS peak FROM c GROUP BY card_id HAVING max(n) > 3
"""

MULTI_COUNTRY_CARDS_SQL = _PAY + """
SELECT card_id, string_agg(DISTINCT merchant_country, ', ' ORDER BY merchant_country) AS countries,
       count(DISTINCT merchant_country) AS n_countries, count(*) AS payments, sum(amount) AS total_amount
FROM accepted WHERE ts >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-03-03 00:00:00+00'
GROUP BY card_id HAVING count(DISTINCT merchant_country) >= 3
"""

DUPLICATE_RATE_SQL = _PAY + """,
r AS (SELECT timezone('UTC', date_trunc('hour', received_at AT TIME ZONE 'UTC')) AS hour, count(*) AS requests FROM valid GROUP BY 1),
k AS (SELECT timezone('UTC', date_trunc('hour', received_at AT TIME ZONE 'UTC')) AS hour, count(*) AS kept FROM accepted GROUP BY 1)
SELECT r.hour, r.requests, r.requests - coalesce(k.kept, 0) AS retries,
       (r.requests - coalesce(k.kept, 0)) / r.requests AS retry_rate, (r.requests - coalesce(k.kept, 0)) / r.requests > 0.05 AS flagged
FROM r LEFT JOIN k ON r.hour = k.hour
"""


def fraud_losses(dec: DataFrame, first_payments: DataFrame, labels: DataFrame) -> DataFrame:
    """What fraud cost and what stopping it cost, per day of payment and currency.

    Each payment counts once, by its latest decision. An event is fraud if any label says
    'fraud' or 'chargeback', legitimate if all its labels say otherwise."""
    latest = dec.groupBy(*PAYMENT_KEY).agg(F.max_by("decision", F.struct("created_at", "decision_id")).alias("decision"))
    known = labels.groupBy("event_id").agg(F.max(F.col("label").isin("fraud", "chargeback")).alias("fraud"), F.max(F.col("label") == "chargeback").alias("charged_back"))
    rows = first_payments.join(latest, PAYMENT_KEY).join(known, "event_id", "left")
    # Sums of decimals do not depend on the order of rows.
    exact = F.coalesce(F.col("amount").try_cast("decimal(38,9)"), F.lit(0))

    def total(fraud: bool, decision: str, name: str) -> Column:
        return F.sum(F.when((F.col("fraud") == fraud) & (F.col("decision") == decision), exact).otherwise(0)).cast("double").alias(name)

    return rows.groupBy(utc_date("ts").alias("day"), F.upper(F.trim("currency")).alias("currency")).agg(
        F.count("*").alias("payments"),
        total(True, "DENY", "fraud_blocked"),
        total(True, "CHALLENGE", "fraud_challenged"),
        total(True, "ALLOW", "fraud_allowed"),
        total(False, "DENY", "legit_blocked"),
        (F.count_if("charged_back") / F.count("*")).alias("chargeback_rate"),
    )


FRAUD_LOSSES_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """,
l AS (SELECT event_id, bool_or(label IN ('fraud', 'chargeback')) AS fraud, bool_or(label = 'chargeback') AS charged_back FROM fraud_labels GROUP BY event_id),
d AS (SELECT * FROM decision_log QUALIFY row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY created_at DESC, decision_id DESC) = 1),
r AS (SELECT CAST(p.ts AT TIME ZONE 'UTC' AS DATE) AS day, upper(trim(p.currency)) AS currency, p.amount, d.decision, l.fraud, l.charged_back
      FROM d JOIN first_payments p ON d.tenant_id = p.tenant_id AND d.event_id = p.event_id LEFT JOIN l ON d.event_id = l.event_id)
SELECT day, currency, count(*) AS payments,
       coalesce(sum(amount) FILTER (WHERE fraud AND decision = 'DENY'), 0) AS fraud_blocked,
       coalesce(sum(amount) FILTER (WHERE fraud AND decision = 'CHALLENGE'), 0) AS fraud_challenged,
       coalesce(sum(amount) FILTER (WHERE fraud AND decision = 'ALLOW'), 0) AS fraud_allowed,
       coalesce(sum(amount) FILTER (WHERE NOT fraud AND decision = 'DENY'), 0) AS legit_blocked,
       count(*) FILTER (WHERE charged_back) / count(*) AS chargeback_rate
FROM r GROUP BY day, currency
"""
