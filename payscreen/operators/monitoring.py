"""Event-time monitoring of the decision stream: windowed KPIs, rates and quantiles.

Windows are epoch aligned, so daily windows start at UTC midnight. Every function
is a grouped aggregate over ``window(created_at, ...)``, which also runs on a
stream once a watermark is set.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import HOUR, utc_truncate
from .ingest import PAYMENT_KEY


def _pct(num: Column, den: Column) -> Column:
    return F.round(F.lit(100.0) * num / den, 2)


def friction_kpis(dec: DataFrame, window: str = "1 day") -> DataFrame:
    g = dec.groupBy(F.window("created_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.round(F.avg("score"), 4).cast("double").alias("mean_score"),
        F.count_if(F.col("decision") == "ALLOW").alias("_a"),
        F.count_if(F.col("decision") == "CHALLENGE").alias("_c"),
        F.count_if(F.col("decision") == "DENY").alias("_d"),
    )
    v = F.col("volume")
    return g.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "volume",
        "mean_score",
        _pct(F.col("_a"), v).alias("allow_pct"),
        _pct(F.col("_c"), v).alias("challenge_pct"),
        _pct(F.col("_d"), v).alias("deny_pct"),
        _pct(F.col("_c") + F.col("_d"), v).alias("friction_pct"),
    )


FRICTION_KPIS_SQL = """
SELECT timezone('UTC', date_trunc('day', created_at AT TIME ZONE 'UTC')) AS window_start,
       timezone('UTC', date_trunc('day', created_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY) AS window_end,
       count(*) AS volume, CASE WHEN count(score) > 0 THEN CAST((2 * CAST(sum(score) * 10000 AS HUGEINT) + count(score)) // (2 * count(score)) AS DOUBLE) / 10000 END AS mean_score,
       round(100.0 * count(*) FILTER (WHERE decision = 'ALLOW') / count(*), 2) AS allow_pct,
       round(100.0 * count(*) FILTER (WHERE decision = 'CHALLENGE') / count(*), 2) AS challenge_pct,
       round(100.0 * count(*) FILTER (WHERE decision = 'DENY') / count(*), 2) AS deny_pct,
       round(100.0 * count(*) FILTER (WHERE decision IN ('CHALLENGE', 'DENY')) / count(*), 2) AS friction_pct
FROM decision_log GROUP BY 1, 2
"""


def _seconds(duration: str) -> int:
    n, unit = duration.split()
    return int(n) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def decision_rates(dec: DataFrame, by: str = "decision", window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Events per second per ``by`` value over sliding windows (each row in several)."""
    secs = _seconds(window)
    g = dec.groupBy(F.window("created_at", window, slide).alias("w"), F.col(by)).agg(F.count(F.lit(1)).alias("events"))
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), by, "events", (F.col("events") / secs).alias("rate_per_sec")
    )


def window_quantiles(dec: DataFrame, window: str = "5 minutes", approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Latency p50/p95/p99 and score p50/p90 per tumbling window; exact and
    interpolated, or with ``approximate`` a bounded-rank-error sketch of observed values."""
    lat = F.col("latency_ms")
    score = F.col("score").cast("double")
    if approximate:
        lq = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
        sq = F.percentile_approx(score, [0.5, 0.9], accuracy)
    else:
        lq = F.percentile(lat, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
        sq = F.percentile(score, F.array(F.lit(0.5), F.lit(0.9)))
    g = dec.groupBy(F.window("created_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("decisions"), lq.alias("_l"), sq.alias("_s")
    )
    return g.select(
        F.col("w.start").alias("window_start"),
        "decisions",
        F.col("_l")[0].cast("double").alias("latency_p50"),
        F.col("_l")[1].cast("double").alias("latency_p95"),
        F.col("_l")[2].cast("double").alias("latency_p99"),
        F.col("_s")[0].cast("double").alias("score_p50"),
        F.col("_s")[1].cast("double").alias("score_p90"),
    )


WINDOW_QUANTILES_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, created_at AT TIME ZONE 'UTC')) AS window_start,
       count(*) AS decisions,
       quantile_cont(latency_ms, 0.5) AS latency_p50, quantile_cont(latency_ms, 0.95) AS latency_p95,
       quantile_cont(latency_ms, 0.99) AS latency_p99,
       quantile_cont(CAST(score AS DOUBLE), 0.5) AS score_p50, quantile_cont(CAST(score AS DOUBLE), 0.9) AS score_p90
FROM decision_log GROUP BY 1
"""


def high_risk_rate(dec: DataFrame, window: str = "5 minutes", above: float = 0.7) -> DataFrame:
    secs = _seconds(window)
    g = dec.groupBy(F.window("created_at", window).alias("w")).agg(F.count_if(F.col("score") > above).alias("high_risk"))
    return g.select(F.col("w.start").alias("window_start"), "high_risk", (F.col("high_risk") / secs).alias("rate_per_sec"))


HIGH_RISK_RATE_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, created_at AT TIME ZONE 'UTC')) AS window_start,
       count(*) FILTER (WHERE score > 0.7) AS high_risk,
       count(*) FILTER (WHERE score > 0.7) / 300.0 AS rate_per_sec
FROM decision_log GROUP BY 1
"""


def _top_per_window(g: DataFrame, count_col: str, tie: str, k: int) -> DataFrame:
    """Top k rows per window by count, ties by ``tie``; each window is a small group."""
    w = Window.partitionBy("window_start").orderBy(F.col(count_col).desc(), F.col(tie).asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_rules(dec: DataFrame, k: int = 10, window: str = "5 minutes") -> DataFrame:
    """Most matched rule ids per window with their match rate (rows containing the id
    over rows in the window; a repeated id in one row counts once)."""
    win = F.window("created_at", window).start.alias("window_start")
    rows = dec.groupBy(win).agg(F.count(F.lit(1)).alias("_rows"))
    hits = (
        dec.select(F.window("created_at", window).start.alias("window_start"), F.explode(F.array_distinct("rule_hits")).alias("rule_id"))
        .groupBy("window_start", "rule_id")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    g = hits.join(rows, "window_start").withColumn("match_rate", F.col("matches") / F.col("_rows"))
    return _top_per_window(g, "matches", "rule_id", k).select("window_start", "rank", "rule_id", "matches", "match_rate")


TOP_RULES_SQL = """
WITH w AS (SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, created_at AT TIME ZONE 'UTC')) AS window_start, rule_hits FROM decision_log),
rows_ AS (SELECT window_start, count(*) AS n FROM w GROUP BY 1),
hits AS (SELECT window_start, rule_id, count(*) AS matches
         FROM (SELECT window_start, unnest(list_distinct(rule_hits)) AS rule_id FROM w) GROUP BY 1, 2),
ranked AS (SELECT h.window_start, CAST(row_number() OVER (PARTITION BY h.window_start ORDER BY matches DESC, rule_id ASC) AS INTEGER) AS rank,
                  rule_id, matches, matches / n AS match_rate
           FROM hits h JOIN rows_ r ON h.window_start = r.window_start)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_countries(dec: DataFrame, first_payments: DataFrame, decision: str | None = None, k: int = 10, window: str = "5 minutes") -> DataFrame:
    d = dec if decision is None else dec.filter(F.col("decision") == decision)
    j = d.join(first_payments.select(*PAYMENT_KEY, "merchant_country"), PAYMENT_KEY).filter(F.col("merchant_country").isNotNull())
    g = j.groupBy(F.window("created_at", window).start.alias("window_start"), F.col("merchant_country").alias("country")).agg(
        F.count(F.lit(1)).alias("decisions")
    )
    return _top_per_window(g, "decisions", "country", k).select("window_start", "rank", "country", "decisions")


def score_drift(dec: DataFrame, split: _dt.datetime, bins: int = 10) -> DataFrame:
    """KL divergence of the current score histogram from the baseline one, with
    add-one smoothing over ``bins`` equal bins on [0, 1]."""
    s = dec.filter(F.col("score").isNotNull())
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    cur = F.col("created_at") >= F.lit(split)
    counts = s.groupBy(b.alias("bin")).agg(F.count_if(~cur).alias("_b"), F.count_if(cur).alias("_c"))
    grid = s.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    per_bin = grid.join(counts, "bin", "left").fillna(0, ["_b", "_c"])
    # Ten bin rows: the period totals are a window over them.
    everything = Window.partitionBy()
    j = per_bin.withColumn("baseline_rows", F.sum("_b").over(everything)).withColumn("current_rows", F.sum("_c").over(everything))
    p = (F.col("_b") + 1) / (F.col("baseline_rows") + bins)
    q = (F.col("_c") + 1) / (F.col("current_rows") + bins)
    return j.groupBy("baseline_rows", "current_rows").agg(F.sum(q * F.log(q / p)).alias("kl_divergence")).select(
        F.col("baseline_rows").cast("bigint"), F.col("current_rows").cast("bigint"), "kl_divergence"
    )


SCORE_DRIFT_SQL = """
WITH s AS (SELECT LEAST(CAST(floor(score * 10) AS INTEGER), 9) AS bin, created_at >= TIMESTAMPTZ '2025-02-16 00:00:00+00' AS cur
           FROM decision_log WHERE score IS NOT NULL),
g AS (SELECT range AS bin FROM range(10)),
c AS (SELECT g.bin, count(*) FILTER (WHERE NOT s.cur) AS b, count(*) FILTER (WHERE s.cur) AS c
      FROM g LEFT JOIN s ON s.bin = g.bin GROUP BY g.bin),
t AS (SELECT sum(b) AS bt, sum(c) AS ct FROM c)
SELECT CAST(bt AS BIGINT) AS baseline_rows, CAST(ct AS BIGINT) AS current_rows,
       sum(((c + 1) / (ct + 10)) * ln(((c + 1) / (ct + 10)) / ((b + 1) / (bt + 10)))) AS kl_divergence
FROM c, t GROUP BY bt, ct
"""


def hourly_score_stddev(dec: DataFrame) -> DataFrame:
    s = dec.filter(F.col("score").isNotNull())
    return s.groupBy(utc_truncate("created_at", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("scored"), F.stddev_pop(F.col("score").cast("double")).alias("score_stddev")
    )


HOURLY_SCORE_STDDEV_SQL = """
SELECT timezone('UTC', date_trunc('hour', created_at AT TIME ZONE 'UTC')) AS hour, count(*) AS scored,
       stddev_pop(CAST(score AS DOUBLE)) AS score_stddev
FROM decision_log WHERE score IS NOT NULL GROUP BY 1
"""


def geo_coverage(located: DataFrame) -> DataFrame:
    by_status = located.groupBy("geo_status").agg(F.count(F.lit(1)).alias("payments")).select(
        "geo_status", F.lit(None).cast("string").alias("country"), "payments"
    )
    by_country = (
        located.filter(F.col("geo_status") == "located")
        .groupBy(F.col("ip_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("payments"))
        .select(F.lit("located").alias("geo_status"), "country", "payments")
    )
    return by_status.unionByName(by_country)



DECISION_RATES_SQL = """
WITH w AS (
  SELECT timezone('UTC', time_bucket(INTERVAL 1 MINUTE, created_at AT TIME ZONE 'UTC') - k * INTERVAL 1 MINUTE) AS window_start, decision
  FROM decision_log, (SELECT unnest(range(5)) AS k) ks
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, decision, count(*) AS events, count(*) / 300.0 AS rate_per_sec
FROM w GROUP BY 1, 2, 3
"""


def _payments_sql(body: str) -> str:
    from .features import _LOCATED_CTE

    return "WITH RECURSIVE " + _LOCATED_CTE + body


GEO_COVERAGE_SQL = _payments_sql("""
SELECT geo_status, CAST(NULL AS VARCHAR) AS country, count(*) AS payments FROM geo GROUP BY geo_status
UNION ALL
SELECT 'located', ip_country, count(*) FROM geo WHERE geo_status = 'located' GROUP BY ip_country
""")

TOP_COUNTRIES_SQL = _payments_sql(""",
w AS (SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, d.created_at AT TIME ZONE 'UTC')) AS window_start, f.merchant_country AS country
      FROM decision_log d JOIN first_payments f ON d.tenant_id = f.tenant_id AND d.event_id = f.event_id
      WHERE f.merchant_country IS NOT NULL),
g AS (SELECT window_start, country, count(*) AS decisions FROM w GROUP BY 1, 2),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY decisions DESC, country ASC) AS INTEGER) AS rank,
             country, decisions FROM g)
SELECT * FROM r WHERE rank <= 10
""")
