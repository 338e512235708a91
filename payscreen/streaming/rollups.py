"""Quantiles and top lists of the decision stream, kept as small stored summaries.

A micro-batch adds summaries of its own decisions and never reads earlier decisions again:

- quantiles: one KLL sketch of latencies and one of scores per five minutes; sketches merge, so
  hours and days come from the same summaries;
- top lists: counts per minute and value; a five-minute window is the sum of five of them.

Summaries lie in a folder per micro-batch, which a repeated batch overwrites. A decision that is
delivered again in a later batch is recognised by its id, looked up only among decisions of the
same days. Readers of the tables see windows that are still open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import DAY, HOUR, MINUTE, floor_micros
from ..operators.ingest import PAYMENT_KEY
from ..plans.storage import read_if_exists
from .sinks import _write_epoch

#: Sketch size: ranks are off by about 0.3 % of the rows, well below the promised 1 %.
SKETCH_SIZE = 1000
PERIODS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}
LISTED = 10
WINDOW_MINUTES = 5


def _start(time: str, unit: int) -> Column:
    return F.timestamp_micros(floor_micros(time, unit))


def unseen(batch: DataFrame, seen: str, epoch: int) -> DataFrame:
    """Decisions of the batch that no earlier batch had, each once; their ids are stored."""
    day = F.floor(F.unix_micros("created_at") / DAY).alias("day")
    rows = batch.dropDuplicates(["decision_id"])
    earlier = read_if_exists(batch.sparkSession, seen, "decision_id string, day long, _epoch long")
    if earlier is not None:
        # The batch's days, a short list, limit which folders are read.
        days = [row["day"] for row in batch.select(day).distinct().collect()]
        earlier = earlier.where(F.col("day").isin(days) & (F.col("_epoch") < epoch))
        rows = rows.join(earlier.select("decision_id"), "decision_id", "left_anti")
    _write_epoch(rows.select("decision_id", day), seen, epoch, "day")
    return rows


def quantile_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: sketches of the batch's latencies and scores per five minutes."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        rows = unseen(batch, f"{out}/seen", epoch)
        sketches = rows.groupBy(_start("created_at", PERIODS["5m"]).alias("window_start")).agg(
            F.count("*").alias("decisions"),
            F.kll_sketch_agg_bigint(F.col("latency_ms").cast("long"), SKETCH_SIZE).alias("latency"),
            F.kll_sketch_agg_double(F.col("score").cast("double"), SKETCH_SIZE).alias("score"),
        )
        _write_epoch(sketches, f"{out}/sketches", epoch)
        batch.unpersist()

    return write


def quantile_rollup(spark: SparkSession, out: str) -> DataFrame:
    """Quantiles per five minutes, hour and day, from the stored sketches."""
    stored = spark.read.parquet(f"{out}/sketches")
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), _start("window_start", unit).alias("period_start")) for name, unit in PERIODS.items()]))
    merged = stored.withColumn("p", each).groupBy("p.period", "p.period_start").agg(
        F.sum("decisions").alias("decisions"),
        F.kll_merge_agg_bigint("latency", SKETCH_SIZE).alias("latency"),
        F.kll_merge_agg_double("score", SKETCH_SIZE).alias("score"),
    )
    latency = [F.kll_sketch_get_quantile_bigint("latency", F.lit(q)).cast("double").alias(f"latency_p{round(100 * q)}") for q in (0.5, 0.95, 0.99)]
    scored = F.kll_sketch_get_n_double("score") > 0
    score = [F.when(scored, F.kll_sketch_get_quantile_double("score", F.lit(q))).alias(f"score_p{round(100 * q)}") for q in (0.5, 0.9)]
    return merged.select("period", "period_start", "decisions", *latency, *score)


def _ranked(counts: DataFrame) -> DataFrame:
    """The most frequent values of each window and list from counts per minute."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(WINDOW_MINUTES - 1)), lambda k: F.timestamp_micros(F.unix_micros("minute") - k * MINUTE))
    sums = counts.withColumn("window_start", F.explode(starts)).groupBy("window_start", "list", "value").agg(F.sum("decisions").alias("decisions"))
    order = Window.partitionBy("window_start", "list").orderBy(F.desc("decisions"), "value")
    return sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED).select("window_start", "list", "rank", "value", "decisions")


def top_list_writer(first_payments: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: count rules and merchant countries per minute, and rank the
    windows that the batch touched anew."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        rows = unseen(batch, f"{out}/seen", epoch).select(*PAYMENT_KEY, "rule_hits", _start("created_at", MINUTE).alias("minute"))
        payments = first_payments.join(batch.select(*PAYMENT_KEY).distinct(), PAYMENT_KEY, "left_semi").select(*PAYMENT_KEY, "merchant_country")
        values = F.explode(F.array_distinct("rule_hits")).alias("value")
        rules = rows.select("minute", F.lit("rule").alias("list"), values)
        countries = rows.join(payments, PAYMENT_KEY).select("minute", F.lit("country").alias("list"), F.col("merchant_country").alias("value"))
        found = rules.unionByName(countries).where("value is not null")
        day = F.floor(F.unix_micros("minute") / DAY).alias("day")
        _write_epoch(found.groupBy("minute", "list", "value").agg(F.count("*").alias("decisions")).select("*", day), f"{out}/minutes", epoch, "day")

        counts = spark.read.schema("minute timestamp, list string, value string, decisions long, day long, _epoch long").parquet(f"{out}/minutes").where(F.col("_epoch") <= epoch)
        edges = counts.where(F.col("_epoch") == epoch).agg(F.min("minute"), F.max("minute")).head()
        if edges[0] is not None:
            # A window is complete if the minutes on both sides are read with it.
            reach = F.expr(f"interval {WINDOW_MINUTES - 1} minutes")
            low, high = F.lit(edges[0]) - reach, F.lit(edges[1]) + reach
            day_of = lambda t: F.floor(F.unix_micros(t) / DAY)
            near = counts.where(F.col("minute").between(low, high) & F.col("day").between(day_of(low), day_of(high)))
            lists = _ranked(near).where(F.col("window_start").between(low, F.lit(edges[1])))
            _write_epoch(lists, f"{out}/lists", epoch)
        batch.unpersist()

    return write


def top_lists(spark: SparkSession, out: str) -> DataFrame:
    """The stored lists: of each window, those of the last batch that touched it."""
    stored = spark.read.parquet(f"{out}/lists")
    last = stored.groupBy("window_start").agg(F.max("_epoch").alias("_epoch"))
    return stored.join(last, ["window_start", "_epoch"]).select("window_start", "list", "rank", "value", "decisions")
