"""An online feature store fed by the payment stream, whose idle entries expire.

Three kinds of entry follow a payment: its card (for an hour), its device (for a day) and its
user (for a week). When an entry's life ends, it leaves the running state, and the next payment
starts it afresh. The running state is what earlier micro-batches stored and is still alive.

Payments of one key in one slice of time, no longer than a lifetime, belong to one run, so they
are aggregated before the shuffle; a busy key, such as the guest user, adds a row per slice and
task. Equal runs combine to themselves, so a repeated delivery changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import DAY, HOUR, MINUTE, micros
from ..plans.storage import read_if_exists
from .sinks import _write_epoch

KINDS = {"card": ("card_id", HOUR), "device": ("device_id", DAY), "user": ("user_id", 7 * DAY)}
BURST = 5 * MINUTE
#: Cards also need single payment times, of one burst's length at most.
SLICES = {"card": BURST, "device": DAY, "user": 7 * DAY}
STATE = "first long, last long, last_country string, countries array<string>, recent array<long>"
ENTRY = f"kind string, id string, {STATE}"


def combine(runs: list[tuple], lifetime: int, bursts: bool) -> list[tuple]:
    """Join runs (first, last, last_country, countries, recent) less than a lifetime apart.

    ``recent`` lists payment times within a burst's length of the last, each payment once:
    times are in microseconds, with the payment's hash in the neighbouring place."""
    out: list[tuple] = []
    for run in sorted(runs, key=lambda r: (r[0], r[1])):
        if out and run[0] - out[-1][1] < lifetime:
            before = out.pop()
            newer = run if run[1] >= before[1] else before
            pairs = {*zip(before[4][::2], before[4][1::2]), *zip(run[4][::2], run[4][1::2])}
            run = (before[0], newer[1], newer[2], sorted({*before[3], *run[3]}), [x for pair in sorted(pairs) for x in pair])
        if bursts:
            kept = [pair for pair in zip(run[4][::2], run[4][1::2]) if pair[0] >= run[1] - BURST]
            run = (*run[:4], [x for pair in kept for x in pair])
        out.append(run)
    return out


def _last_run(kind, runs):
    return combine(runs, KINDS[kind][1], kind == "card")[-1] if runs else None


def _of_kind(values: dict[str, int]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("kind"))


LIFETIME = {kind: lifetime for kind, (_, lifetime) in KINDS.items()}


def payment_runs(accepted: DataFrame) -> DataFrame:
    """One run per key and slice of time: kind, id and the columns of an entry's state."""
    item = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
    items = F.explode(F.array(*[item(kind, column) for kind, (column, _) in KINDS.items()])).alias("item")
    key = F.xxhash64("tenant_id", "event_id").alias("key")
    rows = accepted.select(items, micros("received_at").alias("t"), F.col("merchant_country").alias("country"), key).select("item.*", "t", "country", "key")
    times = F.array_sort(F.collect_set(F.when(F.col("kind") == "card", F.array("t", "key"))))
    return (
        rows.where("id is not null and id != '' and t is not null")
        .groupBy("kind", "id", F.floor(F.col("t") / _of_kind(SLICES)).alias("slice"))
        .agg(
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            F.max_by("country", "t").alias("last_country"),
            F.array_sort(F.collect_set(F.when(F.col("kind") == "user", F.col("country")))).alias("countries"),
            F.flatten(times).alias("recent"),
        )
        .drop("slice")
    )


def entry_updates(accepted: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The new state of every entry that a micro-batch of accepted payments touches, given
    the entries ``known`` before it."""
    runs = payment_runs(accepted).withColumn("new", F.lit(True))
    if known is not None:
        runs = runs.unionByName(known.withColumn("new", F.lit(False)))
    # Payment times matter only close to the key's last payment.
    end = F.max("last").over(Window.partitionBy("kind", "id"))
    runs = runs.withColumn("recent", F.when(F.col("last") >= end - BURST, F.col("recent")).otherwise(F.array().cast("array<long>")))
    state = F.struct("first", "last", "last_country", "countries", "recent")
    keys = runs.groupBy("kind", "id").agg(F.collect_list(state).alias("runs"), F.bool_or("new").alias("new")).where("new")
    joined = F.udf(_last_run, STATE)("kind", F.when(F.size("runs") > 1, F.col("runs")))
    return keys.select("kind", "id", F.coalesce(joined, F.col("runs")[0]).alias("state")).select("kind", "id", "state.*")


def _latest(stored: DataFrame, since: int) -> DataFrame:
    """The last state of each stored entry that was alive at or after an instant."""
    # Days before the longest lifetime hold nothing that is alive.
    near = stored.where(F.col("day") >= (since - max(LIFETIME.values())) // DAY)
    state = F.struct("first", "last", "last_country", "countries", "recent")
    last = near.groupBy("kind", "id").agg(F.max_by(state, "_epoch").alias("state")).select("kind", "id", "state.*")
    return last.where(_within(_of_kind(LIFETIME), since))


def store_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: store the entries that a batch of accepted payments changed."""

    def write(batch: DataFrame, epoch: int) -> None:
        start = batch.agg(F.min(micros("received_at"))).head()[0]
        stored = read_if_exists(batch.sparkSession, out, f"{ENTRY}, day long, _epoch long")
        known = None if stored is None or start is None else _latest(stored.where(F.col("_epoch") < epoch), start)
        _write_epoch(entry_updates(batch, known).withColumn("day", F.floor(F.col("last") / DAY)), out, epoch, "day")

    return write


def run_feature_store(spark: SparkSession, accepted: str, schema, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep the store at ``out`` current from a folder of accepted payments; each micro-batch
    writes the entries it changed. Can be stopped and started again on the same checkpoint."""
    payments = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(accepted)
    query = payments.writeStream.foreachBatch(store_writer(out)).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _within(lifetime: Column, as_of: int) -> Column:
    return F.lit(as_of) - F.col("last") < lifetime


def entries_at(spark: SparkSession, out: str, as_of) -> DataFrame:
    """Entries alive at an instant that no payment in the store is later than."""
    now = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    last = _latest(spark.read.parquet(out), now)
    times = F.filter("recent", lambda x, i: (i % 2 == 0) & (x >= now - BURST) & (x <= now))
    return last.select(
        "kind",
        "id",
        F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"),
        F.when(F.col("kind") == "card", F.size(times).cast("long")).alias("tx_5m"),
        F.when(F.col("kind") == "device", F.col("last_country")).alias("last_country"),
        F.when(F.col("kind") == "user", F.array_sort("countries")).alias("countries"),
    )
