"""Idempotent micro-batch writers for ``foreachBatch``.

Each micro-batch writes into its own ``_epoch=<id>`` folder with overwrite, and
compares keys only against the other epochs' folders. A batch replayed after a
restart therefore replaces its own output instead of adding to it, and a key
already stored by an earlier batch is never stored twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import DAY, HOUR, MINUTE, floor_micros, micros
from ..operators import cases as case_ops
from ..operators import features, ingest
from ..plans.storage import read_if_exists
from . import stateful

MESSAGE_SCHEMA = (
    "event_id string, decision_id string, decision string, score double, tenant_id string, "
    "timestamp string, metadata struct<reasons: array<string>, rule_hits: array<string>>"
)


def _stored(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    df = read_if_exists(spark, path)
    if df is None or "_epoch" not in df.columns:
        return None
    return df.filter(F.col("_epoch") != epoch)


def _write_epoch(df: DataFrame, path: str, epoch: int, partition_by: str | None = None) -> None:
    """Store a micro-batch. With ``partition_by``, rows of one folder come together first, or
    every task would write a small file into every folder; Spark splits large folders."""
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(f"{path}/_epoch={epoch}")


def events_writer(events_path: str, quarantine_path: str):
    """foreachBatch function: parse and validate raw requests, quarantine rejects with
    their reasons, and append the first request of each new (tenant, event) key."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        checked = ingest.validate_payments(ingest.parse_payments(batch))
        _write_epoch(ingest.rejected_payments(checked), quarantine_path, epoch)
        rows = ingest.new_events(ingest.valid_payments(checked), None)
        stored = _stored(spark, events_path, epoch)
        if stored is not None:
            rows = rows.join(stored.select("tenant_id", "event_id"), ["tenant_id", "event_id"], "left_anti")
        _write_epoch(rows, events_path, epoch, "event_date")

    return write


def dedupe_writer(out: str, written: str, ttl_hours: float = 24):
    """foreachBatch function: accepted payments of raw requests, in a folder per micro-batch.

    ``written`` notes the latest arrival of each complete batch. Batches that ended more than
    the time-to-live ago are not read again. One that Spark repeats is not written again, since
    a stream that reads ``out`` would take its new files for new payments."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        first, last = batch.agg(F.min(micros("received_at")), F.max(micros("received_at"))).head()
        done = read_if_exists(spark, written, "last long, _epoch long")
        stored = None
        if done is not None and first is not None:
            recent = [row["_epoch"] for row in done.where((F.col("last") > first - int(ttl_hours * HOUR)) | (F.col("_epoch") == epoch)).collect()]
            if epoch in recent:
                return
            if recent:
                stored = spark.read.schema(f"{stateful.DEDUPE_OUT}, _epoch long").parquet(out).where(F.col("_epoch").isin(recent))
        # Dedup reads its rows several times; these are narrow, so they are kept.
        valid = ingest.valid_payments(ingest.validate_payments(ingest.parse_payments(batch)))
        valid = valid.select(*StructType.fromDDL(stateful.DEDUPE_OUT).names).persist(StorageLevel.MEMORY_AND_DISK)
        _write_epoch(stateful.stream_dedupe(valid, stored, ttl_hours), out, epoch)
        valid.unpersist()
        _write_epoch(spark.createDataFrame([(last,)], "last long"), written, epoch)

    return write


def newest_before(payments: DataFrame, slice_len: int = MINUTE) -> DataFrame:
    """Adds ``newest``: the latest ``ts`` among payments received before each one.

    Arrivals are cut into slices of time, each a small window of its own; one row per slice
    carries the latest time on to later slices."""
    rows = payments.withColumn("_slice", floor_micros("received_at", slice_len))
    inside = Window.partitionBy("_slice").orderBy(F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_slice").agg(F.max("ts").alias("_ts")).select("_slice", F.max("_ts").over(earlier).alias("_carried"))
    newest = F.greatest(F.max("ts").over(inside), "_carried")
    return rows.join(carried, "_slice").select(*payments.columns, newest.alias("newest"))


def velocity_writer(out: str, late_out: str, history: str, delay: str):
    """foreachBatch function: velocity of accepted payments, each exactly once.

    A payment is late if its time is more than ``delay`` behind that of one received before it,
    in this batch or an earlier one. Late payments go to ``late_out`` for a batch backfill. The
    others are stored in ``history`` by day; once the latest time less ``delay`` has passed
    them, they are counted over the stored last day and written to ``out``. Older days are not
    read again. Counting is a batch window over slices of time, so a busy user is not one
    group, and no row depends on Spark's own treatment of late data."""
    wait = F.expr(f"interval {delay}")
    day = F.floor(F.unix_micros("ts") / DAY).alias("day")

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        progress = read_if_exists(spark, f"{history}/progress", "newest timestamp, _epoch long")
        before = progress and progress.where(F.col("_epoch") < epoch).agg(F.max("newest")).head()[0]
        known = F.lit(before).cast("timestamp")
        judged = newest_before(batch).withColumn("late", F.coalesce(F.col("ts") < F.greatest("newest", known) - wait, F.lit(False))).persist()
        _write_epoch(judged.where("late").select(batch.columns), late_out, epoch)
        _write_epoch(judged.where("not late").select(*batch.columns, day), f"{history}/payments", epoch, "day")
        newest = judged.agg(F.greatest(F.max("ts"), known).alias("newest"))
        _write_epoch(newest, f"{history}/progress", epoch)
        newest = newest.head()[0]
        judged.unpersist()
        if newest is None:
            return
        ready = F.col("ts") < F.lit(newest) - wait
        stored = spark.read.schema(f"{_ddl(batch)}, day long, _epoch long").parquet(f"{history}/payments").where((F.col("_epoch") <= epoch) & ready)
        due = F.lit(True)
        if before:
            since = known - wait - F.expr("interval 1 day")
            stored = stored.where((F.col("ts") > since) & (F.col("day") >= F.floor(F.unix_micros(since) / DAY)))
            due = F.col("ts") >= known - wait
        _write_epoch(features.with_velocity(stored.select(batch.columns)).where(due), out, epoch)

    return write


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def parse_messages(raw: DataFrame) -> DataFrame:
    """Decision messages from a ``value`` text column; malformed ones are dropped."""
    parsed = raw.select(F.from_json(F.col("value"), MESSAGE_SCHEMA).alias("m")).select("m.*")
    ok = F.col("event_id").isNotNull() & F.col("decision_id").isNotNull() & F.col("decision").isNotNull()
    return parsed.filter(ok).withColumn("created_at", F.col("timestamp").try_cast("timestamp"))


def cases_writer(existing_cases: DataFrame, new_cases_path: str):
    """foreachBatch function: open one review case per challenged or denied event
    without a case (existing or opened by an earlier batch)."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        msgs = parse_messages(batch).select("event_id", "decision_id", "decision", "score", "created_at")
        known = existing_cases.select("event_id")
        stored = _stored(spark, new_cases_path, epoch)
        if stored is not None:
            known = known.unionByName(stored.select("event_id"))
        opened = case_ops.open_cases(msgs, known.distinct().withColumn("case_id", F.lit(None).cast("string")))
        _write_epoch(opened, new_cases_path, epoch)

    return write
