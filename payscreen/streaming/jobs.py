"""Streaming jobs: each builds a query from a source folder and runs it with a
checkpoint, so it can be stopped and restarted without losing or repeating work.

``run`` processes what is available and stops; call it again on the same
checkpoint to resume. Sources are file streams (Parquet or JSON lines); a Kafka
source works the same way with ``spark.readStream.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.tables import DECISION_LOG, PAYMENT_REQUESTS
from . import rollups, sinks, stateful


def read_requests(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(PAYMENT_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_decisions(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(DECISION_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_messages(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema("value string").option("maxFilesPerTrigger", files_per_batch).json(folder)


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_ingest(spark: SparkSession, requests: str, events: str, quarantine: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Intake stream: parse, validate (rejects quarantined), append new events."""
    q = (
        read_requests(spark, requests, files_per_batch)
        .writeStream.foreachBatch(sinks.events_writer(events, quarantine))
        .option("checkpointLocation", checkpoint)
        .start()
    )
    _run(q)


def run_dedupe(spark: SparkSession, requests: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Retry dedup across micro-batches; each accepted payment is stored exactly once."""
    write = sinks.dedupe_writer(out, f"{checkpoint}-written")
    _run(read_requests(spark, requests, files_per_batch).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())


def run_velocity(spark: SparkSession, accepted: str, out: str, late_out: str, checkpoint: str, delay: str = "10 minutes", files_per_batch: int | None = None) -> None:
    """Per-user velocity over the dedup job's output folder, read as a stream. Late rows
    are written apart for a batch backfill; payments counted so far are kept beside the
    checkpoint."""
    # Dedup writes several unordered files per batch; by default take all
    # available files as one batch so the horizon does not overtake their rows.
    reader = spark.readStream.schema(stateful.DEDUPE_OUT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    write = sinks.velocity_writer(out, late_out, f"{checkpoint}-history", delay)
    payments = reader.parquet(accepted).select(*StructType.fromDDL(stateful.DEDUPE_OUT).names)
    _run(payments.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())


def run_metrics(spark: SparkSession, decisions: str, out: str, checkpoint: str, delay: str = "10 minutes", files_per_batch: int = 1) -> None:
    q = (
        stateful.window_metrics(read_decisions(spark, decisions, files_per_batch), delay=delay)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
    _run(q)


def run_cases(spark: SparkSession, messages: str, existing_cases: DataFrame, new_cases: str, checkpoint: str, files_per_batch: int = 1) -> None:
    q = (
        read_messages(spark, messages, files_per_batch)
        .writeStream.foreachBatch(sinks.cases_writer(existing_cases, new_cases))
        .option("checkpointLocation", checkpoint)
        .start()
    )
    _run(q)


def run_quantiles(spark: SparkSession, decisions: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Store latency and score sketches of the decision stream (read them with
    ``rollups.quantile_rollup``)."""
    write = rollups.quantile_writer(out)
    _run(read_decisions(spark, decisions, files_per_batch).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())


def run_top_lists(spark: SparkSession, decisions: str, first_payments: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep the top rules and merchant countries of the last five minutes current (read them
    with ``rollups.top_lists``)."""
    write = rollups.top_list_writer(first_payments, out)
    _run(read_decisions(spark, decisions, files_per_batch).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())
