"""Append-only Parquet tables with idempotent writes.

A batch is reduced to the rows whose key is not stored yet, materialised with a
reliable checkpoint (so the rows returned are exactly the rows written, even if
the job reruns or an executor is lost), then appended. Stored files are never
rewritten; a second run with the same input appends nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .workspace import checkpoint_root


#: How Spark reports a missing folder, and one without any data file.
NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None while nothing is stored there. A table that is there
    but cannot be read is an error, since its keys would be stored twice."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_STORED:
            return None
        raise


def append_new(spark: SparkSession, rows: DataFrame, target: str, partition_by: str | None = None, key: list[str] | None = None) -> DataFrame:
    """Append ``rows`` to ``target`` and return them. With ``key``, rows whose key the
    target holds already are left out; without it, the caller has filtered them."""
    stored = read_if_exists(spark, target) if key else None
    if stored is not None:
        rows = rows.join(stored.select(*key), key, "left_anti").select(rows.columns)
    checkpoint_root(spark)
    batch = rows.checkpoint(eager=True)
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return batch


def write_snapshot(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write a full table snapshot to a new folder and return it read back."""
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
