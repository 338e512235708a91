"""Everything stored about each user, for requests by the people the data is about."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GUEST = "unknown"
#: Folders of a stored export. A user's records lie together in one of them.
FOLDERS = 64


def _owners(accepted: DataFrame, key: list[str]) -> DataFrame:
    """The user of each payment key, where all its payments name the same one and no guest."""
    user = F.coalesce("user_id", F.lit(GUEST))
    users = accepted.groupBy(*key).agg(F.min(user).alias("user_id"), F.max(user).alias("other"))
    return users.where((F.col("user_id") == F.col("other")) & (F.col("user_id") != GUEST)).drop("other")


def user_records(accepted: DataFrame, dec: DataFrame, cases: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per stored payment, decision, case and label of a user, with all its fields.

    A record belongs to the user of the payments it names. Where those name several users,
    nobody gets it, so no row shows data of another user."""

    def records(rows: DataFrame, kind: str, record_id: str, ts: str) -> DataFrame:
        fields = F.to_json(F.struct(*[c for c in rows.columns if c != "_user"]), {"ignoreNullFields": "false"})
        return rows.select(F.col("_user").alias("user_id"), F.lit(kind).alias("record_type"), F.col(record_id).alias("record_id"), F.col(ts).alias("ts"), fields.alias("content"))

    by_event = _owners(accepted, ["event_id"]).withColumnRenamed("user_id", "_user")
    by_payment = _owners(accepted, ["tenant_id", "event_id"]).withColumnRenamed("user_id", "_user")
    payments = accepted.where(F.col("user_id") != GUEST).withColumn("_user", F.col("user_id"))
    return (
        records(payments, "payment", "event_id", "ts")
        .unionByName(records(dec.join(by_payment, ["tenant_id", "event_id"]), "decision", "decision_id", "created_at"))
        .unionByName(records(cases.join(by_event, "event_id"), "case", "case_id", "created_at"))
        .unionByName(records(labels.distinct().join(by_event, "event_id"), "label", "event_id", "ts"))
    )


def _folder(user_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(FOLDERS)).cast("int")


def write_export(records: DataFrame, target: str) -> DataFrame:
    """Store an export, sorted by user within its folders, and return it read back. Spark
    splits folders that are too large for one task."""
    rows = records.withColumn("folder", _folder("user_id")).hint("rebalance", "folder")
    rows.sortWithinPartitions("folder", "user_id").write.partitionBy("folder").parquet(target)
    return records.sparkSession.read.parquet(target).select(records.columns)


def part_of(spark: SparkSession, target: str, user_id: str) -> DataFrame:
    """One user's part of a stored export, read from that user's folder alone."""
    rows = spark.read.parquet(target)
    return rows.where((F.col("folder") == _folder(F.lit(user_id))) & (F.col("user_id") == user_id)).drop("folder")


def export_log(records: DataFrame, exported_at: _dt.datetime) -> DataFrame:
    """Privacy log entries of an export, one per user."""
    users = records.groupBy("user_id").agg(F.count("*").alias("records"))
    return users.select(F.lit("DATA_EXPORT").alias("event"), F.col("user_id").alias("ref_id"), F.lit(exported_at).alias("ts"), F.to_json(F.struct("records")).alias("details"))
