"""How micro-batches are laid out in folders."""

from pyspark.sql import functions as F

from payscreen.streaming import sinks


def test_tasks_do_not_each_write_into_every_folder(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).withColumn("day", F.col("id") % 5)
    sinks._write_epoch(rows, str(tmp_path), 0, "day")
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path)).count() == 400
