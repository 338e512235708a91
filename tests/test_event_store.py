"""Stored tables: tampering shows, reruns add nothing, unreadable tables are errors."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from payscreen.operators import ingest
from payscreen.plans import jobs, storage
from payscreen.sources.tables import read_table


def test_changed_amount_is_the_only_altered_event(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "payment_requests")
    ingest.with_event_hash(requests).write.parquet(str(tmp_path / "events"))
    stored = spark.read.parquet(str(tmp_path / "events"))
    assert ingest.altered_events(stored).count() == 0
    first = stored.where(F.col("event_id").isNotNull() & F.col("amount").isNotNull()).agg(F.min(F.struct("event_id", "received_at"))).head()[0]
    touched = (F.col("event_id") == first.event_id) & (F.col("received_at") == F.lit(first.received_at))
    changed = stored.withColumn("amount", F.when(touched, F.col("amount") + 1).otherwise(F.col("amount")))
    assert {r.event_id for r in ingest.altered_events(changed).collect()} == {first.event_id}


@pytest.mark.parametrize("job", [jobs.issue_challenges_logged, jobs.open_cases_stored, jobs.privacy_log_stored])
def test_second_run_appends_nothing(spark, sf001, tmp_path, job):
    target = str(tmp_path / "log")
    first = job(spark, sf001, target).count()
    assert first > 0
    assert job(spark, sf001, target).count() == 0
    assert spark.read.parquet(target).count() == first


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert storage.read_if_exists(spark, str(tmp_path / "missing")) is None
    (tmp_path / "broken").mkdir()
    assert storage.read_if_exists(spark, str(tmp_path / "broken")) is None
    # Made-up damage: two columns that Spark cannot tell apart.
    pq.write_table(pa.table({"key": [1], "KEY": [2]}), tmp_path / "broken" / "part-0.parquet")
    with pytest.raises(AnalysisException):
        storage.read_if_exists(spark, str(tmp_path / "broken"))
