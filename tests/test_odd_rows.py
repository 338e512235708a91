"""Invariants on the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from payscreen.plans import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the data folders")
    return path


def test_dedupe_keeps_one_row_per_key_and_time(spark, odd):
    acc = jobs.dedupe_payments(spark, odd)
    assert acc.groupBy("tenant_id", "event_id", "received_at").count().filter("count > 1").count() == 0
    valid = jobs.Pipeline(spark, odd).valid
    assert acc.select("tenant_id", "event_id").distinct().count() == valid.select("tenant_id", "event_id").distinct().count()


def test_every_row_is_validated_and_decided(spark, odd):
    v = jobs.validate_payments(spark, odd)
    raw = jobs.Pipeline(spark, odd).tables.payment_requests
    assert v.count() == raw.count()
    d = jobs.decide_payments(spark, odd)
    assert d.count() == jobs.dedupe_payments(spark, odd).count()
    assert d.filter(F.col("decision").isNull() | (F.size("reasons") == 0)).count() == 0


def test_velocity_counts_are_positive(spark, odd):
    vel = jobs.payment_velocity(spark, odd)
    assert vel.filter(F.col("user_id").isNotNull() & ((F.col("tx_count_1h") < 1) | (F.col("tx_count_24h") < F.col("tx_count_1h")))).count() == 0


def test_patch_fold_and_label_dedup(spark, odd):
    cases = jobs.update_cases(spark, odd)
    t = jobs.Pipeline(spark, odd).tables
    assert cases.count() == t.cases.count()
    labels = jobs.label_cases(spark, odd)
    assert labels.groupBy("event_id", "label", "source").count().filter("count > 1").count() == 0


def test_list_membership_has_one_row_per_member(spark, odd):
    m = jobs.list_membership(spark, odd)
    assert m.groupBy("list_type", "field", "value").count().filter("count > 1").count() == 0
