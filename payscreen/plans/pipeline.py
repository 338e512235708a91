"""The shared lazy pipeline behind the jobs: one place that wires intake,
velocity, location, lists and rules over a data folder.

Nothing here runs Spark actions except :meth:`Pipeline.rules`, which reads the
small rule table and dry-runs it against the rule context.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import utc
from ..operators import decisions as dec_ops
from ..operators import features, ingest, rules
from ..sources.tables import Tables
from .workspace import utc_session

DEFAULT_AS_OF = "2025-03-03 00:00:00"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores (a
    small or unsplittable file), so the stages before the first shuffle do not run
    on one core. A large input already has many splits and is left as it is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: What reports and challenges read of the payment behind a decision.
FIRST_PAYMENT_COLUMNS = ["ts", "received_at", "amount", "currency", "merchant_id", "merchant_name", "mcc", "merchant_country", "card_id", "user_id", "channel"]


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF):
        self.spark = utc_session(spark)
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.as_of = utc(as_of)

    @cached_property
    def parsed(self) -> DataFrame:
        return ingest.parse_payments(spread(self.tables.payment_requests))

    @cached_property
    def validated(self) -> DataFrame:
        return ingest.validate_payments(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid requests. They are read again by every branch, each with the columns it
        needs: keeping them whole costs more than validating them again."""
        return ingest.valid_payments(self.validated)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted payments, kept for the same reason: velocity, location, lists
        and reports each read them."""
        return ingest.dedupe_payments(self.valid).persist(StorageLevel.MEMORY_AND_DISK)

    def accepted_columns(self, *columns: str) -> DataFrame:
        """Accepted payments with the few columns that a job reads, so that the others stay
        out of its shuffles. They are not kept."""
        return ingest.dedupe_payments(self.valid).select(*columns)

    @cached_property
    def first_payments(self) -> DataFrame:
        """Earliest-received valid request per key, the first one dedup accepts, with the
        columns that reports read; the others stay out of the shuffle."""
        return ingest.first_received(self.valid.select(*ingest.PAYMENT_KEY, *FIRST_PAYMENT_COLUMNS))

    @cached_property
    def with_velocity(self) -> DataFrame:
        return features.with_velocity(self.accepted)

    @cached_property
    def context(self) -> DataFrame:
        """Accepted payments with velocity and hour. Used by the rule dry run, rule
        matching, list matching and decisions, so it is computed once and kept
        (memory, spilling to disk; lost blocks are recomputed from lineage)."""
        return rules.rule_context(self.with_velocity).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def rule_checks(self) -> list[rules.RuleCheck]:
        return rules.check_rules(self.context, self.tables.fraud_rules)

    @cached_property
    def rules(self) -> list[dict]:
        return rules.usable_rules(self.tables.fraud_rules, self.rule_checks)

    @cached_property
    def rule_matches(self) -> DataFrame:
        return rules.apply_rules(self.context, self.rules)

    @cached_property
    def members(self) -> DataFrame:
        return rules.list_membership(self.tables.watchlist_ops, self.as_of)

    @cached_property
    def list_matches(self) -> DataFrame:
        return rules.match_lists(self.context, self.members)

    @cached_property
    def screened(self) -> DataFrame:
        return dec_ops.screen(self.context, self.list_matches, self.rule_matches)

    @cached_property
    def located(self) -> DataFrame:
        return features.geolocate(self.accepted, self.tables.ip_locations)
