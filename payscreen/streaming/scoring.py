"""Streaming end-to-end scoring with ``foreachBatch``.

Each micro-batch of raw requests is validated (rejects quarantined), reduced to
new (tenant, event) keys, given velocity from the events this job has already
stored plus the batch itself, located, featurised, scored by a fitted model,
screened against current lists and rules, and decided. Events, decisions and
keyed messages are written to per-epoch folders, so a replayed batch replaces its
own output. Rules are reloaded when older than ``reload_seconds``; if a reload
fails the last good set stays in force.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import DAY, micros
from ..operators import decisions as dec_ops
from ..operators import features, ingest, rules
from ..sources.tables import FRAUD_RULES, PAYMENT_REQUESTS
from .sinks import _stored, _write_epoch

log = logging.getLogger(__name__)

ROW_KEY = ingest.ROW_KEY
THRESHOLDS_JSON = '{"low": 0.5, "high": 0.7}'


class RuleCache:
    """The rule set in force: reloaded from ``path`` when older than ``reload_seconds``;
    a failed reload keeps the previous set."""

    def __init__(self, path: str, reload_seconds: int = 300, clock=time.monotonic):
        self.path = path
        self.reload_seconds = reload_seconds
        self.clock = clock
        self.loaded_at: float | None = None
        self.table: list[dict] | None = None
        self.failed: set[str] = set()

    def current(self, spark: SparkSession) -> list[dict]:
        now = self.clock()
        if self.loaded_at is None or now - self.loaded_at >= self.reload_seconds:
            try:
                rows = spark.read.schema(FRAUD_RULES).parquet(self.path).select(*rules.RULE_FIELDS).collect()
                self.table = [r.asDict() for r in rows]
                self.loaded_at, self.failed = now, set()
            except Exception as e:
                if self.table is None:
                    raise
                log.warning("rule reload failed, keeping the last good set: %s", e)
                self.loaded_at = now
        return self.table or []


RULE_ROW = "id string, name string, expression string, action string, priority int, enabled boolean, description string, metadata string"


def _usable(ctx: DataFrame, cache: RuleCache) -> list[dict]:
    """Enabled rules of the set in force that have run without error on every batch so far.

    A rule that fails on one batch stays out until the rules are loaded again."""
    spark = ctx.sparkSession
    table = [r for r in cache.current(spark) if r["id"] not in cache.failed]
    if not table:
        return []
    frame = spark.createDataFrame([tuple(r[c] for c in rules.RULE_FIELDS) for r in table], RULE_ROW)
    checks = rules.check_rules(ctx, frame)
    cache.failed |= {check.id for check in checks if not check.valid}
    return rules.usable_rules(frame, checks)


def scoring_writer(
    out: str,
    model,
    rule_cache: RuleCache,
    ops_path: str,
    ip_path: str,
    model_version: str = "gbt",
):
    """foreachBatch function scoring each micro-batch of raw requests with ``model`` (a
    ``ScoringModel``, as in the batch job) into
    ``out/events``, ``out/decisions``, ``out/messages`` and ``out/quarantine``."""
    from ..plans.scoring import model_scores

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        checked = ingest.validate_payments(ingest.parse_payments(batch)).persist()
        try:
            _write_epoch(ingest.rejected_payments(checked), f"{out}/quarantine", epoch)
            first = ingest.first_received(ingest.valid_payments(checked))
            stored = _stored(spark, f"{out}/events", epoch)
            if stored is not None:
                first = first.join(stored.select("tenant_id", "event_id"), ["tenant_id", "event_id"], "left_anti")
            first = first.persist()

            # Velocity: the batch plus stored events of the same users from the last day.
            since = first.agg(F.min(micros("ts"))).first()[0]
            if since is None:
                return
            hist_cols = ["tenant_id", "event_id", "received_at", "user_id", "ts", "amount"]
            pool = first.select(*hist_cols, F.lit(True).alias("_new"))
            if stored is not None:
                users = first.select("user_id").distinct()
                old = stored.filter(micros("ts") > F.lit(since - DAY)).join(users, "user_id", "left_semi")
                # Stored events keep no arrival time; history rows only need user, time and amount.
                pool = pool.unionByName(
                    old.select("tenant_id", "event_id", F.col("ts").alias("received_at"), "user_id", "ts", "amount", F.lit(False).alias("_new"))
                )
            vel = features.with_velocity(pool).filter("_new").select(*ROW_KEY, *features.VELOCITY_COLUMNS)
            ctx = rules.rule_context(first.join(vel, ROW_KEY)).persist()

            as_of = ctx.agg(F.max("received_at")).first()[0]
            as_of = as_of.replace(tzinfo=_dt.timezone.utc) if as_of.tzinfo is None else as_of
            members = rules.list_membership(spark.read.parquet(ops_path), as_of)
            matches = rules.apply_rules(ctx, _usable(ctx, rule_cache))
            screened = dec_ops.screen(ctx, rules.match_lists(ctx, members), matches)

            located = features.geolocate(ctx, spark.read.parquet(ip_path))
            scores = model_scores(model, features.serving_features(features.with_distance(located)))
            decided = dec_ops.decide(
                screened.join(scores, ROW_KEY, "left").join(ctx.select(*ROW_KEY, "has_initial_2fa"), ROW_KEY)
            )
            decision_rows = decided.select(
                F.concat(F.lit("dec_"), F.sha2(F.concat_ws("|", "tenant_id", "event_id", F.col("received_at").cast("string")), 256)).alias("decision_id"),
                "event_id",
                "tenant_id",
                "decision",
                F.col("score").cast("decimal(5,4)").alias("score"),
                F.transform("_matches", lambda m: m["id"]).alias("rule_hits"),
                "reasons",
                F.lit(THRESHOLDS_JSON).alias("thresholds"),
                F.lit(None).cast("int").alias("latency_ms"),
                F.lit(model_version).alias("model_version"),
                F.col("received_at").alias("created_at"),
            )
            _write_epoch(decision_rows, f"{out}/decisions", epoch)
            decisions_now = spark.read.parquet(f"{out}/decisions/_epoch={epoch}")
            _write_epoch(ingest.decision_messages(decisions_now), f"{out}/messages", epoch)
            _write_epoch(ingest.new_events(first, None), f"{out}/events", epoch, "event_date")
            ctx.unpersist()
            first.unpersist()
        finally:
            checked.unpersist()

    return write


def run_scoring(spark: SparkSession, requests: str, out: str, checkpoint: str, model, rule_cache: RuleCache, ops_path: str, ip_path: str, files_per_batch: int = 1) -> None:
    q = (
        spark.readStream.schema(PAYMENT_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(requests)
        .writeStream.foreachBatch(scoring_writer(out, model, rule_cache, ops_path, ip_path))
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()

