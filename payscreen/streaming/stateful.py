"""Streaming state: retry dedup with an anchored time-to-live, and windowed KPIs.

What dedup has to remember is what it accepted within the time-to-live. It is given with each
micro-batch as a table, so both are compared by joins and aggregates, without a Python call
per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import HOUR, micros
from ..operators.ingest import PAYMENT_KEY, dedupe_payments

DEDUPE_OUT = "tenant_id string, event_id string, received_at timestamp, ts timestamp, user_id string, amount double"


def stream_dedupe(valid: DataFrame, accepted: DataFrame | None, ttl_hours: float = 24) -> DataFrame:
    """Drop retries across micro-batches: per (tenant_id, event_id) keep the first
    request, then the first at or after each accepted arrival plus the TTL.

    ``valid`` has a micro-batch of valid flat requests, ``accepted`` what earlier ones accepted.
    A request that arrived before the end of its key's last window is a retry; the others are
    deduplicated among themselves.
    """
    rows = valid.select("tenant_id", "event_id", "received_at", "ts", "user_id", "amount")
    if accepted is not None:
        last = accepted.groupBy(*PAYMENT_KEY).agg((F.max(micros("received_at")) + int(ttl_hours * HOUR)).alias("_until"))
        rows = rows.join(last, PAYMENT_KEY, "left").where(F.col("_until").isNull() | (micros("received_at") >= F.col("_until"))).drop("_until")
    return dedupe_payments(rows, ttl_hours)


def window_metrics(dec: DataFrame, window: str = "5 minutes", delay: str = "10 minutes") -> DataFrame:
    """Tumbling-window KPIs of the decision stream, emitted once per window when the
    watermark closes it."""
    g = (
        dec.withWatermark("created_at", delay)
        .groupBy(F.window("created_at", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("volume"),
            F.count_if(F.col("decision") == "ALLOW").alias("allow"),
            F.count_if(F.col("decision") == "CHALLENGE").alias("challenge"),
            F.count_if(F.col("decision") == "DENY").alias("deny"),
            F.count_if(F.col("score") > 0.7).alias("high_risk"),
            F.round(F.avg("score"), 4).cast("double").alias("mean_score"),
        )
    )
    return g.select(F.col("w.start").alias("window_start"), "volume", "allow", "challenge", "deny", "high_risk", "mean_score")
