"""Velocity, location and model features of accepted payments.

Trailing-window counts and sums (velocity, bursts, user history) use
:func:`trailing_window_stats`. A plain ``Window.partitionBy(user)`` would put
each user in one task and re-aggregate a sliding frame per row, which is
quadratic for a busy user; the guest user 'unknown' is one user holding a
large share of all payments. Instead time is cut into slices as wide as the
window divides into, every row is partitioned by (key, slice), and each count
is a running total in its own slice, plus whole slices in between (pre-
aggregated), plus the tail of the slice one window back. No partition holds
more than two slices of one key, and every frame is a running frame.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    DAY,
    HOUR,
    MINUTE,
    haversine_km,
    micros,
    utc_hour,
    utc_weekday,
)
from .ingest import ACCEPTED_PAYMENTS_CTE, ROW_KEY, first_received

SUM_TYPE = "decimal(38,9)"


@dataclass
class TrailingWindow:
    """Sums of ``measures`` over rows of the same key with time in a window ending at t.

    ``length`` in microseconds. The window is (t - length, t] by default;
    ``left_closed`` makes it start at t - length inclusive, ``right_closed=False``
    leaves out t itself and rows tied with it. Measures are double sums (counts are
    exact below 2**53); ``exact`` uses decimal sums instead, for measures whose
    differences must cancel exactly (such as sums of squares). Use ``F.lit(1)``
    for a count.
    """

    length: int
    measures: dict[str, Column] = field(default_factory=dict)
    left_closed: bool = False
    right_closed: bool = True
    exact: bool = False


def trailing_window_stats(df: DataFrame, keys: list[str], ts: str, windows: list[TrailingWindow], slice_len: int) -> DataFrame:
    """Adds one column per measure of each window to every row of ``df``.

    Rows with a null key or time get null measures. ``slice_len`` must divide
    every window length.
    """
    for w in windows:
        if w.length % slice_len:
            raise ValueError("slice length must divide every window length")
    names = [n for w in windows for n in w.measures]
    keyed = F.struct(*[F.col(k) for k in keys])
    t = micros(ts)
    base = df.withColumn("_row", F.struct(*[F.col(c) for c in df.columns])).select(
        "_row",
        keyed.alias("_k"),
        t.alias("_t"),
        (t - F.pmod(t, F.lit(slice_len))).alias("_s0"),
        *[m.try_cast(SUM_TYPE if w.exact else "double").alias(f"_m{i}_{n}") for i, w in enumerate(windows) for n, m in w.measures.items()],
    )
    usable = F.col("_t").isNotNull() & ~F.exists(F.array(*[F.col(f"_k.{k}") for k in keys]), lambda x: x.isNull())
    measure_cols = [f"_m{i}_{n}" for i, w in enumerate(windows) for n in w.measures]
    row_type = base.schema["_row"].dataType

    # One pass over the input emits, per row, its own "self" row and one "carry"
    # copy per window into the slice one window later (time shifted by the window
    # length). Rows with a null key or time emit only a "dead" row, spread over
    # many partitions by a hash, and get null measures.
    def item(kind: str, slice_shift: int, shift: int, keep_row: bool) -> Column:
        return F.struct(
            (F.col("_row") if keep_row else F.lit(None).cast(row_type)).alias("_row"),
            (F.col("_s0") + F.lit(slice_shift * slice_len)).alias("_slice"),
            (F.col("_t") + F.lit(shift)).alias("_v"),
            F.lit(kind).alias("_kind"),
        )

    live_items = [item("self", 0, 0, True)] + [
        item(f"carry{i}", w.length // slice_len, w.length, False) for i, w in enumerate(windows)
    ]
    dead_item = F.struct(
        F.col("_row"),
        F.pmod(F.xxhash64("_row"), F.lit(1024)).alias("_slice"),
        F.lit(None).cast("bigint").alias("_v"),
        F.lit("dead").alias("_kind"),
    )
    exploded = base.select(
        "_k",
        *measure_cols,
        F.explode(F.when(usable, F.array(*live_items)).otherwise(F.array(dead_item))).alias("_i"),
    ).select("_i._row", "_k", "_i._slice", "_i._v", "_i._kind", *measure_cols)
    parts = [exploded]
    live = base.filter(usable)

    # Whole slices strictly between the row's slice and the one a window back come
    # from per-(key, slice) partial aggregates. A key has at most one aggregate row
    # per active slice, so the range window over them is small even for a hot key.
    full_parts = []
    slice_sums = live.groupBy("_k", "_s0").agg(*[F.sum(c).alias(c) for c in measure_cols])
    for i, w in enumerate(windows):
        m = w.length // slice_len
        if m <= 1:
            continue
        cols = [f"_m{i}_{n}" for n in w.measures]
        between = Window.partitionBy("_k").orderBy("_s0").rangeBetween(-(m - 1) * slice_len, -slice_len)
        full_parts.append(
            slice_sums.select(
                F.lit(None).cast(base.schema["_row"].dataType).alias("_row"),
                "_k",
                F.col("_s0").alias("_slice"),
                F.lit(None).cast("bigint").alias("_v"),
                F.lit(f"full{i}").alias("_kind"),
                *[(F.sum(c).over(between) if c in cols else F.lit(None).cast(base.schema[c].dataType)).alias(c) for c in measure_cols],
            )
        )
    rows = parts[0]
    for p in full_parts:
        rows = rows.unionByName(p)

    part = Window.partitionBy("_k", "_slice")
    upto = part.orderBy("_v").rangeBetween(Window.unboundedPreceding, 0)
    before = part.orderBy("_v").rangeBetween(Window.unboundedPreceding, -1)

    def kind_sum(kind: str, c: str) -> Column:
        return F.when(F.col("_kind") == kind, F.col(c))

    outs = []
    for i, w in enumerate(windows):
        m = w.length // slice_len
        zero = F.lit(0).cast(SUM_TYPE if w.exact else "double")
        for n in w.measures:
            c = f"_m{i}_{n}"
            own = F.sum(kind_sum("self", c)).over(upto if w.right_closed else before)
            carry_total = F.sum(kind_sum(f"carry{i}", c)).over(part)
            # Rows one window back count when their shifted time is after t
            # (or at t when the window is closed on the left).
            carry_done = F.sum(kind_sum(f"carry{i}", c)).over(before if w.left_closed else upto)
            total = F.coalesce(own, zero) + F.coalesce(carry_total, zero) - F.coalesce(carry_done, zero)
            if m > 1:
                total = total + F.coalesce(F.sum(kind_sum(f"full{i}", c)).over(part), zero)
            outs.append((n, total))
    dead = F.col("_kind") == "dead"
    outs = [F.when(~dead, o).alias(n) for n, o in outs]
    computed = rows.select("_kind", "_row", *outs).filter(F.col("_kind").isin("self", "dead"))
    return computed.select("_row.*", *names)


VELOCITY_COLUMNS = ["tx_count_1h", "tx_count_24h", "amount_sum_24h"]


def with_velocity(accepted: DataFrame, keys: list[str] | None = None, ts: str = "ts") -> DataFrame:
    """tx_count_1h, tx_count_24h and amount_sum_24h per payment over (t - W, t] of the
    same key (default user_id), counting the payment itself and ties at t."""
    keys = keys or ["user_id"]
    out = trailing_window_stats(
        accepted,
        keys,
        ts,
        [
            TrailingWindow(HOUR, {"tx_count_1h": F.lit(1)}),
            TrailingWindow(DAY, {"tx_count_24h": F.lit(1), "amount_sum_24h": F.col("amount")}),
        ],
        slice_len=HOUR,
    )
    return (
        out.withColumn("tx_count_1h", F.col("tx_count_1h").cast("bigint"))
        .withColumn("tx_count_24h", F.col("tx_count_24h").cast("bigint"))
        .withColumn("amount_sum_24h", F.col("amount_sum_24h").cast("double"))
    )


def velocity_snapshot(accepted: DataFrame, as_of, keys: list[str] | None = None) -> DataFrame:
    """The three velocity values per user at one instant, adding no payment."""
    keys = keys or ["user_id"]
    t = F.col("ts")
    a = F.lit(as_of)
    day_ago = F.lit(as_of - _dt.timedelta(days=1))
    hour_ago = F.lit(as_of - _dt.timedelta(hours=1))
    recent = accepted.filter((t > day_ago) & (t <= a))
    return recent.groupBy(*keys).agg(
        F.count_if(t > hour_ago).cast("bigint").alias("tx_count_1h"),
        F.count(F.lit(1)).alias("tx_count_24h"),
        F.sum("amount").alias("amount_sum_24h"),
    )


# --- IP location -----------------------------------------------------------

PRIVATE_IP = r"^(10\.|127\.|0\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)"


def latest_locations(ip_locations: DataFrame) -> DataFrame:
    """One lookup per ip: the latest by looked_up_at (then by content, for ties)."""
    rest = [c for c in ip_locations.columns if c not in ("ip", "looked_up_at")]
    return (
        ip_locations.groupBy("ip")
        .agg(F.max(F.struct("looked_up_at", *rest)).alias("_l"))
        .select("ip", *[F.col(f"_l.{c}").alias(c) for c in ["looked_up_at"] + rest])
    )


def geolocate(payments: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Fill missing payer coordinates from the IP lookup table.

    geo_status: 'given' (coordinates present), 'missing' (no IP), 'private'
    (private or loopback range, never looked up), 'located' or 'failed'.
    The lookup side is one row per IP and is joined by equality; Spark picks a
    broadcast only when its measured size is under the broadcast threshold.
    """
    loc = latest_locations(ip_locations).filter(
        F.col("success") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(
        F.col("ip").alias("_ip"),
        F.col("lat").alias("_lat"),
        F.col("lon").alias("_lon"),
        F.col("country").alias("_country"),
        F.col("city_pop").alias("_city_pop"),
    )
    given = F.col("user_lat").isNotNull() & F.col("user_lon").isNotNull()
    ip = F.col("ip_address")
    missing = ip.isNull() | (ip == F.lit(""))
    private = ip.rlike(PRIVATE_IP)
    lookup = ~given & ~missing & ~private
    joined = payments.join(loc, lookup & (ip == F.col("_ip")), "left")
    located = F.col("_ip").isNotNull()
    status = (
        F.when(given, "given").when(missing, "missing").when(private, "private").when(located, "located").otherwise("failed")
    )
    return joined.select(
        *[c for c in payments.columns if c not in ("user_lat", "user_lon")],
        F.when(given, F.col("user_lat")).when(located, F.col("_lat")).alias("user_lat"),
        F.when(given, F.col("user_lon")).when(located, F.col("_lon")).alias("user_lon"),
        F.when(~given & located, F.col("_country")).alias("ip_country"),
        F.when(~given & located, F.col("_city_pop")).alias("city_pop"),
        status.alias("geo_status"),
    )


# Population estimates for well-known cities, keyed by lower-case name.
CITY_POPULATION = {
    "paris": 2_161_000,
    "marseille": 861_000,
    "lyon": 513_000,
    "toulouse": 471_000,
    "nice": 342_000,
    "nantes": 303_000,
    "strasbourg": 277_000,
    "montpellier": 277_000,
    "bordeaux": 249_000,
    "lille": 232_000,
    "new york": 8_336_000,
    "los angeles": 3_979_000,
    "chicago": 2_693_000,
    "houston": 2_320_000,
    "phoenix": 1_680_000,
    "san francisco": 873_000,
    "seattle": 737_000,
    "boston": 692_000,
    "miami": 467_000,
    "london": 8_982_000,
    "birmingham": 1_141_000,
    "manchester": 547_000,
    "berlin": 3_645_000,
    "munich": 1_472_000,
    "frankfurt": 753_000,
}
# Capitals assumed large when not listed above, and countries whose unknown cities are mid-sized.
CAPITALS = ["paris", "london", "berlin", "madrid", "rome", "washington", "tokyo", "beijing"]
DEVELOPED_COUNTRIES = ["US", "GB", "DE", "FR", "JP", "CA", "AU", "NL", "BE", "CH"]
POP_LARGE, POP_MEDIUM, POP_SMALL = 500_000, 100_000, 20_000


def city_population(locations: DataFrame, city: str = "city", country: str = "country") -> DataFrame:
    """Adds ``estimated_pop``: the known population when given, else an estimate from
    the city name (first match: empty 100,000; known city; capital 500,000; city in
    a developed country 100,000; else 20,000). The known-city table is a literal map
    compiled into the expression, so no join is needed."""
    known = F.create_map(*[x for k, v in CITY_POPULATION.items() for x in (F.lit(k), F.lit(v))])
    name = F.lower(F.col(city))
    estimate = (
        F.when(F.col(city).isNull() | (F.col(city) == ""), F.lit(POP_MEDIUM))
        .when(F.try_element_at(known, name).isNotNull(), F.try_element_at(known, name))
        .when(name.isin(*CAPITALS), F.lit(POP_LARGE))
        .when(F.col(country).isin(*DEVELOPED_COUNTRIES), F.lit(POP_MEDIUM))
        .otherwise(F.lit(POP_SMALL))
    )
    has_pop = "city_pop" in locations.columns
    pop = F.coalesce(F.col("city_pop"), estimate) if has_pop else estimate
    return locations.withColumn("estimated_pop", pop.cast("int"))


def with_distance(located: DataFrame) -> DataFrame:
    """distance_km (haversine, R = 6371 km; null if a coordinate is null) and its
    category: < 10 km 0, < 50 km 1, < 200 km 2, else 3; 1 when unknown."""
    d = haversine_km(F.col("user_lat"), F.col("user_lon"), F.col("merchant_lat"), F.col("merchant_lon"))
    cat = F.when(d.isNull(), 1).when(d < 10, 0).when(d < 50, 1).when(d < 200, 2).otherwise(3)
    return located.withColumn("distance_km", d).withColumn("distance_category", cat.cast("int"))


FEATURES = [
    "amount",
    "trans_hour",
    "trans_day",
    "merchant_mcc",
    "card_type",
    "channel",
    "is_international",
    "is_night",
    "is_weekend",
    "amount_category",
    "distance_category",
    "city_pop",
]

CHANNEL_CODES = {"app": 0, "web": 1, "pos": 2, "atm": 3}


def serving_features(located: DataFrame, home_country: str = "FR", default_city_pop: int = 100_000) -> DataFrame:
    """The twelve model features as the scoring service computes them.

    Expects geolocated payments with distance_category. merchant_mcc is null for a
    non-numeric code (such a payment cannot be scored).
    """
    hour = utc_hour("ts")
    day = utc_weekday("ts")
    mcc = F.col("mcc")
    channel = F.col("channel")
    amount = F.col("amount")
    ch = F.create_map(*[x for k, v in CHANNEL_CODES.items() for x in (F.lit(k), F.lit(v))])
    return located.select(
        *ROW_KEY,
        amount.alias("amount"),
        hour.alias("trans_hour"),
        day.alias("trans_day"),
        F.when(mcc.isNull() | (mcc == ""), F.lit(5999)).when(mcc.rlike("^[0-9]+$"), mcc.try_cast("int")).alias("merchant_mcc"),
        F.when(F.col("card_type") == "virtual", 1).otherwise(0).alias("card_type"),
        F.coalesce(F.try_element_at(ch, channel), F.lit(0)).alias("channel"),
        F.when(F.col("merchant_country").eqNullSafe(F.lit(home_country)), 0).otherwise(1).alias("is_international"),
        F.when((hour >= 23) | (hour <= 5), 1).otherwise(0).alias("is_night"),
        F.when(day >= 5, 1).otherwise(0).alias("is_weekend"),
        F.when(amount < 100, 0).when(amount < 500, 1).when(amount < 2000, 2).otherwise(3).alias("amount_category"),
        F.col("distance_category").cast("int").alias("distance_category"),
        F.when(F.col("geo_status") == "located", F.col("city_pop")).otherwise(F.lit(default_city_pop)).cast("int").alias("city_pop"),
    )


# --- Behavioural history ----------------------------------------------------


def history_features(accepted: DataFrame) -> DataFrame:
    """Per payment: card bursts in the last 5 minutes, device first seen, distinct
    merchant countries of the user in 7 days, the user's prior 30-day count, mean and
    z-score of the amount, and whether the user paid this merchant before."""
    amount = F.col("amount").try_cast(SUM_TYPE)
    base = accepted.select(*ROW_KEY, "ts", "amount", "card_id", "user_id", "device_id", "merchant_id", "merchant_country")

    cards = trailing_window_stats(
        base.select(*ROW_KEY, "ts", "card_id"),
        ["card_id"],
        "ts",
        [TrailingWindow(5 * MINUTE, {"card_tx_5m": F.lit(1)}, left_closed=True)],
        slice_len=5 * MINUTE,
    ).select(*ROW_KEY, F.coalesce(F.col("card_tx_5m").cast("bigint"), F.lit(0)).alias("card_tx_5m"))

    prior = trailing_window_stats(
        base.select(*ROW_KEY, "ts", "user_id", "amount"),
        ["user_id"],
        "ts",
        [
            TrailingWindow(
                30 * DAY,
                {"_n": F.lit(1), "_sum": amount, "_sumsq": amount * amount},
                left_closed=True,
                right_closed=False,
                exact=True,
            )
        ],
        slice_len=DAY,
    )
    n = F.col("_n")
    nd = F.nullif(n.cast("double"), F.lit(0.0))
    # Exact decimal numerator (an all-equal history gives exactly 0); divisions in
    # double, since decimal division would cut the result to six places.
    mean = F.col("_sum").cast("double") / nd
    var = (n * F.col("_sumsq") - F.col("_sum") * F.col("_sum")).cast("double") / (nd * nd)
    std = F.sqrt(var)
    prior = prior.select(
        *ROW_KEY,
        F.coalesce(n.cast("bigint"), F.lit(0)).alias("user_prior_30d"),
        mean.alias("user_mean_amount_30d"),
        F.when((n >= 2) & (std > 0), (F.col("amount") - mean) / std).alias("amount_zscore"),
    )

    device_first = base.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.min("ts").alias("device_first_seen"))
    merchant_first = base.groupBy("user_id", "merchant_id").agg(F.min("ts").alias("_first_here"))

    countries = user_countries(base, 7 * DAY)

    out = (
        base.join(device_first, "device_id", "left")
        .join(merchant_first, ["user_id", "merchant_id"], "left")
        .select(
            *ROW_KEY,
            "device_first_seen",
            F.coalesce(F.col("_first_here") < F.col("ts"), F.lit(False)).alias("merchant_seen_before"),
        )
    )
    return (
        out.join(cards, ROW_KEY, "left")
        .join(countries, ROW_KEY, "left")
        .join(prior, ROW_KEY, "left")
        .select(
            *ROW_KEY,
            "card_tx_5m",
            "device_first_seen",
            F.coalesce("user_countries_7d", F.lit(0)).cast("bigint").alias("user_countries_7d"),
            "user_prior_30d",
            "user_mean_amount_30d",
            "amount_zscore",
            "merchant_seen_before",
        )
    )


def user_countries(payments: DataFrame, length: int, asked: DataFrame | None = None) -> DataFrame:
    """Distinct non-null merchant countries of the user over (t - length, t], for the
    payments themselves or for those in ``asked``.

    Each occurrence of a country covers [s, s + length); overlapping covers of one
    (user, country) merge into islands, each contributing +1 at its start and -1
    at its end. The count at t is the running total of those events up to t,
    taken per (user, slice) with the totals of earlier slices added from small
    per-slice aggregates, so no task holds a whole busy user.
    """
    occ = payments.filter(F.col("merchant_country").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "merchant_country", micros("ts").alias("_s")
    )
    # Occurrences of one (user, country) inside one slice of the window's width are
    # within one window of each other, so their covers merge into one interval:
    # a partial aggregate per (user, country, slice) gives it.
    per_slice = occ.groupBy("user_id", "merchant_country", (F.col("_s") - F.pmod(F.col("_s"), F.lit(length))).alias("_slice")).agg(
        F.min("_s").alias("_first"), F.max("_s").alias("_last")
    )
    # Merge intervals of consecutive slices that overlap; a pair has one row per
    # active slice, so this window is small even for a busy user.
    w = Window.partitionBy("user_id", "merchant_country").orderBy("_slice")
    prev_end = F.lag(F.col("_last") + F.lit(length)).over(w)
    marked = per_slice.withColumn("_new", F.when(prev_end.isNull() | (F.col("_first") >= prev_end), 1).otherwise(0))
    marked = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = marked.groupBy("user_id", "merchant_country", "_island").agg(
        F.min("_first").alias("_start"), (F.max("_last") + F.lit(length)).alias("_end")
    )
    events = islands.select("user_id", F.col("_start").alias("_v"), F.lit(1).alias("_d")).unionByName(
        islands.select("user_id", F.col("_end").alias("_v"), F.lit(-1).alias("_d"))
    )
    probes = (payments if asked is None else asked).select(*ROW_KEY, "user_id", micros("ts").alias("_v")).filter(F.col("user_id").isNotNull() & F.col("_v").isNotNull())
    return running_event_total(events, probes, "user_id", slice_len=length).withColumnRenamed("_total", "user_countries_7d")


def running_event_total(events: DataFrame, probes: DataFrame, key: str, slice_len: int) -> DataFrame:
    """For each probe (key, _v), the sum of event deltas ``_d`` of its key with ``_v`` <= the probe's.

    Computed per (key, slice) as a running sum, plus the total of earlier slices
    from a per-(key, slice) aggregate and a running sum over those aggregates.
    """
    ev = events.withColumn("_slice", F.col("_v") - F.pmod(F.col("_v"), F.lit(slice_len)))
    per_slice = ev.groupBy(key, "_slice").agg(F.sum("_d").alias("_sd"))

    pr = probes.withColumn("_slice", F.col("_v") - F.pmod(F.col("_v"), F.lit(slice_len)))
    # Slices with probes but no events: the offset is the sum of all earlier event slices.
    probe_slices = pr.select(key, "_slice").distinct()
    all_slices = probe_slices.join(per_slice.select(key, "_slice"), [key, "_slice"], "full")
    ws2 = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    filled = all_slices.join(per_slice, [key, "_slice"], "left").withColumn(
        "_before", F.coalesce(F.sum(F.coalesce("_sd", F.lit(0))).over(ws2), F.lit(0))
    ).select(key, "_slice", "_before")

    rows = ev.select(key, "_slice", "_v", "_d", F.lit(None).cast(pr.schema["tenant_id"].dataType).alias("tenant_id"),
                     F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("timestamp").alias("received_at"),
                     F.lit(False).alias("_probe")).unionByName(
        pr.select(key, "_slice", "_v", F.lit(0).alias("_d"), "tenant_id", "event_id", "received_at", F.lit(True).alias("_probe"))
    )
    wr = Window.partitionBy(key, "_slice").orderBy("_v").rangeBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("_run", F.sum("_d").over(wr)).filter("_probe")
    return within.join(filled, [key, "_slice"], "left").select(
        *ROW_KEY, (F.col("_run") + F.coalesce("_before", F.lit(0))).alias("_total")
    )


def previous_row(df: DataFrame, key: str, ts: str, payload: list[str], slice_len: int = DAY) -> DataFrame:
    """Adds ``_prev``: struct(_t, *payload) of the key's latest row with a strictly
    earlier time (ties among those: the largest payload), or null.

    Rows are partitioned by (key, slice); inside a slice a running max gives the
    latest earlier row, and the latest row of earlier slices comes from one
    aggregate row per (key, slice), so a busy key spreads over its slices."""
    t = micros(ts)
    d = df.withColumn("_t", t).withColumn("_s", F.col("_t") - F.pmod(F.col("_t"), F.lit(slice_len)))
    item = F.struct(F.col("_t"), *[F.col(c) for c in payload])
    within = Window.partitionBy(key, "_s").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(item).over(within))
    last = d.groupBy(key, "_s").agg(F.max(item).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.max("_last").over(earlier)).select(key, "_s", "_carry")
    out = d.join(carry, [key, "_s"], "left")
    return out.withColumn("_prev", F.greatest("_in", "_carry")).drop("_t", "_s", "_in", "_carry")


def geo_anomalies(located: DataFrame, far_km: float = 500.0, hop_hours: int = 2) -> DataFrame:
    """ip_card_mismatch; far_from_last (over ``far_km`` from the user's previous
    payment's merchant); country_hop_2h (an earlier payment of the user within
    ``hop_hours`` in another non-null merchant country).

    The hop is a difference of two trailing counts over (t - 2 h, t): earlier
    payments with a country, minus earlier payments in this payment's country."""
    base = located.select(*ROW_KEY, "user_id", "ts", "merchant_lat", "merchant_lon", "merchant_country", "ip_country", "card_country")
    with_prev = previous_row(base.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()), "user_id", "ts", ["merchant_lat", "merchant_lon"])
    with_prev = with_prev.unionByName(
        base.filter(F.col("user_id").isNull() | F.col("ts").isNull()).withColumn(
            "_prev", F.lit(None).cast(with_prev.schema["_prev"].dataType)
        )
    )
    hop = hop_hours * HOUR
    has_country = F.when(F.col("merchant_country").isNotNull(), 1).otherwise(0)
    windows_all = [TrailingWindow(hop, {"_with_country": has_country}, right_closed=False)]
    windows_same = [TrailingWindow(hop, {"_same_country": F.lit(1)}, right_closed=False)]
    counted = trailing_window_stats(base.select(*ROW_KEY, "user_id", "ts", "merchant_country"), ["user_id"], "ts", windows_all, slice_len=hop)
    counted = trailing_window_stats(counted, ["user_id", "merchant_country"], "ts", windows_same, slice_len=hop)
    other = F.coalesce(F.col("_with_country"), F.lit(0.0)) - F.coalesce(F.col("_same_country"), F.lit(0.0))
    hops = counted.select(*ROW_KEY, (F.col("merchant_country").isNotNull() & (other > 0)).alias("country_hop_2h"))
    dist = haversine_km(F.col("_prev.merchant_lat"), F.col("_prev.merchant_lon"), F.col("merchant_lat"), F.col("merchant_lon"))
    return with_prev.join(hops, ROW_KEY, "left").select(
        *ROW_KEY,
        F.coalesce(
            F.col("ip_country").isNotNull() & F.col("card_country").isNotNull() & (F.col("ip_country") != F.col("card_country")), F.lit(False)
        ).alias("ip_card_mismatch"),
        F.when(F.col("_prev").isNotNull(), dist > F.lit(far_km)).alias("far_from_last"),
        F.coalesce(F.col("country_hop_2h"), F.lit(False)).alias("country_hop_2h"),
    )


def accepted_first(accepted: DataFrame) -> DataFrame:
    """Earliest-received accepted payment per (tenant_id, event_id), for pairing with decisions."""
    return first_received(accepted)


__all__ = [
    "ROW_KEY",
    "TrailingWindow",
    "trailing_window_stats",
    "with_velocity",
    "velocity_snapshot",
    "geolocate",
    "city_population",
    "with_distance",
    "serving_features",
    "history_features",
    "geo_anomalies",
]


PAYMENT_VELOCITY_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """
SELECT tenant_id, event_id, received_at, user_id, ts, amount,
       count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS tx_count_1h,
       count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS tx_count_24h,
       sum(amount) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS amount_sum_24h
FROM accepted
"""

VELOCITY_SNAPSHOT_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """
SELECT user_id, count(*) FILTER (WHERE ts > TIMESTAMPTZ '2025-03-02 23:00:00+00') AS tx_count_1h,
       count(*) AS tx_count_24h, sum(amount) AS amount_sum_24h
FROM accepted
WHERE ts > TIMESTAMPTZ '2025-03-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-03-03 00:00:00+00'
GROUP BY user_id
"""


_LOCATED_CTE = ACCEPTED_PAYMENTS_CTE + r""",
latest AS (
  SELECT * FROM ip_locations QUALIFY row_number() OVER (PARTITION BY ip ORDER BY looked_up_at DESC, lat DESC, lon DESC) = 1
),
located AS (
  SELECT a.*, l.lat AS l_lat, l.lon AS l_lon, l.country AS l_country, l.city_pop AS l_pop,
         CASE WHEN a.user_lat IS NOT NULL AND a.user_lon IS NOT NULL THEN 'given'
              WHEN a.ip_address IS NULL OR a.ip_address = '' THEN 'missing'
              WHEN regexp_matches(a.ip_address, '^(10\.|127\.|0\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)') THEN 'private'
              WHEN l.ip IS NOT NULL AND l.success AND l.lat IS NOT NULL AND l.lon IS NOT NULL THEN 'located'
              ELSE 'failed' END AS geo_status
  FROM accepted a LEFT JOIN latest l ON a.ip_address = l.ip
),
geo AS (
  SELECT tenant_id, event_id, received_at, ip_address, ts, amount, mcc, card_type, channel, merchant_country, merchant_lat, merchant_lon,
         CASE WHEN geo_status = 'given' THEN user_lat WHEN geo_status = 'located' THEN l_lat END AS user_lat,
         CASE WHEN geo_status = 'given' THEN user_lon WHEN geo_status = 'located' THEN l_lon END AS user_lon,
         CASE WHEN geo_status = 'located' THEN l_country END AS ip_country,
         CASE WHEN geo_status = 'located' THEN l_pop END AS city_pop, geo_status
  FROM located
),
dist AS (
  SELECT *, CASE WHEN user_lat IS NOT NULL AND user_lon IS NOT NULL AND merchant_lat IS NOT NULL AND merchant_lon IS NOT NULL
                 THEN 2 * 6371.0 * asin(sqrt(least(
                        pow(sin(radians(merchant_lat - user_lat) / 2), 2)
                        + cos(radians(user_lat)) * cos(radians(merchant_lat)) * pow(sin(radians(merchant_lon - user_lon) / 2), 2), 1.0))) END AS distance_km
  FROM geo
)"""

GEOLOCATE_PAYMENTS_SQL = "WITH RECURSIVE " + _LOCATED_CTE + """
SELECT tenant_id, event_id, received_at, ip_address, user_lat, user_lon, ip_country, city_pop, geo_status FROM geo
"""

MERCHANT_DISTANCE_SQL = "WITH RECURSIVE " + _LOCATED_CTE + """
SELECT tenant_id, event_id, received_at, distance_km,
       CAST(CASE WHEN distance_km IS NULL THEN 1 WHEN distance_km < 10 THEN 0 WHEN distance_km < 50 THEN 1
                 WHEN distance_km < 200 THEN 2 ELSE 3 END AS INTEGER) AS distance_category
FROM dist
"""

SERVING_FEATURES_SQL = "WITH RECURSIVE " + _LOCATED_CTE + """
SELECT tenant_id, event_id, received_at, amount,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS trans_hour,
       CAST(isodow(ts AT TIME ZONE 'UTC') - 1 AS INTEGER) AS trans_day,
       CASE WHEN mcc IS NULL OR mcc = '' THEN 5999 WHEN regexp_full_match(mcc, '[0-9]+') THEN TRY_CAST(mcc AS INTEGER) END AS merchant_mcc,
       CASE WHEN card_type = 'virtual' THEN 1 ELSE 0 END AS card_type,
       CASE channel WHEN 'app' THEN 0 WHEN 'web' THEN 1 WHEN 'pos' THEN 2 WHEN 'atm' THEN 3 ELSE 0 END AS channel,
       CASE WHEN merchant_country = 'FR' THEN 0 ELSE 1 END AS is_international,
       CASE WHEN hour(ts AT TIME ZONE 'UTC') >= 23 OR hour(ts AT TIME ZONE 'UTC') <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN isodow(ts AT TIME ZONE 'UTC') - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN amount < 100 THEN 0 WHEN amount < 500 THEN 1 WHEN amount < 2000 THEN 2 ELSE 3 END AS amount_category,
       CAST(CASE WHEN distance_km IS NULL THEN 1 WHEN distance_km < 10 THEN 0 WHEN distance_km < 50 THEN 1
                 WHEN distance_km < 200 THEN 2 ELSE 3 END AS INTEGER) AS distance_category,
       CAST(CASE WHEN geo_status = 'located' THEN city_pop ELSE 100000 END AS INTEGER) AS city_pop
FROM dist
"""


HISTORY_FEATURES_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """,
a AS (SELECT *, epoch_us(ts) AS t FROM accepted),
h AS (
  SELECT tenant_id, event_id, received_at, amount, merchant_id, user_id, t, ts,
         count(*) OVER (PARTITION BY card_id ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS card_tx_5m,
         CASE WHEN device_id IS NOT NULL THEN min(ts) OVER (PARTITION BY device_id) END AS device_first_seen,
         count(DISTINCT merchant_country) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS user_countries_7d,
         count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS user_prior_30d,
         avg(amount) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS user_mean_amount_30d,
         stddev_pop(amount) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING) AS sd,
         min(t) OVER (PARTITION BY user_id, merchant_id) AS first_here
  FROM a
)
SELECT tenant_id, event_id, received_at, card_tx_5m, device_first_seen, user_countries_7d, user_prior_30d, user_mean_amount_30d,
       CASE WHEN user_prior_30d >= 2 AND sd > 0 THEN (amount - user_mean_amount_30d) / sd END AS amount_zscore,
       coalesce(first_here < t, false) AS merchant_seen_before
FROM h
"""
