"""Time-sliced window operators against direct per-row computation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from payscreen.functions.columns import HOUR
from payscreen.operators import features, reports
from payscreen.plans.pipeline import Pipeline

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _us(s):
    return pd.to_datetime(s, utc=True).astype("datetime64[us, UTC]").astype("int64")


@pytest.fixture(scope="module")
def accepted(spark, sf01):
    return Pipeline(spark, sf01).accepted.cache()


def test_velocity_matches_direct_count(spark, accepted):
    got = features.with_velocity(accepted).select("tenant_id", "event_id", "received_at", "user_id", "ts", "amount", *features.VELOCITY_COLUMNS).toPandas()
    got["t"] = _us(got["ts"])
    for user, g in got.groupby("user_id"):
        t = g["t"].to_numpy()
        a = g["amount"].to_numpy()
        for i in range(len(g)):
            in1 = (t > t[i] - HOUR) & (t <= t[i])
            in24 = (t > t[i] - 24 * HOUR) & (t <= t[i])
            assert g["tx_count_1h"].iloc[i] == in1.sum()
            assert g["tx_count_24h"].iloc[i] == in24.sum()
            assert np.isclose(g["amount_sum_24h"].iloc[i], a[in24].sum(), rtol=1e-12, atol=1e-6)
    assert got["tx_count_24h"].max() > 1


def _payments(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", "t", ts, ts, user, card, amt) for i, (ts, user, card, amt) in enumerate(rows)],
        "event_id string, tenant_id string, ts timestamp, received_at timestamp, user_id string, card_id string, amount double",
    )


def test_velocity_bounds(spark):
    # Exactly one hour apart: the earlier payment is outside (t - 1 h, t].
    df = _payments(spark, [(T0, "u", "c", 1.0), (T0 + dt.timedelta(hours=1), "u", "c", 2.0), (T0 + dt.timedelta(hours=1), "u", "c", 4.0)])
    out = {r["event_id"]: r for r in features.with_velocity(df).collect()}
    assert out["e1"]["tx_count_1h"] == 2  # itself and the tie
    assert out["e1"]["tx_count_24h"] == 3
    assert out["e2"]["amount_sum_24h"] == 7.0


def test_velocity_null_user_gets_null(spark):
    df = _payments(spark, [(T0, None, "c", 1.0)])
    r = features.with_velocity(df).collect()[0]
    assert r["tx_count_1h"] is None


def test_card_burst_example(spark):
    base = dt.datetime(2025, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = _payments(spark, [(base + dt.timedelta(seconds=s), "u", "c1", 1.0) for s in (0, 100, 200, 300)])
    out = reports.card_bursts(df, dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)).collect()
    assert [(r["card_id"], r["peak"]) for r in out] == [("c1", 4)]


def test_history_features_match_direct(spark, accepted):
    got = features.history_features(accepted).toPandas()
    base = accepted.select("tenant_id", "event_id", "received_at", "ts", "card_id", "user_id", "device_id", "merchant_id", "merchant_country", "amount").toPandas()
    m = base.merge(got, on=["tenant_id", "event_id", "received_at"])
    m["t"] = _us(m["ts"])
    five, week, month = 5 * 60 * 10**6, 7 * 24 * HOUR, 30 * 24 * HOUR
    by_card = {k: g for k, g in m.groupby("card_id")}
    by_user = {k: g for k, g in m.groupby("user_id")}
    for _, r in m.sample(n=min(400, len(m)), random_state=1).iterrows():
        c = by_card[r["card_id"]]
        assert r["card_tx_5m"] == ((c["t"] >= r["t"] - five) & (c["t"] <= r["t"])).sum()
        u = by_user[r["user_id"]]
        w = u[(u["t"] > r["t"] - week) & (u["t"] <= r["t"])]
        assert r["user_countries_7d"] == w["merchant_country"].dropna().nunique()
        prior = u[(u["t"] >= r["t"] - month) & (u["t"] < r["t"])]
        assert r["user_prior_30d"] == len(prior)
        if len(prior):
            assert np.isclose(r["user_mean_amount_30d"], prior["amount"].mean())
        sd = prior["amount"].std(ddof=0) if len(prior) else 0
        if len(prior) >= 2 and sd > 0:
            assert np.isclose(r["amount_zscore"], (r["amount"] - prior["amount"].mean()) / sd, rtol=1e-6)
        else:
            assert pd.isna(r["amount_zscore"])
        assert bool(r["merchant_seen_before"]) == bool(((u["merchant_id"] == r["merchant_id"]) & (u["t"] < r["t"])).any())


def test_geo_anomalies_match_direct(spark, sf01):
    p = Pipeline(spark, sf01)
    located = p.located
    got = features.geo_anomalies(located).toPandas()
    base = located.select("tenant_id", "event_id", "received_at", "user_id", "ts", "merchant_lat", "merchant_lon", "merchant_country", "ip_country", "card_country").toPandas()
    m = base.merge(got, on=["tenant_id", "event_id", "received_at"])
    m["t"] = _us(m["ts"])
    by_user = {k: g for k, g in m.groupby("user_id")}
    R = 6371.0
    for _, r in m.iterrows():
        u = by_user[r["user_id"]]
        earlier = u[u["t"] < r["t"]]
        if earlier.empty:
            assert pd.isna(r["far_from_last"])
        else:
            last = earlier[earlier["t"] == earlier["t"].max()]
            flags = set()
            for _, q in last.iterrows():
                vals = [q["merchant_lat"], q["merchant_lon"], r["merchant_lat"], r["merchant_lon"]]
                if any(pd.isna(v) for v in vals):
                    flags.add(None)
                    continue
                la1, lo1, la2, lo2 = np.radians(vals)
                a = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
                flags.add(bool(2 * R * np.arcsin(np.sqrt(min(a, 1.0))) > 500))
            got_flag = None if pd.isna(r["far_from_last"]) else bool(r["far_from_last"])
            assert got_flag in flags
        recent = u[(u["t"] < r["t"]) & (u["t"] > r["t"] - 2 * HOUR)]
        hop = pd.notna(r["merchant_country"]) and bool((recent["merchant_country"].notna() & (recent["merchant_country"] != r["merchant_country"])).any())
        assert bool(r["country_hop_2h"]) == hop
        mismatch = pd.notna(r["ip_country"]) and pd.notna(r["card_country"]) and r["ip_country"] != r["card_country"]
        assert bool(r["ip_card_mismatch"]) == mismatch
    assert m["country_hop_2h"].any() and m["far_from_last"].fillna(False).any()


def test_distance_null_and_known_case(spark):
    df = spark.createDataFrame(
        [(48.8566, 2.3522, 51.5074, -0.1278), (None, 2.3522, 51.5074, -0.1278), (0.0, 0.0, 0.0, 0.0)],
        "user_lat double, user_lon double, merchant_lat double, merchant_lon double",
    )
    rows = features.with_distance(df).collect()
    assert 340 < rows[0]["distance_km"] < 350 and rows[0]["distance_category"] == 3
    assert rows[1]["distance_km"] is None and rows[1]["distance_category"] == 1
    assert rows[2]["distance_km"] == 0.0 and rows[2]["distance_category"] == 0
