"""Velocity on generated payments (ties, exact one-hour and one-day gaps) against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payscreen.operators import features

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
STEPS = st.sampled_from([0, 1, 59, 60, 3599, 3600, 3601, 86399, 86400, 86401, 7200])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "unknown"]), STEPS, st.integers(1, 500)), min_size=1, max_size=25))
def test_velocity_property(spark, items):
    rows, t = [], 0
    for i, (user, step, cents) in enumerate(items):
        t += step
        ts = T0 + dt.timedelta(seconds=t)
        rows.append((f"e{i}", "t", ts, ts, user, cents / 100.0))
    df = spark.createDataFrame(rows, "event_id string, tenant_id string, ts timestamp, received_at timestamp, user_id string, amount double")
    got = {r["event_id"]: r for r in features.with_velocity(df).collect()}
    for e, _, ts, _, user, _ in rows:
        same = [(r[2], r[5]) for r in rows if r[4] == user]
        hour = [a for s, a in same if ts - dt.timedelta(hours=1) < s <= ts]
        day = [a for s, a in same if ts - dt.timedelta(days=1) < s <= ts]
        assert got[e]["tx_count_1h"] == len(hour)
        assert got[e]["tx_count_24h"] == len(day)
        assert abs(got[e]["amount_sum_24h"] - sum(day)) < 1e-9
