"""Stored summaries of the decision stream against the decisions themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payscreen.sources.tables import DECISION_LOG
from payscreen.streaming import feature_store, jobs, rollups

START = dt.datetime(2025, 2, 1, 12)
SECOND = dt.timedelta(seconds=1)


def decisions(n, seed):
    """Made-up decisions, one every 20 seconds in random order, some without a score."""
    import random

    r = random.Random(seed)
    rows = []
    for i in r.sample(range(n), n):
        hits = r.choices(["r1", "r2", "r3", None], k=r.randint(0, 3))
        score = None if i % 9 == 0 else round(r.random(), 4)
        rows.append({"decision_id": f"d{i}", "event_id": f"e{i % 50}", "tenant_id": "t", "decision": "ALLOW", "score": score, "rule_hits": hits, "reasons": [], "latency_ms": r.randint(1, 900), "model_version": "m", "created_at": START + 20 * i * SECOND})
    return rows


@pytest.fixture(scope="module")
def stream(spark, tmp_path_factory):
    """Runs both jobs over three files, stopped after the first, the second delivered twice."""
    from decimal import Decimal

    base = str(tmp_path_factory.mktemp("decisions"))
    rows = decisions(1500, 1)
    fields = [f.name for f in DECISION_LOG.fields]
    typed = [tuple(Decimal(str(r["score"])) if f == "score" and r["score"] is not None else r.get(f) for f in fields) for r in rows]
    payments = spark.createDataFrame([("t", f"e{i}", ["FR", "DE", "IT", None][i % 4]) for i in range(45)], "tenant_id string, event_id string, merchant_country string")

    def run():
        jobs.run_quantiles(spark, f"{base}/in", f"{base}/quantiles", f"{base}/q")
        jobs.run_top_lists(spark, f"{base}/in", payments, f"{base}/lists", f"{base}/l")

    for part in (typed[:500], typed[500:1000], typed[500:1000], typed[1000:]):
        spark.createDataFrame(part, DECISION_LOG).coalesce(1).write.mode("append").parquet(f"{base}/in")
        if part is typed[:500]:
            run()
    run()
    return rows, base


def start_of(time, minutes):
    return START.replace(hour=0) + (time - START.replace(hour=0)) // dt.timedelta(minutes=minutes) * dt.timedelta(minutes=minutes)


def test_quantiles_of_longer_periods_keep_the_rank_bound(spark, stream):
    rows, base = stream
    got = {(r.period, r.period_start): r for r in rollups.quantile_rollup(spark, f"{base}/quantiles").collect()}
    want = {}
    for r in rows:
        for period, minutes in (("5m", 5), ("1h", 60), ("1d", 1440)):
            want.setdefault((period, start_of(r["created_at"], minutes)), []).append(r)
    assert set(got) == set(want)
    for key, members in want.items():
        assert got[key].decisions == len(members)
        for name, column, q in (("latency_p50", "latency_ms", 0.5), ("latency_p99", "latency_ms", 0.99), ("score_p90", "score", 0.9)):
            values = sorted(r[column] for r in members if r[column] is not None)
            found = getattr(got[key], name)
            assert (found is None) == (not values)
            if values:
                ranks = [k + 1 for k, v in enumerate(values) if v == found]
                assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values))


def test_top_lists_equal_counting_all_decisions(spark, stream):
    rows, base = stream
    counts = {}
    for r in rows:
        event = int(r["event_id"][1:])
        country = ["FR", "DE", "IT", None][event % 4] if event < 45 else None
        values = [("rule", v) for v in set(r["rule_hits"])] + [("country", country)]
        for back in range(5):
            window = start_of(r["created_at"], 1) - back * dt.timedelta(minutes=1)
            for name, value in values:
                if value is not None:
                    counts.setdefault((window, name), {}).setdefault(value, 0)
                    counts[window, name][value] += 1
    want = {(*key, k + 1, v, n) for key, own in counts.items() for k, (v, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:10])}
    assert {tuple(r) for r in rollups.top_lists(spark, f"{base}/lists").collect()} == want


def test_runs_of_payments_join_whatever_the_order():
    run = lambda t, c: (t, t, c, [c], [t, t])
    runs = [run(10, "FR"), run(30, "DE"), run(22, "IT"), run(60, "FR"), run(22, "IT")]
    joined = [(10, 30, "DE", ["DE", "FR", "IT"]), (60, 60, "FR", ["FR"])]
    assert [r[:4] for r in feature_store.combine(runs, 15, True)] == joined
    assert [r[:4] for r in feature_store.combine(feature_store.combine(runs[:2], 15, True) + runs[2:], 15, True)] == joined


def test_idle_entries_expire_and_start_afresh(spark, tmp_path):
    # Made-up payments of one card, device and user; the second file is delivered twice.
    hours = lambda h: START + dt.timedelta(hours=h)
    schema = "tenant_id string, event_id string, received_at timestamp, card_id string, device_id string, user_id string, merchant_country string"
    pay = lambda i, t, country, card="c1", device="d1": ("t", f"e{i}", t, card, device, "u1", country)
    files = [
        [pay(1, hours(0), "FR"), pay(2, hours(0.5), "DE")],
        [pay(3, hours(2), None), pay(4, hours(2) + 30 * SECOND, "IT", device="")],
        [pay(5, hours(30), "ES", "c2"), pay(6, hours(30) + 60 * SECOND, "ES", "c2"), pay(7, hours(30) + 400 * SECOND, "PT", "c2")],
    ]
    folders = [str(tmp_path / name) for name in ("in", "store", "checkpoint")]
    frame = spark.createDataFrame([], schema)

    def deliver(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folders[0])
        feature_store.run_feature_store(spark, folders[0], frame.schema, *folders[1:])

    def alive(at):
        return {(r.kind, r.id): tuple(r)[2:] for r in feature_store.entries_at(spark, folders[1], at.replace(tzinfo=dt.timezone.utc)).collect()}

    deliver(files[0])
    deliver(files[1])
    deliver(files[1])
    assert alive(hours(2) + 60 * SECOND) == {
        ("card", "c1"): (hours(2), hours(2) + 30 * SECOND, 2, None, None),
        ("device", "d1"): (hours(0), hours(2), None, None, None),
        ("user", "u1"): (hours(0), hours(2) + 30 * SECOND, None, None, ["DE", "FR", "IT"]),
    }
    deliver(files[2])
    last = hours(30) + 400 * SECOND
    assert alive(last) == {
        ("card", "c2"): (hours(30), last, 1, None, None),
        ("device", "d1"): (hours(30), last, None, "PT", None),
        ("user", "u1"): (hours(0), last, None, None, ["DE", "ES", "FR", "IT", "PT"]),
    }


def test_payments_of_a_busy_user_become_one_run(spark):
    # Made-up payments of one guest user, a minute apart, each with a card of its own.
    times = spark.range(2000).select(F.lit("t").alias("tenant_id"), F.col("id").cast("string").alias("event_id"), F.timestamp_seconds(F.lit(7 * 86400 * 2900) + F.col("id") * 60).alias("received_at"))
    rows = times.select("*", F.concat(F.lit("c"), "event_id").alias("card_id"), F.lit("").alias("device_id"), F.lit("unknown").alias("user_id"), F.lit("FR").alias("merchant_country"))
    runs = {r.kind: r["count"] for r in feature_store.payment_runs(rows).groupBy("kind").count().collect()}
    assert runs == {"card": 2000, "user": 1}
    user = feature_store.entry_updates(rows, feature_store.entry_updates(rows.limit(5))).where("kind = 'user'").collect()
    assert [(r.last - r.first, r.countries, r.recent) for r in user] == [(1999 * 60_000_000, ["FR"], [])]
