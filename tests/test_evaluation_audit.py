"""Metrics against brute force, audit signing and verification, pseudonymisation."""

import datetime as dt
import hashlib
import hmac
import json
import random

import pytest
from pyspark.sql import functions as F

from payscreen.operators import compliance, evaluation
from payscreen.plans import jobs

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _auc(pos, neg):
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    rnd = random.Random(3)
    rows = [(f"d{i}", round(rnd.random(), 1), rnd.random() < 0.3) for i in range(300)]
    df = spark.createDataFrame([(d, s, int(y)) for d, s, y in rows], "decision_id string, score double, y int")
    got = evaluation.roc_auc(df).collect()[0]
    pos = [s for _, s, y in rows if y]
    neg = [s for _, s, y in rows if not y]
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert got["auc"] == pytest.approx(_auc(pos, neg), abs=1e-12)


def test_rolling_auc_matches_per_day_brute_force(spark, sf01):
    scored = jobs._labelled(spark, sf01)
    rows = scored.select("score", "y", F.to_date("created_at").alias("d")).collect()
    got = {r["day"]: r for r in evaluation.rolling_auc(scored).collect()}
    for day, r in list(got.items())[:10]:
        win = [x for x in rows if 0 <= (day - x["d"]).days <= 6]
        pos = [x["score"] for x in win if x["y"] == 1]
        neg = [x["score"] for x in win if x["y"] == 0]
        assert r["positives"] == len(pos) and r["negatives"] == len(neg)
        if pos and neg:
            assert r["auc"] == pytest.approx(_auc(pos, neg), abs=1e-12)
        else:
            assert r["auc"] is None


def test_threshold_sweep_matches_brute_force(spark, sf01):
    scored = jobs._labelled(spark, sf01)
    rows = scored.select("score", "y").collect()
    out = {round(r["threshold"], 2): r for r in evaluation.threshold_sweep(scored).collect()}
    assert len(out) == 101
    for k in (0, 37, 50, 71, 100):
        t = k / 100
        tp = sum(1 for r in rows if r["score"] >= t and r["y"] == 1)
        fp = sum(1 for r in rows if r["score"] >= t and r["y"] == 0)
        assert (out[t]["tp"], out[t]["fp"]) == (tp, fp)
    chosen = [r for r in out.values() if r["chosen"]]
    assert len(chosen) <= 1
    if chosen:
        ok = [r for r in out.values() if r["fpr"] <= 0.02]
        assert chosen[0]["cost"] == min(r["cost"] for r in ok)


def test_fit_stretch_fails_on_bad_denominator(spark):
    df = spark.createDataFrame([(0.9, 0), (0.8, 0), (0.1, 1)], "score double, y int")
    with pytest.raises(ValueError):
        evaluation.fit_stretch(df)


def test_calibration_clip_keeps_null(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.9,), (None,), (float("nan"),)], "raw double")
    got = [r[0] for r in df.select(evaluation.calibrate(F.col("raw"), 1.516907, -0.285418)).collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(0.4730355) and got[2] == 1.0 and got[3] is None and got[4] is None


def test_isotonic_calibrator_laws(spark, sf01):
    out = jobs.fit_calibrator(spark, sf01).collect()
    pairs = sorted((r["score"], r["calibrated"]) for r in out)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))
    def mse(key):
        return sum((r[key] - r["y"]) ** 2 for r in out) / len(out)

    assert mse("calibrated") <= mse("score") + 1e-12


AUDIT = "log_id bigint, actor string, action string, entity string, entity_id string, ts timestamp, ts_text string, details string, ip_address string, signature string"
KEY = "unit-test-key"


def _python_signature(row):
    msg = (
        '{"action":' + json.dumps(row[2]) + ',"actor":' + json.dumps(row[1]) + ',"details":' + (row[7] if row[7] is not None else "null")
        + ',"entity":' + json.dumps(row[3]) + ',"entity_id":' + json.dumps(row[4]) + ',"ip_address":' + json.dumps(row[8])
        + ',"timestamp":' + json.dumps(row[6]) + "}"
    )
    return hmac.new(KEY.encode(), msg.encode(), hashlib.sha256).hexdigest()


def test_signatures_equal_python_hmac_and_detect_tampering(spark):
    # Made-up audit entries for the test, one with non-ASCII text and a null IP.
    rows = [
        (1, "engine", "decision.created", "decision", "d1", T0, "2025-02-01T00:00:00Z", '{"score":0.85}', "10.0.0.1", None),
        (2, "analyste é", "case.updated", "case", "c1", T0, "2025-02-01T00:00:01Z", '{"note":"ok"}', None, None),
    ]
    rows = [r[:9] + (_python_signature(r),) for r in rows]
    logs = spark.createDataFrame(rows, AUDIT)
    signed = {r["log_id"]: r["signature"] for r in compliance.sign_audit(logs, KEY).collect()}
    assert signed == {r[0]: r[9] for r in rows}
    tampered = logs.withColumn("details", F.when(F.col("log_id") == 1, F.lit('{"score":0.10}')).otherwise(F.col("details")))
    v = compliance.verify_audit(tampered, KEY).collect()[0]
    assert (v["total_rows"], v["valid_rows"], v["invalid_ids"]) == (2, 1, [1])


def test_stored_audit_log_mostly_verifies(spark, sf01):
    v = jobs.verify_audit(spark, sf01).collect()[0]
    assert v["invalid_rows"] > 0 and v["integrity_pct"] > 90


def test_pseudonymise_is_idempotent(spark, sf01):
    raw = jobs.Pipeline(spark, sf01).tables.payment_requests
    as_of = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    once = compliance.pseudonymise(raw, as_of, "s", 15)
    twice = compliance.pseudonymise(once, as_of, "s", 15)
    cols = [F.col("card.user_id"), F.col("context.ip")]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    changed = compliance.pseudonymise_changes(raw, as_of, "s", 15)
    assert changed.filter("changed").count() > 0
    assert changed.filter("changed AND NOT (user_id LIKE 'ANON_%' OR ip LIKE 'ANON_%')").count() == 0


@pytest.mark.parametrize("field", ["actor", "action", "entity", "entity_id", "ts_text", "details", "ip_address"])
def test_changing_any_signed_field_fails_verification(spark, field):
    # Made-up audit entry for the test.
    row = (7, "engine", "decision.created", "decision", "d7", T0, "2025-02-01T00:00:00Z", '{"score":0.5}', "10.1.2.3", None)
    row = row[:9] + (_python_signature(row),)
    logs = spark.createDataFrame([row], AUDIT)
    assert compliance.verify_audit(logs, KEY).collect()[0]["valid_rows"] == 1
    new = '{"score":0.6}' if field == "details" else "changed"
    tampered = logs.withColumn(field, F.lit(new))
    assert compliance.verify_audit(tampered, KEY).collect()[0]["invalid_ids"] == [7]


def test_secrets_are_required_and_the_key_stays_out_of_plans(spark, sf01, monkeypatch, capsys):
    compliance.sign_audit(spark.createDataFrame([], AUDIT), KEY).explain(True)
    plan = capsys.readouterr().out
    padded = bytes(b ^ 0x36 for b in KEY.encode())
    assert "signature" in plan and KEY not in plan and padded.hex() not in plan.lower().replace(" ", "")
    monkeypatch.delenv("PAYSCREEN_AUDIT_KEY")
    monkeypatch.delenv("PAYSCREEN_PSEUDONYM_SALT")
    for job in (jobs.sign_audit, jobs.verify_audit, jobs.pseudonymise_payments):
        with pytest.raises(ValueError, match="environment variable"):
            job(spark, sf01)
