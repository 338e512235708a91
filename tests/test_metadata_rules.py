"""Rules on metadata against reading the JSON text directly."""

import datetime as dt
import json
from payscreen.plans import jobs

SCHEMA = "tenant_id string, event_id string, received_at timestamp, amount double, channel string, metadata string"
TIME = dt.datetime(2025, 2, 1)


def test_job_equals_reading_the_json(spark, sf01):
    def value(text, *keys):
        try:
            found = json.loads(text)
            for key in keys:
                found = found[key] if isinstance(found, dict) else None
            return found
        except (TypeError, ValueError, KeyError):
            return None

    def number(found):
        try:
            return None if isinstance(found, bool) else float(found)
        except (TypeError, ValueError):
            return None

    want = set()
    for r in jobs.dedupe_payments(spark, sf01).select("tenant_id", "event_id", "received_at", "amount", "metadata").collect():
        attempt = number(value(r.metadata, "attempt")) or 0
        hits = {"hint_high": value(r.metadata, "risk_hint") == "HIGH", "third_try": attempt > 2, "costly_retry": attempt >= 2 and r.amount > 100, "rooted": value(r.metadata, "device", "rooted") is True}
        want |= {(*r[:3], name) for name, hit in hits.items() if hit}
    got = jobs.metadata_rules(spark, sf01).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
