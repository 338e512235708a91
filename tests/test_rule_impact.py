"""The impact of rule changes against screening all payments twice."""

import pytest
from pyspark.sql import functions as F

from payscreen.operators import decisions, rule_impact, rules
from payscreen.operators.ingest import ROW_KEY
from payscreen.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipeline(spark, sf01):
    return Pipeline(spark, sf01)


def screened_twice(p, before, after):
    def flags(table, name):
        usable = rules.usable_rules(table, rules.check_rules(p.context, table))
        out = decisions.screen(p.context, p.list_matches, rules.apply_rules(p.context, usable))
        return out.select(*ROW_KEY, F.col("should_deny").alias(f"deny_{name}"), F.col("should_review").alias(f"review_{name}"))

    both = flags(before, "before").join(flags(after, "after"), ROW_KEY)
    return both.where("deny_before != deny_after or review_before != review_after").select(*ROW_KEY, "deny_before", "deny_after", "review_before", "review_after")


def tried(monkeypatch):
    """Collects how many payments each rule is tried on."""
    seen = []
    check = rules.check_rules
    monkeypatch.setattr(rules, "check_rules", lambda ctx, table: seen.append((ctx.count(), table.count())) or check(ctx, table))
    return seen


def test_impact_equals_screening_twice(pipeline, monkeypatch):
    before = pipeline.tables.fraud_rules
    after = rules.upsert_rules(before, pipeline.tables.rule_changes)
    want = screened_twice(pipeline, before, after)
    seen = tried(monkeypatch)
    got = rule_impact.rule_change_impact(pipeline.context, before, after, pipeline.members)
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    assert got.count() > 0
    assert sum(payments * n for payments, n in seen) < 0.8 * pipeline.context.count() * (before.count() + after.count())


def test_rules_that_cannot_run_stay_out(spark, pipeline):
    columns = "id string, name string, expression string, action string, priority int, enabled boolean, description string, metadata string, created_at timestamp, updated_at timestamp"
    rule = lambda id, expression, action="deny", enabled=True: (id, id, expression, action, 1, enabled, None, None, None, None)
    kept = [rule("fails", "cast(mcc as int) > 0 and amount > 10"), rule("all", "amount > 100", "review"), rule("off", "true", "deny", False)]
    before = spark.createDataFrame([*kept, rule("gone", "amount > 300"), rule("renamed", "amount > 5000")], columns)
    after = spark.createDataFrame([*kept, rule("new", "amount > 200", "review"), rule("worse", "no_such_column > 1")], columns).unionByName(
        before.where("id = 'renamed'").withColumn("name", F.lit("other"))
    )
    assert sorted(rule_impact.changed_ids(before, after)) == ["gone", "new", "worse"]
    got = rule_impact.rule_change_impact(pipeline.context, before, after, pipeline.members)
    want = screened_twice(pipeline, before, after)
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    assert got.count() > 0


def test_no_changes_no_rows(pipeline):
    table = pipeline.tables.fraud_rules
    assert rule_impact.rule_change_impact(pipeline.context, table, table, pipeline.members).count() == 0
