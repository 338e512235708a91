"""What pending rule changes would do to payments, without screening everything twice.

Most rules stay as they are when some change. Only the changed ones are run over all payments,
in their old and new form. A payment whose denials or reviews by changed rules are the same in
both forms ends up the same, so the lists and the other rules are only looked at for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import new_work_dir
from . import rules
from .decisions import screen
from .ingest import ROW_KEY

#: What decides whether and how a rule matches; its name or priority does not.
EFFECT = ["expression", "action", "enabled"]
FLAGGING = ["deny", "review"]


def changed_ids(before: DataFrame, after: DataFrame) -> list[str]:
    """Ids of rules that are new, gone or have another effect (rule tables are small)."""
    old = before.select("id", F.struct(*EFFECT).alias("old"))
    new = after.select("id", F.struct(*EFFECT).alias("new"))
    return [row["id"] for row in old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("id").collect()]


def _usable(ctx: DataFrame, table: DataFrame) -> list[dict]:
    """Enabled and valid rules of the table that deny or review; only those are tried."""
    table = table.where(F.col("enabled") & F.col("action").isin(FLAGGING))
    return rules.usable_rules(table, rules.check_rules(ctx, table))


def _flags(matches: list[dict], name: str) -> list:
    """Whether one of the rules denies, and whether one reviews."""
    hit = lambda action: F.exists(rules.rule_matches([r for r in matches if r["action"] == action]), lambda m: F.lit(True))
    return [hit(action).alias(f"{action}_{name}") for action in FLAGGING]


def rule_change_impact(ctx: DataFrame, before: DataFrame, after: DataFrame, members: DataFrame) -> DataFrame:
    """Payments whose deny or review flag differs between two rule tables, with both flags.

    ``ctx`` is the rule context of all payments, ``members`` the list membership. A rule that
    fails on any payment is invalid in the table that has it, as in a dry run of that table."""
    spark = ctx.sparkSession
    ids = changed_ids(before, after)
    touched = F.col("id").isin(ids)
    old, new = (_usable(ctx, table.where(touched)) for table in (before, after))
    differs = (F.col("deny_old") != F.col("deny_new")) | (F.col("review_old") != F.col("review_new"))
    maybe = ctx.withColumns({c: e for name, matches in (("old", old), ("new", new)) for c, e in zip((f"deny_{name}", f"review_{name}"), _flags(matches, name))})
    path = new_work_dir(spark, "changed-payments")
    maybe.where(differs).drop("deny_old", "deny_new", "review_old", "review_new").write.parquet(path)
    changed = spark.read.schema(ctx.schema).parquet(path)

    # Unchanged rules matter if they match one of these payments, and only if they are valid for
    # all payments: a rule is tried on the few before it is tried on all.
    same = before.where(~touched & F.col("enabled") & F.col("action").isin(FLAGGING))
    hits = [check.id for check in rules.check_rules(changed, same) if check.valid and check.hit_count]
    same = _usable(ctx, same.where(F.col("id").isin(hits))) if hits else []

    lists = rules.match_lists(changed, members)
    outcome = lambda own, name: screen(changed, lists, rules.apply_rules(changed, same + own)).select(
        *ROW_KEY, F.col("should_deny").alias(f"deny_{name}"), F.col("should_review").alias(f"review_{name}")
    )
    both = outcome(old, "before").join(outcome(new, "after"), ROW_KEY)
    return both.where("deny_before != deny_after or review_before != review_after").select(
        *ROW_KEY, "deny_before", "deny_after", "review_before", "review_after"
    )
