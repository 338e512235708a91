"""Screening rules and allow/deny lists.

A rule is a row whose ``expression`` is a Spark SQL boolean condition over the
rule context (the flat payment, its velocity and ``hour``). Spark parses and
analyses each condition; the rule table is small (hundreds of rows at most) and
is the only thing brought to the driver. All rules are then evaluated in one
projection, so a payment is read once whatever the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_hour
from .ingest import ROW_KEY

RULE_FIELDS = ["id", "name", "expression", "action", "priority", "enabled", "description", "metadata"]

MATCH_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("expression", T.StringType()),
            T.StructField("action", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("priority", T.IntegerType()),
            T.StructField("metadata", T.StringType()),
        ]
    )
)


def rule_context(accepted_with_velocity: DataFrame) -> DataFrame:
    """The columns a rule may name: the flat payment, velocity and the UTC hour."""
    return accepted_with_velocity.withColumn("hour", utc_hour("ts"))


def active_rules(rules: DataFrame) -> DataFrame:
    """Enabled rules in evaluation order: priority descending, then id."""
    w = Window.orderBy(F.col("priority").desc(), F.col("id").asc())
    # The rule table is a small dimension; a single ordered partition is fine here.
    return rules.filter(F.col("enabled")).select(
        "id", "name", "expression", "action", "priority", F.row_number().over(w).cast("int").alias("rank")
    )


@dataclass
class RuleCheck:
    id: str
    enabled: bool
    valid: bool
    error: str | None
    hit_count: int | None


def _analyse(ctx: DataFrame, expression: str | None) -> str | None:
    """Why a condition cannot be evaluated on the context, or None if it can."""
    if expression is None or not expression.strip():
        return "empty condition"
    try:
        dtype = ctx.select(F.expr(expression).alias("_c")).schema["_c"].dataType
    except PySparkException as e:
        return f"{type(e).__name__}: {e}"
    except Exception as e:
        return f"{type(e).__name__}: {e}"
    if not isinstance(dtype, T.BooleanType):
        return f"condition is {dtype.simpleString()}, not boolean"
    return None


def _hit_counts(ctx: DataFrame, rules: list[tuple[str, str]]) -> dict[str, int]:
    """Hit counts of analysable rules in one pass; on a runtime error, split the set
    in halves to find the failing rules (only those are re-run)."""
    errors: dict[str, str] = {}
    counts: dict[str, int] = {}

    def run(batch: list[tuple[str, str]]):
        if not batch:
            return
        aggs = [F.count_if(F.coalesce(F.expr(e), F.lit(False))).alias(f"_r{i}") for i, (_, e) in enumerate(batch)]
        try:
            row = ctx.agg(*aggs).collect()[0]
        except Exception as e:
            text = str(e)
            if len(batch) == 1:
                errors[batch[0][0]] = f"runtime error: {text}"
                return
            # Spark's error context quotes the failing expression; when exactly one
            # rule's condition contains it, set that rule aside and rerun the rest.
            blamed = [r for r in batch if _quoted_in_error(r[1], text)]
            if len(blamed) == 1:
                errors[blamed[0][0]] = f"runtime error: {text}"
                run([r for r in batch if r is not blamed[0]])
                return
            mid = len(batch) // 2
            run(batch[:mid])
            run(batch[mid:])
            return
        for i, (rid, _) in enumerate(batch):
            counts[rid] = int(row[f"_r{i}"])

    run(rules)
    return counts, errors


def _quoted_in_error(expression: str, error: str) -> bool:
    marker = "== SQL"
    if marker not in error:
        return False
    context = error[error.index(marker):].split("\n")
    fragments = [line.strip() for line in context[1:3] if line.strip() and not set(line.strip()) <= {"^"}]
    return any(f and f in expression for f in fragments)


def check_rules(ctx: DataFrame, rules: DataFrame) -> list[RuleCheck]:
    """Dry run of every rule (disabled ones too) against the context: validity, error
    text and hit count. A rule is invalid when empty, unparsable, naming an unknown
    column or function, not boolean, or raising on some context row."""
    rows = [r.asDict() for r in rules.select(*RULE_FIELDS).collect()]
    # Analysis needs only the schema: check against an empty frame of the same shape.
    shape = ctx.sparkSession.createDataFrame([], ctx.schema)
    problems = {r["id"]: _analyse(shape, r["expression"]) for r in rows}
    runnable = [(r["id"], r["expression"]) for r in rows if problems[r["id"]] is None]
    # The counting pass may be repeated to isolate a rule that fails at run time;
    # keep the context for the duration of the dry run unless the caller keeps it.
    owned = not ctx.is_cached
    kept = ctx.persist(StorageLevel.MEMORY_AND_DISK) if owned else ctx
    try:
        counts, errors = _hit_counts(kept, runnable)
    finally:
        if owned:
            kept.unpersist()
    out = []
    for r in rows:
        err = problems[r["id"]] or errors.get(r["id"])
        out.append(RuleCheck(r["id"], r["enabled"], err is None, err, None if err else counts.get(r["id"])))
    return out


def rule_checks_frame(spark, checks: list[RuleCheck]) -> DataFrame:
    schema = "id string, enabled boolean, valid boolean, error string, hit_count bigint"
    return spark.createDataFrame([(c.id, c.enabled, c.valid, c.error, c.hit_count) for c in checks], schema)


def usable_rules(rules: DataFrame, checks: list[RuleCheck]) -> list[dict]:
    """Enabled rules that passed the dry run, in evaluation order."""
    ok = {c.id for c in checks if c.valid}
    rows = [r.asDict() for r in rules.select(*RULE_FIELDS).collect() if r["enabled"] and r["id"] in ok]
    return sorted(rows, key=lambda r: (-r["priority"], r["id"]))


def rule_matches(rules: list[dict]) -> Column:
    """Array of matching rules, in the given order, as one expression.

    ``concat`` of one-element arrays keeps the projection in generated code;
    a null condition is no match.
    """
    empty = F.array().cast(MATCH_TYPE)
    if not rules:
        return empty
    parts = []
    for r in rules:
        reason = r["description"] if r["description"] is not None else f"Rule {r['name']} matched"
        item = F.struct(
            F.lit(r["id"]).alias("id"),
            F.lit(r["name"]).alias("name"),
            F.lit(r["expression"]).alias("expression"),
            F.lit(r["action"]).alias("action"),
            F.lit(reason).alias("reason"),
            F.lit(r["priority"]).cast("int").alias("priority"),
            F.lit(r["metadata"]).cast("string").alias("metadata"),
        )
        parts.append(F.when(F.expr(r["expression"]), F.array(item)).otherwise(empty))
    return F.concat(*parts).cast(MATCH_TYPE)


def apply_rules(ctx: DataFrame, rules: list[dict]) -> DataFrame:
    """Every usable rule matching each payment, highest priority first, then by id."""
    return ctx.select(*ROW_KEY, rule_matches(rules).alias("rule_matches"))


def upsert_rules(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply rule changes in (changed_at, change_id) order: the last change of an id
    gives every field (nulls included) and updated_at; created_at is kept for existing
    ids and is the first change's time for new ones."""
    body = ["name", "expression", "action", "priority", "enabled", "description", "metadata"]
    last = changes.groupBy("id").agg(
        F.max(F.struct("changed_at", "change_id", *body)).alias("_last"),
        F.min("changed_at").alias("_first_at"),
    )
    joined = rules.join(last, "id", "full")
    changed = F.col("_last").isNotNull()
    return joined.select(
        "id",
        *[F.when(changed, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in body],
        F.coalesce(F.col("created_at"), F.col("_first_at")).alias("created_at"),
        F.when(changed, F.col("_last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# --- Lists -----------------------------------------------------------------

LIST_FIELDS = ["user_id", "ip_address", "device_id", "merchant_id", "geo"]


def list_membership(ops: DataFrame, as_of) -> DataFrame:
    """Current members from add/remove/clear commands up to ``as_of``.

    Per (list_type, field, value) the last add or remove after the last clear of
    its (list_type, field) decides; an add's expiry is ts + ttl_seconds (null never
    expires). Commands delivered twice (same op_id) count once. Both sides are
    partial aggregates, so a hot value never lands whole in one task.
    """
    o = ops.filter(F.col("ts") <= F.lit(as_of)).dropDuplicates(["op_id"])
    clears = (
        o.filter(F.col("op") == "clear")
        .groupBy("list_type", "field")
        .agg(F.max(F.struct("ts", "op_id")).alias("_clear"))
    )
    last = (
        o.filter(F.col("op").isin("add", "remove") & F.col("value").isNotNull())
        .join(clears, ["list_type", "field"], "left")
        .filter(F.col("_clear").isNull() | (F.struct("ts", "op_id") > F.col("_clear")))
        .groupBy("list_type", "field", "value")
        .agg(F.max(F.struct("ts", "op_id", "op", "ttl_seconds")).alias("_l"))
    )
    expires = F.timestamp_micros(F.unix_micros(F.col("_l.ts")) + F.col("_l.ttl_seconds") * F.lit(1_000_000))
    return last.filter(F.col("_l.op") == "add").select(
        "list_type", "field", "value", F.col("_l.ts").alias("added_at"), expires.alias("expires_at")
    ).filter(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of)))


def match_lists(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Exact deny/allow matches on five fields; one row per (payment, list, field).

    The payment side is unpivoted to (field, value) and joined on equality, never on
    an OR of five conditions (which would be a nested loop). Monitor entries never
    match; null and empty values are skipped.
    """
    stacked = payments.select(
        *ROW_KEY,
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in LIST_FIELDS])).alias("_fv"),
    ).select(*ROW_KEY, "_fv.field", "_fv.value").filter(F.col("value").isNotNull() & (F.col("value") != ""))
    m = members.filter(F.col("list_type").isin("deny", "allow")).select("list_type", "field", "value")
    return stacked.join(m, ["field", "value"]).select(
        *ROW_KEY,
        "list_type",
        "field",
        "value",
        F.format_string("%s '%s' is on %s list", F.col("field"), F.col("value"), F.col("list_type")).alias("reason"),
    )


def list_entries(members: DataFrame, list_type: str = "deny", k: int = 20) -> DataFrame:
    """The k newest members of one list type (ties by field, then value)."""
    top = members.filter(F.col("list_type") == list_type).orderBy(
        F.col("added_at").desc(), F.col("field").asc(), F.col("value").asc()
    ).limit(k)
    w = Window.orderBy(F.col("added_at").desc(), F.col("field").asc(), F.col("value").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "field", "value", "added_at", "expires_at")


ACTIVE_RULES_SQL = """
SELECT id, name, expression, action, priority,
       CAST(row_number() OVER (ORDER BY priority DESC, id ASC) AS INTEGER) AS rank
FROM fraud_rules WHERE enabled
"""


MEMBERS_CTE = """
o AS (SELECT * FROM watchlist_ops WHERE ts <= TIMESTAMPTZ '2025-03-03 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY ts) = 1),
clears AS (SELECT list_type, field, ts AS cts, op_id AS cid FROM o WHERE op = 'clear'
           QUALIFY row_number() OVER (PARTITION BY list_type, field ORDER BY ts DESC, op_id DESC) = 1),
last_op AS (
  SELECT o.* FROM o LEFT JOIN clears c ON o.list_type = c.list_type AND o.field = c.field
  WHERE o.op IN ('add', 'remove') AND o.value IS NOT NULL AND (c.cts IS NULL OR o.ts > c.cts OR (o.ts = c.cts AND o.op_id > c.cid))
  QUALIFY row_number() OVER (PARTITION BY o.list_type, o.field, o.value ORDER BY o.ts DESC, o.op_id DESC) = 1
),
members AS (
  SELECT list_type, field, value, ts AS added_at, ts + to_microseconds(ttl_seconds * 1000000) AS expires_at FROM last_op
  WHERE op = 'add' AND (ttl_seconds IS NULL OR ts + to_microseconds(ttl_seconds * 1000000) > TIMESTAMPTZ '2025-03-03 00:00:00+00')
)"""

LIST_MEMBERSHIP_SQL = "WITH " + MEMBERS_CTE + """
SELECT * FROM members
"""

LIST_ENTRIES_SQL = "WITH " + MEMBERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY added_at DESC, field ASC, value ASC) AS INTEGER) AS rank, field, value, added_at, expires_at
FROM members WHERE list_type = 'deny' ORDER BY added_at DESC, field ASC, value ASC LIMIT 20
"""

UPSERT_RULES_SQL = """
WITH last AS (SELECT * FROM rule_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
firsts AS (SELECT id, min(changed_at) AS first_at FROM rule_changes GROUP BY id)
SELECT coalesce(r.id, l.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.name ELSE r.name END AS name,
       CASE WHEN l.id IS NOT NULL THEN l.expression ELSE r.expression END AS expression,
       CASE WHEN l.id IS NOT NULL THEN l.action ELSE r.action END AS action,
       CASE WHEN l.id IS NOT NULL THEN l.priority ELSE r.priority END AS priority,
       CASE WHEN l.id IS NOT NULL THEN l.enabled ELSE r.enabled END AS enabled,
       CASE WHEN l.id IS NOT NULL THEN l.description ELSE r.description END AS description,
       CASE WHEN l.id IS NOT NULL THEN l.metadata ELSE r.metadata END AS metadata,
       coalesce(r.created_at, f.first_at) AS created_at,
       CASE WHEN l.id IS NOT NULL THEN l.changed_at ELSE r.updated_at END AS updated_at
FROM fraud_rules r FULL JOIN last l ON r.id = l.id LEFT JOIN firsts f ON f.id = coalesce(r.id, l.id)
"""


def _match_lists_sql() -> str:
    from .ingest import ACCEPTED_PAYMENTS_CTE

    sources = {"user_id": "user_id", "ip_address": "ip_address", "device_id": "device_id", "merchant_id": "merchant_id", "geo": "merchant_country"}
    stacked = " UNION ALL ".join(
        "SELECT tenant_id, event_id, received_at, '" + f + "' AS field, " + c + " AS value FROM accepted" for f, c in sources.items()
    )
    return (
        "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + "," + MEMBERS_CTE + ",\nstacked AS (" + stacked + ")\n"
        "SELECT s.tenant_id, s.event_id, s.received_at, m.list_type, s.field, s.value,\n"
        "       format('{} ''{}'' is on {} list', s.field, s.value, m.list_type) AS reason\n"
        "FROM stacked s JOIN members m ON s.field = m.field AND s.value = m.value\n"
        "WHERE s.value IS NOT NULL AND s.value <> '' AND m.list_type IN ('deny', 'allow')\n"
    )


MATCH_LISTS_SQL = _match_lists_sql()
