"""Investigation cases: routing, opening, partial updates, labels and workload.

Cases are a snapshot table; changes arrive as patch and label logs and are folded
with per-case aggregates (``max`` over (ts, id, value) structs), so results do not
depend on arrival order and a case with many patches is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ingest import ACCEPTED_PAYMENTS_CTE

CASE_COLUMNS = [
    "case_id",
    "event_id",
    "queue",
    "status",
    "assignee",
    "priority",
    "notes",
    "created_at",
    "updated_at",
    "closed_at",
    "resolution",
]

# Producer routing: queue and priority per decision.
ROUTES = {"DENY": ("high_risk", 2), "CHALLENGE": ("medium_risk", 1)}


def route_cases(dec: DataFrame) -> DataFrame:
    """Case messages for denied and challenged decisions (allowed ones give none)."""
    d = dec.filter(F.col("decision").isin(*ROUTES))
    queue = F.when(F.col("decision") == "DENY", ROUTES["DENY"][0]).otherwise(ROUTES["CHALLENGE"][0])
    prio = F.when(F.col("decision") == "DENY", ROUTES["DENY"][1]).otherwise(ROUTES["CHALLENGE"][1])
    d = d.withColumn("queue", queue).withColumn("priority", prio.cast("int"))
    msg = F.to_json(
        F.struct("event_id", "decision_id", "decision", F.col("score").cast("double").alias("score"), "tenant_id", "queue", "priority"),
        {"ignoreNullFields": "false"},
    )
    return d.select("decision_id", "event_id", "queue", "priority", msg.alias("message"))


def open_cases(dec: DataFrame, cases: DataFrame) -> DataFrame:
    """One new review case per challenged or denied event that has no case, from its
    earliest decision. The id is derived from the event id, so reruns give the same
    ids, and its prefix keeps it apart from existing case ids."""
    d = dec.filter(F.col("decision").isin("CHALLENGE", "DENY")).join(cases.select("event_id").distinct(), "event_id", "left_anti")
    first = d.groupBy("event_id").agg(F.min(F.struct("created_at", "decision_id", "decision", "score")).alias("_d"))
    notes = F.to_json(
        F.struct(
            F.col("event_id"),
            F.col("_d.decision_id").alias("decision_id"),
            F.col("_d.decision").alias("decision"),
            F.col("_d.score").cast("double").alias("score"),
        ),
        {"ignoreNullFields": "false"},
    )
    return first.select(
        "event_id",
        F.concat(F.lit("case_auto_"), F.substring(F.sha2(F.col("event_id"), 256), 1, 24)).alias("case_id"),
        F.lit("review").alias("queue"),
        F.lit("open").alias("status"),
        F.lit(0).alias("priority"),
        notes.alias("notes"),
        F.col("_d.created_at").alias("created_at"),
    )


PATCH_FIELDS = ["status", "assignee", "priority", "resolution", "notes", "queue", "closed_at"]


def parsed_patches(patches: DataFrame) -> DataFrame:
    return patches.dropDuplicates(["patch_id"]).withColumn("_body", F.from_json("body", "map<string,string>"))


def rejected_patches(patches: DataFrame, cases: DataFrame) -> DataFrame:
    """Patches that cannot apply, with the reason: not a JSON object, or unknown case."""
    p = parsed_patches(patches).join(cases.select("case_id", F.lit(True).alias("_known")), "case_id", "left")
    reason = F.when(F.col("_body").isNull(), "not_a_json_object").when(F.col("_known").isNull(), "unknown_case")
    return p.select("patch_id", "case_id", "ts", "actor", "body", reason.alias("reason")).filter(F.col("reason").isNotNull())


def update_cases(cases: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply partial updates per case in (ts, patch_id) order: for each field the last
    patch naming it wins (an explicit null clears it); omitted fields stay."""
    p = parsed_patches(patches).filter(F.col("_body").isNotNull()).join(cases.select("case_id"), "case_id", "left_semi")
    aggs = [F.max(F.col("ts")).alias("_last_ts")]
    for f in PATCH_FIELDS:
        has = F.map_contains_key(F.col("_body"), f)
        aggs.append(F.max(F.when(has, F.struct("ts", "patch_id", F.col("_body")[f].alias("v")))).alias(f"_{f}"))
    folded = p.groupBy("case_id").agg(*aggs)
    j = cases.join(folded, "case_id", "left")

    def pick(f: str, cast: str | None = None):
        v = F.col(f"_{f}.v")
        if cast == "int":
            v = v.try_cast("int")
        elif cast == "timestamp":
            v = v.try_cast("timestamp")
        return F.when(F.col(f"_{f}").isNotNull(), v).otherwise(F.col(f)).alias(f)

    casts = {"priority": "int", "closed_at": "timestamp"}
    out = j.select(
        "case_id",
        "event_id",
        *[pick(f, casts.get(f)) for f in ["queue", "status", "assignee", "priority", "notes"]],
        "created_at",
        F.coalesce(F.col("_last_ts"), F.col("updated_at")).alias("updated_at"),
        pick("closed_at", "timestamp"),
        pick("resolution"),
    )
    return out.select(*CASE_COLUMNS)


def label_cases(labels: DataFrame, cases: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accept labels whose case exists with the same event; deduplicate on (event_id,
    label, source) keeping the earliest. Returns (accepted labels, rejected labels with
    reason, cases after moving labelled open cases to in_progress)."""
    l = labels.filter(F.col("case_id").isNotNull())
    c = cases.select("case_id", F.col("event_id").alias("_case_event"))
    j = l.join(c, "case_id", "left")
    ok = F.col("_case_event").isNotNull() & (F.col("_case_event") == F.col("event_id"))
    accepted_raw = j.filter(ok)
    rejected = j.filter(~F.coalesce(ok, F.lit(False))).select(
        *labels.columns, F.when(F.col("_case_event").isNull(), "unknown_case").otherwise("event_mismatch").alias("reason")
    )
    accepted = accepted_raw.groupBy("event_id", "label", "source").agg(F.min(F.struct("ts", "case_id", "confidence")).alias("_f")).select(
        "event_id", F.col("_f.case_id").alias("case_id"), "label", "source", F.col("_f.confidence").alias("confidence"), F.col("_f.ts").alias("ts")
    )
    labelled = accepted.select("case_id").distinct().withColumn("_lab", F.lit(True))
    moved = cases.join(labelled, "case_id", "left").withColumn(
        "status", F.when(F.col("_lab") & (F.col("status") == "open"), "in_progress").otherwise(F.col("status"))
    ).select(*cases.columns)
    return accepted, rejected, moved


def find_cases(cases: DataFrame, status: str | None = None, queue: str | None = None, event_id: str | None = None) -> DataFrame:
    cond = F.lit(True)
    for c, v in (("status", status), ("queue", queue), ("event_id", event_id)):
        if v is not None:
            cond = cond & (F.col(c) == F.lit(v))
    return cases.filter(cond)


LABEL_ITEM = "struct<label:string,source:string,confidence:decimal(3,2),ts:timestamp>"


def cases_with_labels(cases: DataFrame, labels: DataFrame) -> DataFrame:
    """Each case with every label of its event (exact duplicate rows once), sorted by
    ts, label, source; an empty array when none."""
    l = labels.select("event_id", "label", "source", "confidence", "ts", "case_id", "metadata").distinct()
    per_event = l.groupBy("event_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "label", "source", "confidence"))).alias("_l")
    )
    items = F.transform("_l", lambda x: F.struct(x["label"].alias("label"), x["source"].alias("source"), x["confidence"].alias("confidence"), x["ts"].alias("ts")))
    return cases.join(per_event, "event_id", "left").select(
        "case_id", "event_id", "status", "queue", F.coalesce(items, F.array().cast(f"array<{LABEL_ITEM}>")).alias("labels")
    )


def case_stats(cases: DataFrame, labels: DataFrame) -> DataFrame:
    """Totals by status and the closed-case fraud rate, by label rows and by cases.

    Fraud labels are counted per event first (one row per event), joined to the
    cases, and everything is summed in one aggregate."""
    frauds = labels.filter(F.col("label") == "fraud").groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
    j = cases.select("case_id", "event_id", "status").join(frauds, "event_id", "left")
    closed = F.col("status") == "closed"
    g = j.agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("status") == "open").alias("open_cases"),
        F.count_if(F.col("status") == "in_progress").alias("in_progress_cases"),
        F.count_if(closed).alias("closed_cases"),
        F.coalesce(F.sum(F.when(closed, F.col("_n"))), F.lit(0)).alias("_rows"),
        F.count_if(closed & F.col("_n").isNotNull()).alias("_cases"),
    )
    den = F.col("closed_cases")
    return g.select(
        "total_cases",
        "open_cases",
        "in_progress_cases",
        "closed_cases",
        F.when(den > 0, F.col("_rows") / den).otherwise(0.0).alias("fraud_rate_rows"),
        F.when(den > 0, F.col("_cases") / den).otherwise(0.0).alias("fraud_rate_cases"),
    )


def cases_per_day(cases: DataFrame) -> DataFrame:
    from ..functions.columns import utc_date

    return cases.groupBy(utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("cases")).orderBy("day")


def alert_queues(dec: DataFrame, cases: DataFrame) -> DataFrame:
    """Pending alerts (challenged or denied, scored, without a closed case) ranked by
    score within HIGH (>= 0.7), MEDIUM (>= 0.3) and LOW queues."""
    alerts = dec.filter(F.col("decision").isin("CHALLENGE", "DENY") & F.col("score").isNotNull())
    reviewed = cases.filter(F.col("status") == "closed").select("event_id").distinct()
    pending = alerts.join(reviewed, "event_id", "left_anti")
    s = F.col("score").cast("double")
    q = F.when(s >= 0.7, "HIGH").when(s >= 0.3, "MEDIUM").otherwise("LOW")
    p = pending.select("decision_id", "event_id", s.alias("score"), q.alias("queue"))
    return rank_within(p, "queue", [F.col("score").desc(), F.col("decision_id").asc()])


def rank_within(df: DataFrame, group: str, order: list, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (1-based, int) per ``group`` value in ``order``, without putting a
    group in one task: the rows are range-partitioned and sorted by (group, order),
    numbered inside each partition, and shifted by the row counts of the earlier
    partitions of the same group (a table of one row per partition and group).

    Range bounds come from a sample, so the partitioned rows are checkpointed
    (reliably, to the checkpoint folder) before they are used twice: both uses
    then see the same assignment, even after an executor is lost."""
    from ..plans.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    keys = [F.col(group).asc()] + order
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    counts = local.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select("_pid", group, "_offset")
    ranked = local.join(offsets, ["_pid", group]).withColumn("rank", (F.col("_offset") + F.col("_local")).cast("int"))
    return ranked.select(*df.columns, "rank")


def queue_sizes(queues: DataFrame) -> DataFrame:
    return queues.groupBy("queue").agg(F.count(F.lit(1)).alias("alerts"))


def case_workload(cases: DataFrame) -> DataFrame:
    hours = (F.unix_micros("closed_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    resolved = (F.col("status") == "closed") & F.col("closed_at").isNotNull()
    return cases.groupBy("queue").agg(
        F.count_if(F.col("status").isin("open", "in_progress")).alias("open_cases"),
        F.count_if(F.col("status") == "closed").alias("closed_cases"),
        F.avg(F.when(resolved, hours)).alias("mean_resolution_hours"),
        F.percentile(F.when(resolved, hours), F.lit(0.95)).alias("p95_resolution_hours"),
    )


def analyst_results(cases: DataFrame, labels: DataFrame) -> DataFrame:
    per = cases.filter(F.col("assignee").isNotNull()).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(F.col("status") == "closed").alias("closed"),
        F.count_if((F.col("status") == "closed") & (F.col("resolution") == "fraud_confirmed")).alias("fraud_confirmed"),
        F.count_if((F.col("status") == "closed") & (F.col("resolution") == "false_positive")).alias("false_positive"),
    )
    own = cases.filter(F.col("assignee").isNotNull()).select("case_id", "assignee")
    l = labels.filter(F.col("source") == "analyst").distinct().join(own, "case_id")
    share = l.groupBy("assignee").agg((F.count_if(F.col("label") == "fraud") / F.count(F.lit(1))).alias("fraud_label_share"))
    return per.join(share, "assignee", "left").select("assignee", "assigned", "closed", "fraud_confirmed", "false_positive", "fraud_label_share")


CASES_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS cases FROM cases GROUP BY 1
"""

CASE_WORKLOAD_SQL = """
SELECT queue,
       count(*) FILTER (WHERE status IN ('open', 'in_progress')) AS open_cases,
       count(*) FILTER (WHERE status = 'closed') AS closed_cases,
       avg((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0) FILTER (WHERE status = 'closed' AND closed_at IS NOT NULL) AS mean_resolution_hours,
       quantile_cont((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0, 0.95) FILTER (WHERE status = 'closed' AND closed_at IS NOT NULL) AS p95_resolution_hours
FROM cases GROUP BY queue
"""

CASE_STATS_SQL = """
WITH f AS (SELECT event_id, count(*) AS n FROM fraud_labels WHERE label = 'fraud' GROUP BY event_id),
j AS (SELECT c.status, f.n FROM cases c LEFT JOIN f ON c.event_id = f.event_id)
SELECT count(*) AS total_cases,
       count(*) FILTER (WHERE status = 'open') AS open_cases,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress_cases,
       count(*) FILTER (WHERE status = 'closed') AS closed_cases,
       CASE WHEN count(*) FILTER (WHERE status = 'closed') > 0
            THEN coalesce(sum(n) FILTER (WHERE status = 'closed'), 0) / count(*) FILTER (WHERE status = 'closed') ELSE 0.0 END AS fraud_rate_rows,
       CASE WHEN count(*) FILTER (WHERE status = 'closed') > 0
            THEN count(*) FILTER (WHERE status = 'closed' AND n IS NOT NULL) / count(*) FILTER (WHERE status = 'closed') ELSE 0.0 END AS fraud_rate_cases
FROM j
"""

ALERT_QUEUES_SQL = """
WITH pending AS (
  SELECT decision_id, event_id, CAST(score AS DOUBLE) AS score,
         CASE WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS queue
  FROM decision_log d
  WHERE decision IN ('CHALLENGE', 'DENY') AND score IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cases c WHERE c.event_id = d.event_id AND c.status = 'closed')
)
SELECT decision_id, event_id, score, queue,
       CAST(row_number() OVER (PARTITION BY queue ORDER BY score DESC, decision_id ASC) AS INTEGER) AS rank
FROM pending
"""

ANALYST_RESULTS_SQL = """
WITH per AS (
  SELECT assignee, count(*) AS assigned, count(*) FILTER (WHERE status = 'closed') AS closed,
         count(*) FILTER (WHERE status = 'closed' AND resolution = 'fraud_confirmed') AS fraud_confirmed,
         count(*) FILTER (WHERE status = 'closed' AND resolution = 'false_positive') AS false_positive
  FROM cases WHERE assignee IS NOT NULL GROUP BY assignee
),
l AS (SELECT DISTINCT * FROM fraud_labels WHERE source = 'analyst'),
share AS (
  SELECT c.assignee, count(*) FILTER (WHERE l.label = 'fraud') / count(*) AS fraud_label_share
  FROM l JOIN cases c ON l.case_id = c.case_id WHERE c.assignee IS NOT NULL GROUP BY c.assignee
)
SELECT per.*, share.fraud_label_share FROM per LEFT JOIN share USING (assignee)
"""

LABEL_CASES_SQL = """
SELECT event_id, case_id, label, source, confidence, ts FROM (
  SELECT l.* FROM fraud_labels l JOIN cases c ON l.case_id = c.case_id AND l.event_id = c.event_id
)
QUALIFY row_number() OVER (PARTITION BY event_id, label, source ORDER BY ts, case_id, confidence) = 1
"""

FIND_CASES_SQL = """
SELECT * FROM cases WHERE status = 'open' AND queue = 'high_risk'
"""

CASES_WITH_LABELS_SQL = """
WITH l AS (SELECT DISTINCT event_id, label, source, confidence, ts, case_id, metadata FROM fraud_labels),
per AS (SELECT event_id, list({'label': label, 'source': source, 'confidence': confidence, 'ts': ts} ORDER BY ts, label, source, confidence) AS labels
        FROM l GROUP BY event_id)
SELECT c.case_id, c.event_id, c.status, c.queue, coalesce(per.labels, []) AS labels
FROM cases c LEFT JOIN per ON c.event_id = per.event_id
"""

OPEN_CASES_SQL = """
WITH d AS (SELECT * FROM decision_log WHERE decision IN ('CHALLENGE', 'DENY')
           AND event_id NOT IN (SELECT event_id FROM cases WHERE event_id IS NOT NULL)),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, decision_id) = 1)
SELECT event_id, 'case_auto_' || left(sha256(event_id), 24) AS case_id, 'review' AS queue, 'open' AS status, 0 AS priority,
       CAST(json_object('event_id', event_id, 'decision_id', decision_id, 'decision', decision, 'score', CAST(score AS DOUBLE)) AS VARCHAR) AS notes,
       created_at
FROM f
"""

ROUTE_CASES_SQL = """
SELECT decision_id, event_id, CASE WHEN decision = 'DENY' THEN 'high_risk' ELSE 'medium_risk' END AS queue,
       CASE WHEN decision = 'DENY' THEN 2 ELSE 1 END AS priority,
       CAST(json_object('event_id', event_id, 'decision_id', decision_id, 'decision', decision, 'score', CAST(score AS DOUBLE),
                        'tenant_id', tenant_id, 'queue', CASE WHEN decision = 'DENY' THEN 'high_risk' ELSE 'medium_risk' END,
                        'priority', CASE WHEN decision = 'DENY' THEN 2 ELSE 1 END) AS VARCHAR) AS message
FROM decision_log WHERE decision IN ('DENY', 'CHALLENGE')
"""


def triage_cases(dec: DataFrame) -> DataFrame:
    """Queue and priority of denied and challenged decisions by score: the more certain the
    fraud, the sooner somebody looks. A null score counts as low."""
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    queue = F.when(F.col("decision") == "DENY", "high_risk").when(score > 0.7, "medium_risk").otherwise("review")
    priority = F.when(score > 0.8, 2).when(score >= 0.5, 1).otherwise(0)
    return dec.where(F.col("decision").isin("CHALLENGE", "DENY")).select("decision_id", "event_id", queue.alias("queue"), priority.alias("priority"))


def reviewed_alerts(dec: DataFrame, cases: DataFrame, first_payments: DataFrame) -> DataFrame:
    """Challenged and denied decisions whose case is closed, with the outcome (of the case
    updated last, if there are several) and the payment's amount and merchant."""
    closed = cases.where("status = 'closed'").groupBy("event_id").agg(F.max(F.struct("updated_at", "case_id", "resolution", "assignee")).alias("case"))
    alerts = dec.where(F.col("decision").isin("CHALLENGE", "DENY")).join(closed, "event_id")
    payments = first_payments.select("tenant_id", "event_id", "amount", "merchant_id").join(closed.select("event_id"), "event_id", "left_semi")
    return alerts.join(payments, ["tenant_id", "event_id"], "left").select(
        "decision_id", "event_id", F.col("score").cast("double").alias("score"), "amount", "merchant_id", "case.case_id", "case.resolution", "case.assignee", "created_at"
    )


TRIAGE_CASES_SQL = """
SELECT decision_id, event_id,
       CASE WHEN decision = 'DENY' THEN 'high_risk' WHEN score > 0.7 THEN 'medium_risk' ELSE 'review' END AS queue,
       CASE WHEN score > 0.8 THEN 2 WHEN score >= 0.5 THEN 1 ELSE 0 END AS priority
FROM decision_log WHERE decision IN ('DENY', 'CHALLENGE')
"""

REVIEWED_ALERTS_SQL = "WITH RECURSIVE " + ACCEPTED_PAYMENTS_CTE + """,
c AS (SELECT * FROM cases WHERE status = 'closed' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC, case_id DESC) = 1)
SELECT d.decision_id, d.event_id, CAST(d.score AS DOUBLE) AS score, p.amount, p.merchant_id, c.case_id, c.resolution, c.assignee, d.created_at
FROM decision_log d JOIN c ON d.event_id = c.event_id LEFT JOIN first_payments p ON d.tenant_id = p.tenant_id AND d.event_id = p.event_id
WHERE d.decision IN ('DENY', 'CHALLENGE')
"""
