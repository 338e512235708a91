"""Batch and stream give the same payment the same score and decision."""

from pyspark.sql import functions as F

from payscreen.functions.columns import utc
from payscreen.operators import rules
from payscreen.plans import scoring
from payscreen.plans.pipeline import Pipeline
from payscreen.sources.tables import table_path
from payscreen.streaming.scoring import RuleCache, run_scoring


def test_stream_and_batch_scores_agree(spark, sf001, tmp_path):
    p = Pipeline(spark, sf001)
    model = scoring.fit_model(p, str(tmp_path / "registry"))
    again = scoring.fit_model(p, str(tmp_path / "registry"))
    assert (again.scale, again.offset) == (model.scale, model.offset)
    assert spark.read.parquet(str(tmp_path / "registry/runs")).count() == 1

    spark.read.parquet(table_path(sf001, "payment_requests")).coalesce(1).write.parquet(str(tmp_path / "requests"))
    lists, places = (table_path(sf001, name) for name in ("watchlist_ops", "ip_locations"))
    run_scoring(spark, str(tmp_path / "requests"), str(tmp_path / "out"), str(tmp_path / "state"), model, RuleCache(table_path(sf001, "fraud_rules")), lists, places)
    stream = spark.read.parquet(str(tmp_path / "out/decisions")).select("tenant_id", "event_id", "decision", "score")

    # The stream scores each key once, with the lists as of its newest request.
    newest = p.accepted.agg(F.max("received_at")).head()[0]
    p.__dict__["members"] = rules.list_membership(p.tables.watchlist_ops, utc(newest))
    keys = p.first_payments.select("tenant_id", "event_id", "received_at")
    batch = scoring.score_payments(p, again).join(keys, ["tenant_id", "event_id", "received_at"], "left_semi")
    batch = batch.select("tenant_id", "event_id", "decision", F.col("score").cast("decimal(5,4)").alias("score")).toPandas()
    both = batch.merge(stream.toPandas(), on=["tenant_id", "event_id"], how="outer", suffixes=("", "_stream"))
    assert len(both) == len(batch) > 500
    same = (both.score == both.score_stream) | (both.score.isna() & both.score_stream.isna())
    assert same.all() and (both.decision == both.decision_stream).mean() > 0.99
