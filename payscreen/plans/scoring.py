"""End-to-end batch scoring: one explained decision per accepted payment.

validate -> dedupe -> velocity -> rules            \\
                    -> IP location -> features -> model -> lists + screen -> decide

The model is MLlib boosted trees fitted on the labelled history (IEEE-CIS layout)
over the same twelve features the serving path computes. A payment whose features
cannot be scored (non-numeric merchant code) gets a null score and is challenged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decisions as dec_ops
from ..operators import features, ingest, ml
from . import storage
from .pipeline import Pipeline
from .training import retrain
from .workspace import new_work_dir

ROW_KEY = ingest.ROW_KEY


@dataclass
class ScoringModel:
    """A fitted model with the calibration that belongs to it (none: scores stay as they are)."""

    trees: PipelineModel
    scale: float | None = None
    offset: float | None = None


def current_model(spark: SparkSession, registry: str) -> ScoringModel | None:
    """The registry's newest model with its own calibration, or None while there is none."""
    runs = storage.read_if_exists(spark, f"{registry}/runs")
    last = runs and runs.orderBy(F.desc("version")).head()
    return last and ScoringModel(PipelineModel.load(f"{registry}/models/v{last['version']}"), last["scale"], last["offset"])


def fit_model(p: Pipeline, registry: str | None = None) -> ScoringModel:
    """The model in ``registry``; it is trained first if there is none (by default always)."""
    registry = registry or new_work_dir(p.spark, "model-registry")
    found = current_model(p.spark, registry)
    if found is None:
        retrain(p.spark, ingest.load_training_set(p.tables.txn_history, p.tables.txn_identity), registry)
        found = current_model(p.spark, registry)
    return found


def model_scores(model: ScoringModel, feats: DataFrame) -> DataFrame:
    """Calibrated scores of payments; null where the features cannot be scored."""
    scorable = F.col("merchant_mcc").isNotNull()
    scored = ml.predict(model.trees, feats.filter(scorable), model.scale, model.offset).select(*ROW_KEY, "score")
    unscored = feats.filter(~scorable).select(*ROW_KEY, F.lit(None).cast("double").alias("score"))
    return scored.unionByName(unscored)


def score_payments(p: Pipeline, model: ScoringModel | None = None) -> DataFrame:
    model = model or fit_model(p)
    feats = features.serving_features(features.with_distance(p.located))
    scores = model_scores(model, feats)
    screened = p.screened.join(scores, ROW_KEY, "left").join(p.context.select(*ROW_KEY, "has_initial_2fa"), ROW_KEY)
    decided = dec_ops.decide(screened)
    return decided.select(*ROW_KEY, "score", "decision", "requires_2fa", "rule_hits", "reasons", "should_review")


def score_payments_job(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """The whole batch pipeline over a data folder, with the newest model of ``registry``."""
    p = Pipeline(spark, data_dir)
    return score_payments(p, fit_model(p, registry))
