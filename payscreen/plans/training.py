"""End-to-end retraining with a versioned model registry on shared storage.

Layout under the registry folder: ``models/v<version>/`` (the fitted pipeline)
and ``runs/`` (one Parquet row per run). A run is marked improved when its test
AUC is at least the previous run's (0 when there is none); a regression is
logged as a warning and the new version is kept for inspection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, ml
from . import storage

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "version int, train_rows bigint, test_rows bigint, fraud_rate double, auc double, "
    "n_features int, scale double, offset double, improved boolean"
)


def retrain(spark: SparkSession, training: DataFrame, registry: str, seed: int = 42) -> DataFrame:
    feats = ml.ieee_features(training)
    split = ml.stratified_split(feats, seed=seed)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = ml.train_gbt(train, seed=seed)

    # Calibration is fitted on a hashed validation part of the training split, never on test rows.
    val = train.filter(ml._unit_hash(F.col("TransactionID"), seed + 1) < 0.15)
    val_scores = ml.raw_scores(model, val).select(F.col("isFraud").alias("y"), F.col("raw_score").alias("score"))
    try:
        fit = evaluation.fit_stretch(val_scores).first()
        scale, offset = float(fit["scale"]), float(fit["offset"])
    except ValueError as e:
        log.warning("calibration not fitted: %s", e)
        scale, offset = None, None

    test_scores = ml.raw_scores(model, test).select(F.col("isFraud").alias("y"), F.col("raw_score").alias("score"))
    auc = evaluation.roc_auc(test_scores).first()["auc"]
    counts = split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.col("isFraud").cast("double")).alias("fraud_rate"),
    ).first()

    runs_path = f"{registry}/runs"
    runs = storage.read_if_exists(spark, runs_path)
    last = None
    if runs is not None:
        last = runs.orderBy(F.col("version").desc()).first()
    version = 1 if last is None else int(last["version"]) + 1
    previous_auc = 0.0 if last is None or last["auc"] is None else float(last["auc"])
    improved = auc is not None and auc >= previous_auc
    if not improved:
        log.warning("model v%d AUC %.4f regressed from %.4f", version, auc or float("nan"), previous_auc)

    model.save(f"{registry}/models/v{version}")
    row = spark.createDataFrame(
        [(version, counts["train_rows"], counts["test_rows"], counts["fraud_rate"], auc, len(ml.FEATURES), scale, offset, improved)],
        RUN_SCHEMA,
    )
    return storage.append_new(spark, row, runs_path)
