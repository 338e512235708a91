"""Batch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler calls. Parameters other than the folder
keep the defaults of the underlying operators; call the operators directly to
change them.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc
from ..operators import cases as case_ops
from ..operators import compliance, data_export, effectiveness, evaluation, features, ingest, ml, monitoring, reports, rules
from ..operators import decisions as dec_ops
from ..operators import metadata_rules as meta_ops
from ..operators import rule_impact
from . import storage
from .pipeline import Pipeline
from .workspace import new_work_dir

ROW_KEY = ingest.ROW_KEY


# --- intake ----------------------------------------------------------------


def parse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat payment rows, one per received request."""
    return Pipeline(spark, data_dir).parsed


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat request with ``valid`` and the codes of each failed check."""
    return Pipeline(spark, data_dir).validated


def validate_payments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation adding the published id patterns and enumerations."""
    return ingest.validate_payments(Pipeline(spark, data_dir).parsed, strict=True)


def dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments: retries within 24 h of the accepted request dropped."""
    return Pipeline(spark, data_dir).accepted


def replay_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return ingest.replay_decisions(p.valid, p.accepted, p.tables.decision_log)


def fingerprint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return ingest.fingerprint_events(p.tables.payment_requests)


def decision_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.decision_messages(Pipeline(spark, data_dir).tables.decision_log)


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return ingest.load_training_set(t.txn_history, t.txn_identity)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return ingest.check_constraints(t.decision_log, t.cases, t.fraud_labels, t.payment_requests)


# --- features --------------------------------------------------------------


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = Pipeline(spark, data_dir).accepted_columns(*ROW_KEY, "user_id", "ts", "amount")
    return features.with_velocity(payments.persist(StorageLevel.MEMORY_AND_DISK))


def velocity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return features.velocity_snapshot(p.accepted_columns("user_id", "ts", "amount"), p.as_of)


def geolocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    payments = p.accepted_columns(*ROW_KEY, "ip_address", "user_lat", "user_lon")
    return features.geolocate(payments, p.tables.ip_locations)


def city_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest lookup per IP with a population estimate where none is known."""
    t = Pipeline(spark, data_dir).tables
    return features.city_population(features.latest_locations(t.ip_locations)).select(
        "ip", "city", "country", "city_pop", "estimated_pop"
    )


def merchant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_distance(Pipeline(spark, data_dir).located).select(*ROW_KEY, "distance_km", "distance_category")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.serving_features(features.with_distance(Pipeline(spark, data_dir).located))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.history_features(Pipeline(spark, data_dir).accepted)


def geo_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.geo_anomalies(Pipeline(spark, data_dir).located)


# --- rules and lists ------------------------------------------------------


def active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.active_rules(Pipeline(spark, data_dir).tables.fraud_rules)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return rules.rule_checks_frame(spark, p.rule_checks)


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).rule_matches


def upsert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return rules.upsert_rules(t.fraud_rules, t.rule_changes)


def list_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).members


def match_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).list_matches


def list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.list_entries(Pipeline(spark, data_dir).members, "deny", 20)


def screen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).screened.drop("_matches")


def screening_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return dec_ops.screening_counts(p.screened, p.list_matches)


def decide_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    scored = p.screened.join(dec_ops.latest_scores(p.tables.decision_log), ["tenant_id", "event_id"], "left").join(
        p.context.select(*ROW_KEY, "has_initial_2fa"), ROW_KEY
    )
    return dec_ops.decide(scored).select(*ROW_KEY, "score", "decision", "requires_2fa", "reasons")


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return dec_ops.blend_scores(t.decision_log, dec_ops.rule_scores(t.fraud_rules))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that the logged rule changes would deny or send to review, or no longer."""
    p = Pipeline(spark, data_dir)
    pending = rules.upsert_rules(p.tables.fraud_rules, p.tables.rule_changes)
    return rule_impact.rule_change_impact(p.context, p.tables.fraud_rules, pending, p.members)


#: Signs of risk that clients report in a payment's metadata.
METADATA_RULES = {
    "hint_high": "metadata.risk_hint = 'HIGH'",
    "third_try": "metadata.attempt > 2",
    "costly_retry": "metadata.attempt >= 2 AND amount > 100",
    "rooted": "metadata.device.rooted = true",
}


def metadata_rules(spark: SparkSession, data_dir: str, conditions: dict[str, str] | None = None) -> DataFrame:
    """Accepted payments whose metadata meets a condition, by rule."""
    return meta_ops.apply_metadata_rules(Pipeline(spark, data_dir).accepted, conditions or METADATA_RULES)


# --- challenges -----------------------------------------------------------


def issue_challenges(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return dec_ops.issue_challenges(p.tables.decision_log, p.first_payments)


def pending_challenges(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return dec_ops.pending_challenges(dec_ops.issue_challenges(p.tables.decision_log, p.first_payments), p.as_of)


# --- reports ----------------------------------------------------------------


def decisions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.decisions_by_day(p.tables.decision_log, p.as_of)


def hourly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.hourly_decisions(p.tables.decision_log, p.as_of)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_histogram(Pipeline(spark, data_dir).tables.decision_log)


def amount_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.amount_buckets(p.accepted, p.as_of)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.top_merchants(p.tables.decision_log, p.first_payments, p.as_of)


def rule_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.rule_frequency(p.tables.decision_log, p.tables.fraud_rules, p.as_of)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.latency_percentiles(p.tables.decision_log, p.as_of)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.latency_percentiles(p.tables.decision_log, p.as_of, approximate=True)


def slow_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.slow_decisions(p.tables.decision_log, p.as_of)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.daily_summary(p.tables.decision_log, p.as_of)


def decision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decision_stats(Pipeline(spark, data_dir).tables.decision_log)


def deny_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.deny_rate_by_hour(p.tables.decision_log, p.first_payments)


def riskiest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.riskiest_payments(p.tables.decision_log, p.first_payments)


def most_recent_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_recent_decisions(Pipeline(spark, data_dir).tables.decision_log)


def risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.risky_merchants(p.tables.decision_log, p.first_payments, p.as_of)


def repeat_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.repeat_risk_cards(p.tables.decision_log, p.first_payments, p.as_of)


def card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.card_bursts(p.accepted, p.as_of)


def multi_country_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.multi_country_cards(p.accepted, p.as_of)


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.duplicate_rate(p.valid, p.accepted)


def retention_split(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    t = p.tables
    return reports.retention_split(
        {
            "payment_requests": (t.payment_requests, "received_at"),
            "cases": (t.cases, "created_at"),
            "decision_log": (t.decision_log, "created_at"),
            "audit_log": (t.audit_log, "ts"),
        },
        p.as_of,
    )


# --- monitoring ---------------------------------------------------------------


def friction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.friction_kpis(Pipeline(spark, data_dir).tables.decision_log)


def decision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.decision_rates(Pipeline(spark, data_dir).tables.decision_log)


def window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.window_quantiles(Pipeline(spark, data_dir).tables.decision_log)


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.window_quantiles(Pipeline(spark, data_dir).tables.decision_log, approximate=True)


def high_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.high_risk_rate(Pipeline(spark, data_dir).tables.decision_log)


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.top_rules(Pipeline(spark, data_dir).tables.decision_log)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return monitoring.top_countries(p.tables.decision_log, p.first_payments)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.score_drift(Pipeline(spark, data_dir).tables.decision_log, utc("2025-02-16 00:00:00"))


def hourly_score_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.hourly_score_stddev(Pipeline(spark, data_dir).tables.decision_log)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.geo_coverage(Pipeline(spark, data_dir).located)



# --- storage and messages --------------------------------------------------



def store_events(spark: SparkSession, accepted: DataFrame, target: str) -> DataFrame:
    """Append accepted payments to the events table at ``target`` (partitioned by
    event_date), keeping only keys not stored yet; returns the appended rows."""
    stored = storage.read_if_exists(spark, target)
    return storage.append_new(spark, ingest.new_events(accepted, stored), target, "event_date")


def store_decisions(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    stored = storage.read_if_exists(spark, target)
    return storage.append_new(spark, ingest.new_decisions(batch, stored), target, "created_date")


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments stored into a fresh events table; returns the appended rows."""
    p = Pipeline(spark, data_dir)
    return store_events(spark, p.accepted, new_work_dir(spark, "events"))


def append_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return store_decisions(spark, p.tables.decision_log, new_work_dir(spark, "decisions"))


def upsert_rules_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table after the change log, written as a new snapshot."""
    t = Pipeline(spark, data_dir).tables
    return storage.write_snapshot(spark, rules.upsert_rules(t.fraud_rules, t.rule_changes), new_work_dir(spark, "rules"))


def issue_challenges_logged(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Challenges appended to the challenge log at ``target`` (by default a new one);
    decisions challenged there before are left out."""
    p = Pipeline(spark, data_dir)
    rows = dec_ops.issue_challenges(p.tables.decision_log, p.first_payments)
    return storage.append_new(spark, rows, target or new_work_dir(spark, "challenges"), key=["decision_id"])


def resolve_challenges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenge state after the logged outcomes."""
    p = Pipeline(spark, data_dir)
    challenges = dec_ops.issue_challenges(p.tables.decision_log, p.first_payments)
    return dec_ops.resolve_challenges(challenges, p.tables.challenge_outcomes)


# --- cases --------------------------------------------------------------------


def route_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_ops.route_cases(Pipeline(spark, data_dir).tables.decision_log)


def open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.open_cases(t.decision_log, t.cases)


def update_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.update_cases(t.cases, t.case_patches)


def label_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    accepted, _, _ = case_ops.label_cases(t.fraud_labels, t.cases)
    return accepted


def find_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_ops.find_cases(Pipeline(spark, data_dir).tables.cases, status="open", queue="high_risk")


def cases_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.cases_with_labels(t.cases, t.fraud_labels)


def case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.case_stats(t.cases, t.fraud_labels)


def cases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_ops.cases_per_day(Pipeline(spark, data_dir).tables.cases)


def alert_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.alert_queues(t.decision_log, t.cases)


def triage_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_ops.triage_cases(Pipeline(spark, data_dir).tables.decision_log)


def reviewed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return case_ops.reviewed_alerts(p.tables.decision_log, p.tables.cases, p.first_payments)


def case_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_ops.case_workload(Pipeline(spark, data_dir).tables.cases)


def analyst_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.analyst_results(t.cases, t.fraud_labels)


def fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return reports.fraud_losses(p.tables.decision_log, p.first_payments, p.tables.fraud_labels)


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return effectiveness.rule_effectiveness(t.decision_log, t.fraud_rules, t.fraud_labels)


def challenge_results(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    challenges = dec_ops.issue_challenges(p.tables.decision_log, p.first_payments)
    return effectiveness.challenge_results(challenges, p.tables.challenge_outcomes, p.tables.fraud_labels)


# --- evaluation of stored scores --------------------------------------------


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return evaluation.labelled_scores(t.decision_log, t.fraud_labels)


def fit_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.fit_stretch(_labelled(spark, data_dir))


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _labelled(spark, data_dir)
    fit = evaluation.fit_stretch(scored).first()
    return evaluation.score_separation(scored, fit["scale"], fit["offset"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_labelled(spark, data_dir))


def rolling_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rolling_auc(_labelled(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_labelled(spark, data_dir))


def segment_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the stored scores by country, channel and merchant category."""
    p = Pipeline(spark, data_dir)
    return evaluation.segment_error_rates(evaluation.labelled_scores(p.tables.decision_log, p.tables.fraud_labels), p.first_payments)


def country_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = segment_error_rates(spark, data_dir).where("segment = 'country'")
    return rates.drop("segment").withColumnRenamed("value", "country")


#: The model version that others are compared with.
BASELINE_MODEL = "gbt-2025.01.3"


def canary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model versions in production next to the baseline version."""
    t = Pipeline(spark, data_dir).tables
    return evaluation.model_versions(t.decision_log, t.fraud_labels, BASELINE_MODEL)


def band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.band_mix(_labelled(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_report(_labelled(spark, data_dir))


def fit_calibrator(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.fit_calibrator(_labelled(spark, data_dir), "isotonic")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(_labelled(spark, data_dir), fp_cost=1.0, fn_cost=10.0, max_fpr=0.02)


def training_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    first_by_event = ingest._first_rows(p.valid.select("event_id", "tenant_id", "received_at", "ts"), ["event_id"], ["received_at"])
    return evaluation.training_window_split(p.tables.fraud_labels, first_by_event, p.as_of)


# --- audit and privacy --------------------------------------------------------

def _secret(spark: SparkSession, setting: str, variable: str) -> str:
    """A secret from a session setting or an environment variable; there is no default."""
    value = spark.conf.get(setting, None) or os.environ.get(variable)
    if not value:
        raise ValueError(f"set {setting} or the environment variable {variable}")
    return value


def audit_key(spark: SparkSession) -> str:
    return _secret(spark, "spark.payscreen.audit.key", "PAYSCREEN_AUDIT_KEY")


def pseudonym_salt(spark: SparkSession) -> str:
    return _secret(spark, "spark.payscreen.pseudonym.salt", "PAYSCREEN_PSEUDONYM_SALT")


def sign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return compliance.sign_audit(t.audit_log, audit_key(spark)).select("log_id", "message", "signature")


def verify_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.verify_audit(Pipeline(spark, data_dir).tables.audit_log, audit_key(spark))


def audit_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.audit_format_check(Pipeline(spark, data_dir).tables.audit_log)


# Age after which payment and audit personal data is pseudonymised or redacted.
PRIVACY_RETENTION_DAYS = 15


def pseudonymise_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compliance.pseudonymise_changes(p.tables.payment_requests, p.as_of, pseudonym_salt(spark), PRIVACY_RETENTION_DAYS)


def redact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compliance.redact_audit(p.tables.audit_log, p.as_of, PRIVACY_RETENTION_DAYS)


def privacy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compliance.privacy_log(dec_ops.issue_challenges(p.tables.decision_log, p.first_payments))


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    challenges = dec_ops.issue_challenges(p.tables.decision_log, p.first_payments)
    return compliance.compliance_summary(compliance.privacy_log(challenges), challenges, p.tables.audit_log)


# --- model training -----------------------------------------------------------


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return ingest.load_training_set(t.txn_history, t.txn_identity)


def ieee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.ieee_features(_training(spark, data_dir))


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.card_history_features(Pipeline(spark, data_dir).tables.card_history)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.stratified_split(_training(spark, data_dir)).select("TransactionID", "isFraud", "split")


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.fraud_rate(ml.ieee_features(_training(spark, data_dir)))


def _fit(spark: SparkSession, data_dir: str):
    feats = ml.ieee_features(_training(spark, data_dir))
    split = ml.stratified_split(feats)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    return ml.train_gbt(train), train, test


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, save the model, and score the test split."""
    model, _, test = _fit(spark, data_dir)
    model.save(new_work_dir(spark, "model"))
    return ml.raw_scores(model, test).select("TransactionID", "isFraud", F.col("raw_score").alias("score"))


def train_extended_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all 41 features of the training split and score the test split.

    The model is saved with its feature list and the twenty most important features."""
    inputs = features.FEATURES + ml.EXTENDED
    split = ml.stratified_split(ml.ieee_features(_training(spark, data_dir), extended=True))
    model = ml.train_extended(split.where("split = 'train'"), inputs)
    target = new_work_dir(spark, "extended-model")
    model.save(f"{target}/model")
    spark.createDataFrame([(i, name) for i, name in enumerate(inputs)], "place int, feature string").write.parquet(f"{target}/features")
    importance = spark.createDataFrame(ml.feature_importance(model, inputs), "rank int, feature string, importance double")
    importance.write.parquet(f"{target}/importance")
    return ml.raw_scores(model, split.where("split = 'test'")).select("TransactionID", "isFraud", F.col("raw_score").alias("score"))


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = ml.ieee_features(_training(spark, data_dir))
    model, _, _ = _fit(spark, data_dir)
    return ml.predict(model, feats, 1.516907, -0.285418).select("TransactionID", "raw_score", "score")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = _fit(spark, data_dir)
    return spark.createDataFrame(ml.feature_importance(model), "rank int, feature string, importance double")


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from .training import retrain

    return retrain(spark, _training(spark, data_dir), new_work_dir(spark, "model-registry"))





# --- jobs that persist their results ------------------------------------------


def _persisted(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of this run and return it read back."""
    path = new_work_dir(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def validate_payments_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation that writes valid rows to an accepted table and rejects, with their
    reasons, to a quarantine table; returns every row with its validation result."""
    p = Pipeline(spark, data_dir)
    checked = _persisted(spark, p.validated, "validated")
    base = new_work_dir(spark, "intake")
    ingest.valid_payments(checked).write.parquet(f"{base}/accepted")
    ingest.rejected_payments(checked).write.parquet(f"{base}/quarantine")
    ingest.validation_counts(checked).write.parquet(f"{base}/counts")
    return checked


def update_cases_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updated case snapshot written to a new folder, rejected patches beside it."""
    t = Pipeline(spark, data_dir).tables
    snapshot = _persisted(spark, case_ops.update_cases(t.cases, t.case_patches), "cases")
    case_ops.rejected_patches(t.case_patches, t.cases).write.parquet(new_work_dir(spark, "rejected-patches"))
    return snapshot


def label_cases_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted labels written; rejected labels quarantined with a reason; the case
    snapshot with labelled open cases moved to in_progress written beside them."""
    t = Pipeline(spark, data_dir).tables
    accepted, rejected, moved = case_ops.label_cases(t.fraud_labels, t.cases)
    out = _persisted(spark, accepted, "labels")
    rejected.write.parquet(new_work_dir(spark, "rejected-labels"))
    moved.write.parquet(new_work_dir(spark, "cases"))
    return out


def open_cases_stored(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """New cases appended to the case table at ``target`` (by default a new one);
    rerunning on the same table appends none."""
    t = Pipeline(spark, data_dir).tables
    rows = case_ops.open_cases(t.decision_log, t.cases)
    return storage.append_new(spark, rows, target or new_work_dir(spark, "new-cases"), key=["event_id"])


def decision_messages_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages written to a JSON-lines file sink (one object with key and value per line)."""
    msgs = ingest.decision_messages(Pipeline(spark, data_dir).tables.decision_log)
    path = new_work_dir(spark, "decision-messages")
    msgs.write.json(path)
    return spark.read.schema("decision_id string, key string, value string").json(path)


def route_cases_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = case_ops.route_cases(Pipeline(spark, data_dir).tables.decision_log)
    path = new_work_dir(spark, "case-messages")
    msgs.select("decision_id", "event_id", "queue", "priority", "message", F.col("event_id").alias("key")).write.json(path)
    return msgs


def sign_audit_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed entries appended to an audit table (idempotent on log_id)."""
    t = Pipeline(spark, data_dir).tables
    signed = compliance.sign_audit(t.audit_log, audit_key(spark))
    target = new_work_dir(spark, "audit")
    stored = storage.read_if_exists(spark, target)
    if stored is not None:
        signed = signed.join(stored.select("log_id"), "log_id", "left_anti")
    return storage.append_new(spark, signed, target).select("log_id", "message", "signature")


def verify_audit_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity summary; the per-row validity is written as a side table."""
    logs = Pipeline(spark, data_dir).tables.audit_log
    return compliance.integrity(_persisted(spark, compliance.audit_validity(logs, audit_key(spark)), "audit-validity"))


def pseudonymise_payments_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the request table with pseudonyms into a new folder (the source is not
    touched) and returns the per-row changes."""
    p = Pipeline(spark, data_dir)
    salt = pseudonym_salt(spark)
    compliance.pseudonymise(p.tables.payment_requests, p.as_of, salt, PRIVACY_RETENTION_DAYS).write.parquet(
        new_work_dir(spark, "payment-requests-pseudonymised")
    )
    return compliance.pseudonymise_changes(p.tables.payment_requests, p.as_of, salt, PRIVACY_RETENTION_DAYS)


def redact_audit_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return _persisted(spark, compliance.redact_audit(p.tables.audit_log, p.as_of, PRIVACY_RETENTION_DAYS), "audit-redacted")


def privacy_log_stored(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Privacy events appended to the log at ``target`` (by default a new one), each once."""
    p = Pipeline(spark, data_dir)
    rows = compliance.privacy_log(dec_ops.issue_challenges(p.tables.decision_log, p.first_payments))
    return storage.append_new(spark, rows, target or new_work_dir(spark, "privacy-log"), key=["event", "ref_id"])


def user_data_export(spark: SparkSession, data_dir: str, target: str | None = None, log: str | None = None) -> DataFrame:
    """Everything stored about each user, written to ``target`` so that one user's part can be
    read alone (``data_export.part_of``); each user's export is entered in the privacy log."""
    p = Pipeline(spark, data_dir)
    t = p.tables
    records = data_export.user_records(p.accepted, t.decision_log, t.cases, t.fraud_labels)
    stored = data_export.write_export(records, target or new_work_dir(spark, "data-export"))
    storage.append_new(spark, data_export.export_log(stored, p.as_of), log or new_work_dir(spark, "privacy-log"))
    return stored


def retention_split_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows written apart and live tables rewritten without them (to new
    folders; the inputs are never modified); returns the counts."""
    p = Pipeline(spark, data_dir)
    t = p.tables
    tables = {
        "payment_requests": (t.payment_requests, "received_at"),
        "cases": (t.cases, "created_at"),
        "decision_log": (t.decision_log, "created_at"),
        "audit_log": (t.audit_log, "ts"),
    }
    base = new_work_dir(spark, "retention")
    for name, (df, c) in tables.items():
        days = reports.RETENTION_DAYS[name]
        reports.archived_rows(df, c, p.as_of, days).write.parquet(f"{base}/archive/{name}")
        reports.kept_rows(df, c, p.as_of, days).write.parquet(f"{base}/live/{name}")
    return reports.retention_split(tables, p.as_of)


# --- operational checks -------------------------------------------------------


def altered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tamper check of stored events: the requests are stored with their hashes, and the
    stored rows whose columns no longer give their hash are returned. Run the operator
    over an existing table of that form to audit it."""
    p = Pipeline(spark, data_dir)
    return ingest.altered_events(_persisted(spark, ingest.with_event_hash(p.tables.payment_requests), "hashed-events"))


def rejected_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.rejected_patches(t.case_patches, t.cases)


def rejected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    _, rejected, _ = case_ops.label_cases(t.fraud_labels, t.cases)
    return rejected


def alert_queue_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Pipeline(spark, data_dir).tables
    return case_ops.queue_sizes(case_ops.alert_queues(t.decision_log, t.cases))


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validation_counts(Pipeline(spark, data_dir).validated)


def pseudonymise_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compliance.pseudonymise_dry_run(p.tables.payment_requests, p.as_of, pseudonym_salt(spark), PRIVACY_RETENTION_DAYS)
