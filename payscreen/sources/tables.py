"""Declared schemas and readers for the fraud data set.

Every table is read with its schema spelled out, so a drifted or partial file
fails at read time instead of silently changing column types downstream.
Readers take the folder that holds the ``<table>.parquet`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()
_B = T.BooleanType()
_I = T.IntegerType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENT_REQUESTS = _schema(
    ("event_id", _S),
    ("tenant_id", _S),
    ("idempotency_key", _S),
    ("event_type", _S),
    ("ts", _TS),
    ("received_at", _TS),
    ("amount", _D),
    ("currency", _S),
    ("merchant", _schema(("id", _S), ("name", _S), ("mcc", _S), ("country", _S), ("lat", _D), ("lon", _D))),
    ("card", _schema(("card_id", _S), ("user_id", _S), ("type", _S), ("bin", _S), ("country", _S))),
    (
        "context",
        _schema(
            ("ip", _S),
            ("geo", _S),
            ("device_id", _S),
            ("channel", _S),
            ("user_agent", _S),
            ("proxy_vpn_flag", _B),
            ("lat", _D),
            ("lon", _D),
        ),
    ),
    ("has_initial_2fa", _B),
    ("metadata", _S),
)

DECISION_LOG = _schema(
    ("decision_id", _S),
    ("event_id", _S),
    ("tenant_id", _S),
    ("decision", _S),
    ("score", T.DecimalType(5, 4)),
    ("rule_hits", T.ArrayType(_S)),
    ("reasons", T.ArrayType(_S)),
    ("thresholds", _S),
    ("latency_ms", _I),
    ("model_version", _S),
    ("created_at", _TS),
)

CASES = _schema(
    ("case_id", _S),
    ("event_id", _S),
    ("queue", _S),
    ("status", _S),
    ("assignee", _S),
    ("priority", _I),
    ("notes", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
    ("closed_at", _TS),
    ("resolution", _S),
)

CASE_PATCHES = _schema(("patch_id", _L), ("case_id", _S), ("ts", _TS), ("actor", _S), ("body", _S))

FRAUD_LABELS = _schema(
    ("event_id", _S),
    ("case_id", _S),
    ("label", _S),
    ("source", _S),
    ("confidence", T.DecimalType(3, 2)),
    ("ts", _TS),
    ("metadata", _S),
)

WATCHLIST_OPS = _schema(
    ("op_id", _L),
    ("list_type", _S),
    ("field", _S),
    ("value", _S),
    ("op", _S),
    ("ttl_seconds", _L),
    ("ts", _TS),
    ("actor", _S),
    ("reason", _S),
)

AUDIT_LOG = _schema(
    ("log_id", _L),
    ("actor", _S),
    ("action", _S),
    ("entity", _S),
    ("entity_id", _S),
    ("ts", _TS),
    ("ts_text", _S),
    ("details", _S),
    ("ip_address", _S),
    ("signature", _S),
)

# Training layout of the IEEE-CIS competition: the columns the model uses.
TXN_HISTORY = _schema(
    ("TransactionID", _L),
    ("isFraud", _I),
    ("TransactionDT", _L),
    ("TransactionAmt", _D),
    ("ProductCD", _S),
    ("card3", _D),
    ("card6", _S),
    ("addr1", _D),
    ("addr2", _D),
    ("P_emaildomain", _S),
    *[(f"C{i}", _D) for i in range(1, 15)],
    *[(f"D{i}", _D) for i in range(1, 6)],
    *[(f"V{i}", _D) for i in range(1, 11)],
)

TXN_IDENTITY = _schema(
    ("TransactionID", _L),
    ("DeviceType", _S),
    ("DeviceInfo", _S),
    ("id_01", _D),
    ("id_02", _D),
    ("id_12", _S),
    ("id_31", _S),
)

IP_LOCATIONS = _schema(
    ("ip", _S),
    ("lat", _D),
    ("lon", _D),
    ("city", _S),
    ("region", _S),
    ("country", _S),
    ("city_pop", _I),
    ("success", _B),
    ("error", _S),
    ("looked_up_at", _TS),
)

_RULE_BODY = (
    ("name", _S),
    ("expression", _S),
    ("action", _S),
    ("priority", _I),
    ("enabled", _B),
    ("description", _S),
    ("metadata", _S),
)

FRAUD_RULES = _schema(("id", _S), *_RULE_BODY, ("created_at", _TS), ("updated_at", _TS))

RULE_CHANGES = _schema(("change_id", _L), ("id", _S), *_RULE_BODY, ("changed_at", _TS))

CHALLENGE_OUTCOMES = _schema(
    ("outcome_id", _L),
    ("decision_id", _S),
    ("outcome", _S),
    ("ts", _TS),
)

# Card-history training layout (simulated transactions); the stored table also has trans_id.
CARD_HISTORY = _schema(
    ("trans_date_trans_time", _TS),
    ("category", _S),
    ("amt", _D),
    ("lat", _D),
    ("long", _D),
    ("merch_lat", _D),
    ("merch_long", _D),
    ("city_pop", _I),
    ("is_fraud", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "payment_requests": PAYMENT_REQUESTS,
    "decision_log": DECISION_LOG,
    "cases": CASES,
    "case_patches": CASE_PATCHES,
    "fraud_labels": FRAUD_LABELS,
    "watchlist_ops": WATCHLIST_OPS,
    "audit_log": AUDIT_LOG,
    "txn_history": TXN_HISTORY,
    "txn_identity": TXN_IDENTITY,
    "ip_locations": IP_LOCATIONS,
    "fraud_rules": FRAUD_RULES,
    "rule_changes": RULE_CHANGES,
    "challenge_outcomes": CHALLENGE_OUTCOMES,
    "card_history": T.StructType([T.StructField("trans_id", _L), *CARD_HISTORY.fields]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).decision_log``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export (header row) with a declared schema: no inference pass, and
    malformed values become null instead of changing column types."""
    return spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)
