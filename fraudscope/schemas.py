"""Column sets, code lists and thresholds shared by the jobs.

Every value here is a default; the operators take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Merchant category codes treated as high risk on the card feed.
HIGH_RISK_MCC = (5912, 7995, 5999, 4829, 6051)

# Merchant category names treated as high risk on the landed CSV feed (case-sensitive).
HIGH_RISK_CATEGORIES = ("electronics", "travel")

# Hours of day (0-23) counted as late night: 00:00 up to 04:59.
LATE_NIGHT_HOURS = (0, 4)

# Channel value counted as online activity (exact text).
ONLINE_CHANNEL = "online"

# Score at or above which a served score raises a flag; the layered batch scorer uses 0.5.
FLAG_THRESHOLD = 0.35
BATCH_FLAG_THRESHOLD = 0.5
# Lower bound of the HIGH band; MEDIUM spans [FLAG_THRESHOLD, HIGH_THRESHOLD).
HIGH_THRESHOLD = 0.70

# Account-behaviour columns, in output order.
BEHAVIOUR_COLUMNS = (
    "account_id",
    "tx_count",
    "avg_amount",
    "max_amount",
    "std_amount",
    "total_amount",
    "unique_mcc_count",
    "international_tx_count",
    "fraud_label_sum",
    "high_risk_mcc_count",
    "late_night_tx_count",
    "late_night_ratio",
    "online_tx_count",
    "online_ratio",
    "international_ratio",
)

# Account attributes carried into the feature table.
ACCOUNT_ATTRIBUTE_COLUMNS = ("account_age_days", "credit_limit", "account_type", "customer_segment")

FEATURE_TABLE_COLUMNS = BEHAVIOUR_COLUMNS + ACCOUNT_ATTRIBUTE_COLUMNS + (
    "kyc_verified",
    "label",
    "utilization_ratio",
)

# The boosted model's 17 inputs, in training order.
MODEL_FEATURES = (
    "tx_count",
    "avg_amount",
    "max_amount",
    "std_amount",
    "total_amount",
    "unique_mcc_count",
    "high_risk_mcc_count",
    "late_night_ratio",
    "online_ratio",
    "international_ratio",
    "account_age_days",
    "credit_limit",
    "utilization_ratio",
    "kyc_verified",
    "late_night_tx_count",
    "online_tx_count",
    "international_tx_count",
)

# The layered logistic scorer's 5 inputs, in order.
GOLD_MODEL_FEATURES = ("tx_count", "avg_amount", "high_risk_mcc_count", "account_age_days", "credit_limit")

GOLD_COLUMNS = (
    "account_id",
    "tx_count",
    "avg_amount",
    "high_risk_mcc_count",
    "fraud_label_sum",
    "customer_id",
    "account_age_days",
    "credit_limit",
    "region",
)

BRONZE_TXN_FIELDS = ("transaction_id", "account_id", "amount", "merchant_category", "timestamp", "is_fraud")
BRONZE_ACCOUNT_FIELDS = ("account_id", "customer_id", "account_age_days", "credit_limit", "region")

# Rows lacking any of these are dropped by the silver rules; they are also the
# critical columns of the null-rate monitor.
REQUIRED_TXN_COLUMNS = ("transaction_id", "account_id", "amount", "timestamp")
REQUIRED_ACCOUNT_COLUMNS = ("account_id", "customer_id")

# Declared raw schema of the card transaction feed, the baseline of schema-drift checks.
RAW_TXN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("mcc_code", T.LongType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("is_international", T.BooleanType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_fraud", T.LongType()),
    ]
)

DEFAULT_SEED = 42
