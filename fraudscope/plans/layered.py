"""Layered jobs over the landed feeds: silver, gold, export, logistic training, batch scoring.

Each job reads the bronze tables under a data folder, applies the silver rules
and writes its table under the session's output folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudscope.config import run_dir, shared_dir
from fraudscope.operators import clean
from fraudscope.operators.models import (
    gold_training_rows,
    logistic_coefficients,
    score_probability,
    train_logistic,
)
from fraudscope.operators.versions import latest_per_key, merge_latest, read_latest_table
from fraudscope.functions.columns import risk_flag, utc_date
from fraudscope.schemas import BATCH_FLAG_THRESHOLD, GOLD_MODEL_FEATURES
from fraudscope.sources.sinks import read_csv, replace_parquet, write_csv
from fraudscope.sources.tables import is_written, read_table

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("high_risk_mcc_count", T.LongType()),
        T.StructField("fraud_label_sum", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("account_age_days", T.IntegerType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("region", T.StringType()),
    ]
)
SCORED_GOLD_SCHEMA = T.StructType(
    GOLD_SCHEMA.fields
    + [T.StructField("risk_score", T.DoubleType()), T.StructField("risk_flag", T.IntegerType())]
)

# Order of preference among versions of a transaction and of an account.
TXN_VERSION_ORDER = ["_ingested_at", "_source_file", "amount", "timestamp"]
ACCOUNT_VERSION_ORDER = ["_ingested_at", "_source_file", "customer_id", "credit_limit"]


def data_key(data_dir: str) -> str:
    """A short stable key of an input folder, naming models trained on it."""
    folder = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(folder.encode()).hexdigest()[:12]


def silver_transactions_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed bronze transactions without incomplete rows, written as the silver table."""
    silver = clean.silver_transactions(read_table(spark, data_dir, "bronze_txns"))
    return replace_parquet(silver, output_path or run_dir(spark, "silver_transactions"))


def silver_accounts_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed bronze accounts without rows lacking ids, written as the silver table."""
    silver = clean.silver_accounts(read_table(spark, data_dir, "bronze_accounts"))
    return replace_parquet(silver, output_path or run_dir(spark, "silver_accounts"))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table as a lazy plan: silver rules on both bronze tables, aggregate, attributes."""
    st = clean.silver_transactions(read_table(spark, data_dir, "bronze_txns"))
    sa = clean.silver_accounts(read_table(spark, data_dir, "bronze_accounts"))
    return clean.gold_risk_features(st, sa)


def gold_risk_features_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Silver rules on both bronze tables, per-account aggregate, attributes; written as gold."""
    root = output_path or run_dir(spark, "layers")
    silver_t = replace_parquet(
        clean.silver_transactions(read_table(spark, data_dir, "bronze_txns")), f"{root}/silver/transactions"
    )
    silver_a = replace_parquet(
        clean.silver_accounts(read_table(spark, data_dir, "bronze_accounts")), f"{root}/silver/accounts"
    )
    return replace_parquet(clean.gold_risk_features(silver_t, silver_a), f"{root}/gold/risk_features")


def gold_csv_export_job(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Gold as one headed CSV file in a folder (replacing it), read back with gold's types."""
    folder = export_dir or run_dir(spark, "gold_export")
    gold = build_gold(spark, data_dir)
    write_csv(gold, folder, single_file=True)
    return read_csv(spark, folder, GOLD_SCHEMA)


def gold_model_path(spark: SparkSession, data_dir: str) -> str:
    return shared_dir(spark, f"models/gold_logistic/{data_key(data_dir)}")


def gold_logistic_training_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fits the logistic scorer on labelled gold rows and saves it for the batch scorer."""
    gold = build_gold(spark, data_dir)
    model = train_logistic(gold_training_rows(gold), GOLD_MODEL_FEATURES)
    model.write().overwrite().save(model_path or gold_model_path(spark, data_dir))
    return logistic_coefficients(spark, model, GOLD_MODEL_FEATURES)


def load_or_train_gold_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved logistic scorer of this input folder, trained first if missing."""
    path = gold_model_path(spark, data_dir)
    if not is_written(spark, f"{path}/metadata"):
        gold_logistic_training_job(spark, data_dir, path)
    return PipelineModel.load(path)


def batch_score(
    model: PipelineModel, gold: DataFrame, threshold: float = BATCH_FLAG_THRESHOLD
) -> DataFrame:
    """Gold rows plus risk_score (features zero-filled for the model) and risk_flag."""
    scored = score_probability(model, gold, GOLD_MODEL_FEATURES)
    return scored.withColumn("risk_flag", risk_flag("risk_score", threshold))


def gold_batch_score_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores every gold account with the saved logistic model; writes headed CSV."""
    model = load_or_train_gold_model(spark, data_dir)
    scored = batch_score(model, build_gold(spark, data_dir))
    folder = output_dir or run_dir(spark, "gold_scores")
    write_csv(scored, folder)
    return read_csv(spark, folder, SCORED_GOLD_SCHEMA)


def accounts_latest(accounts: DataFrame) -> DataFrame:
    """Latest version of every account by updated_at."""
    return latest_per_key(accounts, ["account_id"], ["updated_at"])


def accounts_latest_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upserts the account master into the account dimension table; returns the table."""
    accounts = read_table(spark, data_dir, "accounts")
    path = table_path or run_dir(spark, "account_dimension")
    merge_latest(spark, path, accounts, ["account_id"], ["updated_at"])
    return read_latest_table(spark, path, accounts.columns)


def daily_batches(df: DataFrame, ts_col: str) -> DataFrame:
    """Tags each row with its batch: the UTC day of ``ts_col``."""
    return df.withColumn("_batch_day", utc_date(ts_col))


def silver_transactions_upsert_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merges the landed transaction batches into a silver table keyed by transaction_id.

    Batches are UTC days of ``_ingested_at``.  Because the version order starts
    with ``_ingested_at``, merging the days one by one and merging all pending
    days in one pass give the same table; the job merges everything pending at
    once and any later call merges only new batches.
    """
    silver = clean.silver_transactions(read_table(spark, data_dir, "bronze_txns"))
    path = table_path or run_dir(spark, "silver_transactions_table")
    merge_latest(spark, path, silver, ["transaction_id"], TXN_VERSION_ORDER)
    return read_latest_table(spark, path, list(clean.SILVER_TXN_COLUMNS))


def silver_accounts_upsert_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merges the landed account batches into a silver table keyed by account_id."""
    silver = clean.silver_accounts(read_table(spark, data_dir, "bronze_accounts"))
    path = table_path or run_dir(spark, "silver_accounts_table")
    merge_latest(spark, path, silver, ["account_id"], ACCOUNT_VERSION_ORDER)
    return read_latest_table(spark, path, list(clean.SILVER_ACCOUNT_COLUMNS))


SILVER_TRANSACTIONS_UPSERT_SQL = (
    "WITH s AS ("
    + clean.SILVER_TRANSACTIONS_SQL
    + """)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, amount DESC NULLS LAST,
               "timestamp" DESC NULLS LAST, account_id DESC NULLS LAST, merchant_category DESC NULLS LAST,
               is_fraud DESC NULLS LAST) AS rn
  FROM s) WHERE rn = 1
"""
)

SILVER_ACCOUNTS_UPSERT_SQL = (
    "WITH s AS ("
    + clean.SILVER_ACCOUNTS_SQL
    + """)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
      ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, customer_id DESC NULLS LAST,
               credit_limit DESC NULLS LAST, account_age_days DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM s) WHERE rn = 1
"""
)

ACCOUNTS_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, customer_id DESC NULLS LAST,
      account_age_days DESC NULLS LAST, credit_limit DESC NULLS LAST, account_type DESC NULLS LAST,
      customer_segment DESC NULLS LAST, kyc_verified DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM accounts
) WHERE rn = 1
"""
