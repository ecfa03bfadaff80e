"""Feature jobs over the card feed (``txns``) and the account master (``accounts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.config import run_dir
from fraudscope.operators.features import account_behaviour, account_features, fraud_rate_summary
from fraudscope.operators.outcomes import fraud_patterns, label_backfill
from fraudscope.operators.point_in_time import point_in_time_features
from fraudscope.operators.sampling import (
    class_weight,
    inject_fraud_patterns,
    label_exact_sample,
    stratified_split,
)
from fraudscope.operators.serving import served_features, training_serving_skew
from fraudscope.operators.velocity import transaction_velocity
from fraudscope.sources.sinks import replace_parquet
from fraudscope.sources.tables import read_table


def account_behaviour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour profile of every account in the card feed."""
    return account_behaviour(read_table(spark, data_dir, "txns"))


def build_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column feature table as a lazy plan (not written)."""
    behaviour = account_behaviour(read_table(spark, data_dir, "txns"))
    return account_features(behaviour, read_table(spark, data_dir, "accounts"))


def account_features_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Builds the feature table and writes it as Parquet, replacing ``output_path``."""
    path = output_path or run_dir(spark, "account_features")
    return replace_parquet(build_account_features(spark, data_dir), path)


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly features and labels of every account as a lazy plan (not written)."""
    return point_in_time_features(read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "accounts"))


def point_in_time_features_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Builds the training table free of later knowledge and writes it as Parquet, replacing ``output_path``."""
    path = output_path or run_dir(spark, "point_in_time_features")
    return replace_parquet(build_point_in_time_features(spark, data_dir), path)


def transaction_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent activity of the account at every card transaction."""
    return transaction_velocity(read_table(spark, data_dir, "txns"))


def training_serving_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each feature's training values and the values that clients send."""
    served = served_features(read_table(spark, data_dir, "score_requests"))
    return training_serving_skew(build_account_features(spark, data_dir), served)


def label_backfill_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the card feed with investigated labels; returns each row's old and new label."""
    corrected = label_backfill(read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "fraud_reports"))
    feed = replace_parquet(corrected, output_path or run_dir(spark, "relabelled_transactions"))
    return feed.select("transaction_id", "received_at", "old_label", "is_fraud", "label_source")


def fraud_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and lift of every combination of the four fraud patterns."""
    return fraud_patterns(read_table(spark, data_dir, "txns"))


def fraud_rate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, positives and fraud rate of the feed and of the feature table."""
    txns = read_table(spark, data_dir, "txns")
    return fraud_rate_summary(txns, build_account_features(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their train / validation / test assignment."""
    return stratified_split(build_account_features(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test assignment of every feature row, exact sizes per class."""
    return split_rows(spark, data_dir).select("account_id", "label", "split")


def class_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of positive rows in training: negatives over positives outside the test set."""
    return class_weight(split_rows(spark, data_dir))


def label_exact_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card feed relabelled so that exactly 2.5% of its rows are fraud."""
    relabelled, _ = label_exact_sample(read_table(spark, data_dir, "txns"))
    return relabelled.select("transaction_id", "received_at", "is_fraud")


def inject_fraud_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabelled feed with the three fraud patterns and international use planted."""
    relabelled, chosen = label_exact_sample(read_table(spark, data_dir, "txns"))
    planted = inject_fraud_patterns(relabelled, chosen)
    return planted.select(
        "transaction_id", "received_at", "is_fraud", "amount", "mcc_code", "hour_of_day", "is_international"
    )
