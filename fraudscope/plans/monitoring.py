"""Monitoring jobs: quality, drift, calibration, spikes and the combined alert table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import shared_dir
from fraudscope.operators import monitoring as mon
from fraudscope.plans.layered import data_key
from fraudscope.plans.scores import labelled
from fraudscope.sources.sinks import append_parquet
from fraudscope.sources.tables import read_table


def null_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and rate of every column of the card feed."""
    return mon.null_rates(read_table(spark, data_dir, "txns"))


def bronze_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable values per landed column of both bronze tables."""
    return mon.bronze_quality_report(
        read_table(spark, data_dir, "bronze_txns"), read_table(spark, data_dir, "bronze_accounts")
    )


def schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, removed and retyped columns of the card feed against its declared schema."""
    return mon.schema_drift(spark, read_table(spark, data_dir, "txns").schema)


def amount_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than three deviations above their account's history."""
    return mon.amount_spikes(read_table(spark, data_dir, "txns"))


def mcc_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant-code PSI terms: second half of 2024 against the first half."""
    return mon.mcc_drift(read_table(spark, data_dir, "txns"))


def score_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PSI of served scores against January 2024."""
    return mon.score_drift(read_table(spark, data_dir, "score_log"))


def delayed_label_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label coverage, ROC-AUC, precision and recall per month of scoring."""
    return mon.delayed_label_metrics(labelled(spark, data_dir))


def calibration_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean served score against observed fraud rate in ten score bins."""
    return mon.calibration_bins(labelled(spark, data_dir))


def calibration_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Brier score and expected calibration error."""
    return mon.calibration_summary(labelled(spark, data_dir))


def flag_rate_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flag rate against its trailing seven-day mean."""
    return mon.flag_rate_spikes(read_table(spark, data_dir, "score_log"))


def amount_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of amount per merchant code."""
    return mon.amount_percentiles(read_table(spark, data_dir, "txns"))


def active_accounts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per day."""
    return mon.active_accounts_daily(read_table(spark, data_dir, "txns"))


def build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monitor outputs of this input folder combined into alert rows."""
    txns = read_table(spark, data_dir, "txns")
    score_log = read_table(spark, data_dir, "score_log")
    return mon.alerts(
        mon.schema_drift(spark, txns.schema),
        mon.null_rates(txns),
        mon.mcc_drift(txns),
        mon.score_drift(score_log),
        mon.flag_rate_spikes(score_log),
    )


def alerts_job(spark: SparkSession, data_dir: str, alert_table: str | None = None) -> DataFrame:
    """Runs every monitor, appends the alert rows to the lasting alert table, returns this run's alerts.

    Rows of the table carry the run's id and time.
    """
    path = alert_table or shared_dir(spark, f"alerts/{data_key(data_dir)}")
    run_id = uuid.uuid4().hex
    found = build_alerts(spark, data_dir)
    append_parquet(found.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), "*"), path)
    return spark.read.parquet(path).where(F.col("run_id") == run_id).select(*found.columns)
