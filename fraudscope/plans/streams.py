"""Streaming jobs over a data folder: each table file is read as a stream and drained.

Each job runs its query with an ``availableNow`` trigger (process what has
arrived, then stop) and returns the table the query maintains.  The same
query functions run continuously with a processing-time trigger in service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.config import run_dir
from fraudscope.operators.requests import request_validation
from fraudscope.plans.training import latest_run_dir
from fraudscope.sources.tables import read_table
from fraudscope.streaming import requests as req
from fraudscope.streaming import scores as sc
from fraudscope.streaming import tables as tb
from fraudscope.streaming.common import table_stream


def request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and rejection reason of every scoring request, judged on its first delivery."""
    return request_validation(read_table(spark, data_dir, "score_requests"))


def stream_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the request stream with the trained boosted model; returns the score table."""
    model_path = f"{latest_run_dir(spark, data_dir)}/model"
    out = run_dir(spark, "stream_score")
    req.run_stream_score(table_stream(spark, data_dir, "score_requests"), model_path, out)
    return req.read_scores(spark, out)


def hourly_request_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, redeliveries, valid and rejected requests per hour of arrival."""
    out = run_dir(spark, "hourly_request_metrics")
    req.run_hourly_request_metrics(table_stream(spark, data_dir, "score_requests"), out)
    return req.read_hourly_request_metrics(spark, out)


def hourly_score_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean score and flag rate of served scores per hour of scoring."""
    out = run_dir(spark, "hourly_score_metrics")
    sc.run_hourly_score_metrics(table_stream(spark, data_dir, "score_log"), out)
    return sc.read_hourly_score_metrics(spark, out)


def microbatch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows and score sum per micro-batch of the score stream."""
    out = run_dir(spark, "microbatch_metrics")
    sc.run_microbatch_metrics(table_stream(spark, data_dir, "score_log"), out)
    return sc.read_microbatch_metrics(spark, out)


def streaming_silver_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver transactions table kept from the bronze landing read as a stream."""
    out = run_dir(spark, "streaming_silver")
    tb.run_silver_stream(table_stream(spark, data_dir, "bronze_txns"), f"{out}/table", f"{out}/_checkpoint")
    return tb.read_silver(spark, f"{out}/table")


def streaming_account_behaviour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account behaviour profiles maintained from the card feed read as a stream."""
    out = run_dir(spark, "streaming_profiles")
    tb.run_profile_stream(table_stream(spark, data_dir, "txns"), f"{out}/state", f"{out}/_checkpoint")
    return tb.read_profiles(spark, f"{out}/state")
