"""Jobs over the served-score log and the delayed fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.config import run_dir
from fraudscope.operators import scores
from fraudscope.plans.layered import accounts_latest
from fraudscope.sources.sinks import write_json_record
from fraudscope.sources.tables import read_table


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served scores of this input folder with their delayed outcomes."""
    return scores.labelled_scores(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "fraud_reports"))


def labelled_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served score with its account's delayed fraud outcome."""
    return labelled(spark, data_dir)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of served scores per model version and overall."""
    return scores.roc_auc(labelled(spark, data_dir))


def average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of served scores per model version and overall."""
    return scores.average_precision(labelled(spark, data_dir))


def threshold_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates at every distinct served score."""
    return scores.threshold_curve(labelled(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts at the 0.35 flag threshold per model version and overall."""
    return scores.confusion_matrix(labelled(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at the 0.35 flag threshold."""
    return scores.classification_report(labelled(spark, data_dir))


def evaluation_metrics_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The seven-field evaluation record, written as JSON and read back."""
    record = scores.evaluation_record(labelled(spark, data_dir))
    return write_json_record(record, output_path or run_dir(spark, "evaluation_metrics"))


def risk_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and risk band of every served score."""
    return scores.risk_flags(read_table(spark, data_dir, "score_log"))


def score_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of served scores per model version."""
    return scores.score_deciles(read_table(spark, data_dir, "score_log"))


def review_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose latest served score is flagged, with current attributes."""
    current = accounts_latest(read_table(spark, data_dir, "accounts"))
    return scores.review_queue(read_table(spark, data_dir, "score_log"), current)


def fraud_report_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly investigated cases: outcomes, confirmation rate and confirmed amounts."""
    return scores.fraud_report_summary(read_table(spark, data_dir, "fraud_reports"))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly champion / challenger figures per model version: volume, mean score, flag rate, ROC-AUC."""
    return scores.model_comparison(labelled(spark, data_dir))
