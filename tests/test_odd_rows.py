"""The SQL-checked jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from conftest import data_root, duck
from helpers import compare_with_sql

from fraudscope.operators import clean, features, monitoring, scores
from fraudscope.operators.requests import REQUEST_VALIDATION_SQL
from fraudscope.plans import features as feature_jobs
from fraudscope.plans import layered, streams
from fraudscope.plans import monitoring as monitoring_jobs
from fraudscope.plans import scores as score_jobs


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize(
    "job,sql",
    [
        (feature_jobs.account_behaviour_job, features.ACCOUNT_BEHAVIOUR_SQL),
        (feature_jobs.account_features_job, features.ACCOUNT_FEATURES_SQL),
        (layered.silver_transactions_job, clean.SILVER_TRANSACTIONS_SQL),
        (layered.gold_risk_features_job, clean.GOLD_RISK_FEATURES_SQL),
        (layered.silver_transactions_upsert_job, layered.SILVER_TRANSACTIONS_UPSERT_SQL),
        (layered.accounts_latest_job, layered.ACCOUNTS_LATEST_SQL),
        (score_jobs.roc_auc_job, scores.ROC_AUC_SQL),
        (score_jobs.average_precision_job, scores.AVERAGE_PRECISION_SQL),
        (score_jobs.review_queue_job, scores.REVIEW_QUEUE_SQL),
        (score_jobs.classification_report_job, scores.CLASSIFICATION_REPORT_SQL),
        (score_jobs.fraud_report_summary_job, scores.FRAUD_REPORT_SUMMARY_SQL),
        (score_jobs.model_comparison_job, scores.MODEL_COMPARISON_SQL),
        (monitoring_jobs.score_drift_job, monitoring.SCORE_DRIFT_SQL),
        (monitoring_jobs.delayed_label_metrics_job, monitoring.DELAYED_LABEL_METRICS_SQL),
        (monitoring_jobs.amount_spikes_job, monitoring.AMOUNT_SPIKES_SQL),
        (monitoring_jobs.null_rates_job, monitoring.NULL_RATES_SQL),
        (streams.request_validation_job, REQUEST_VALIDATION_SQL),
    ],
)
def test_odd_rows_match_sql(spark, odd, job, sql):
    compare_with_sql(job(spark, odd), duck(odd), sql, rel=1e-7)
