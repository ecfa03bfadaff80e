import math

import pytest
from conftest import duck
from helpers import assert_same_rows, compare_with_sql, rows_of_spark
from pyspark.sql import functions as F

from fraudscope.operators import scores
from fraudscope.plans import scores as jobs


def test_labelled_scores(spark, sf001):
    compare_with_sql(jobs.labelled_scores_job(spark, sf001), duck(sf001), scores.LABELLED_SCORES_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.roc_auc_job, scores.ROC_AUC_SQL),
        (jobs.average_precision_job, scores.AVERAGE_PRECISION_SQL),
        (jobs.threshold_curve_job, scores.THRESHOLD_CURVE_SQL),
        (jobs.confusion_matrix_job, scores.CONFUSION_MATRIX_SQL),
        (jobs.classification_report_job, scores.CLASSIFICATION_REPORT_SQL),
        (jobs.fraud_report_summary_job, scores.FRAUD_REPORT_SUMMARY_SQL),
        (jobs.model_comparison_job, scores.MODEL_COMPARISON_SQL),
        (jobs.risk_flags_job, scores.RISK_FLAGS_SQL),
        (jobs.review_queue_job, scores.REVIEW_QUEUE_SQL),
    ],
)
def test_score_metrics_match_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), duck(sf001), sql)


def _tie_fixture(spark):
    # Made-up scores with ties and a score on the threshold.
    pairs = [(0.9, 1), (0.8, 0), (0.5, 1), (0.5, 0), (0.35, 1), (0.2, 0), (0.1, 0), (0.1, 0)]
    return spark.createDataFrame(
        [(i, "A", None, "m", s, y) for i, (s, y) in enumerate(pairs)],
        "score_id bigint, account_id string, scored_at timestamp, model_version string, risk_score double, label int",
    )


def test_ties_and_threshold_edges(spark):
    ls = _tie_fixture(spark)
    rm = {r["model_version"]: r for r in scores.ranking_metrics(ls).collect()}
    assert math.isclose(rm["all"]["roc_auc"], 23 / 30)
    assert math.isclose(rm["all"]["average_precision"], 0.7)
    cm = {r["model_version"]: r for r in scores.confusion_matrix(ls).collect()}["all"]
    assert (cm["true_negatives"], cm["false_positives"], cm["false_negatives"], cm["true_positives"]) == (3, 2, 0, 3)
    cm5 = scores.confusion_matrix(ls, 0.5).where("model_version = 'all'").first()
    assert (cm5["true_negatives"], cm5["false_positives"], cm5["false_negatives"], cm5["true_positives"]) == (3, 2, 1, 2)
    rep = {r["entry"]: r for r in scores.classification_report(ls).collect()}
    assert math.isclose(rep["0"]["precision"], 1) and math.isclose(rep["0"]["recall"], 0.6)
    assert math.isclose(rep["1"]["precision"], 0.6) and math.isclose(rep["1"]["f1"], 0.75)
    assert math.isclose(rep["macro avg"]["precision"], 0.8) and math.isclose(rep["weighted avg"]["precision"], 0.85)
    assert math.isclose(rep["accuracy"]["f1"], 0.75) and rep["accuracy"]["precision"] is None


def test_metrics_survive_many_ranges(spark, sf001):
    """Ranges only split work: any number of ranges gives the same cumulative counts."""
    from fraudscope.operators.cumulative import prefix_sums

    ls = jobs.labelled(spark, sf001)
    collapsed = scores.collapsed_by_score(ls)
    a = prefix_sums(collapsed, ["model_version"], "risk_score", ["pos", "neg"], ranges=1)
    b = prefix_sums(collapsed, ["model_version"], "risk_score", ["pos", "neg"], ranges=37)
    assert_same_rows(rows_of_spark(a, a.columns), rows_of_spark(b, a.columns), rel=0.0)


def test_evaluation_record_json(spark, sf001):
    rec = jobs.evaluation_metrics_job(spark, sf001).collect()
    assert len(rec) == 1
    cm = jobs.confusion_matrix_job(spark, sf001).where("model_version = 'all'").first()
    assert rec[0]["true_positives"] == cm["true_positives"]


def test_deciles_within_rank_error(spark, sf001):
    dec = jobs.score_deciles_job(spark, sf001).collect()
    sc = scores.distinct_scores(jobs.read_table(spark, sf001, "score_log")).where(F.col("risk_score").isNotNull())
    by_version = {}
    for r in sc.select("model_version", "risk_score").collect():
        by_version.setdefault(r[0], []).append(r[1])
    for r in dec:
        values = sorted(by_version[r["model_version"]])
        n = len(values)
        assert r["n"] == n and r["score"] in values
        lo = sum(v < r["score"] for v in values) + 1
        hi = sum(v <= r["score"] for v in values)
        target = r["q"] * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n
