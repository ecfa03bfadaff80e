import math

import numpy as np
import pytest

from fraudscope.operators.models import train_boosted
from fraudscope.plans import training as jobs
from fraudscope.plans.features import build_account_features


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    metrics = jobs.training_run(spark, sf0001, max_rounds=40, patience=10).first()
    return metrics, jobs.latest_run_dir(spark, sf0001)


def test_training_run_metrics_and_artifacts(spark, sf0001, trained):
    metrics, root = trained
    split = spark.read.parquet(f"{root}/split")
    test = split.where("split = 'test'")
    total = metrics["true_negatives"] + metrics["false_positives"] + metrics["false_negatives"] + metrics["true_positives"]
    assert total == test.count()
    assert metrics["false_negatives"] + metrics["true_positives"] == test.where("label = 1").count()
    assert metrics["threshold"] == 0.35
    assert metrics["roc_auc"] > 0.5
    log = sorted(jobs.run_log_job(spark, sf0001).collect(), key=lambda r: r["started_at"])
    assert log[-1]["params"]["n_estimators"] == "40" and log[-1]["experiment"] == "fraud-risk-training"
    assert log[-1]["model_path"].startswith(root) and log[-1]["true_positives"] == metrics["true_positives"]
    imp = jobs.shap_importance_job(spark, sf0001).collect()
    assert sorted(r["rank"] for r in imp) == list(range(1, 18))
    assert all(r["mean_shap"] >= 0 for r in imp)
    top = jobs.top_features_job(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    curve = jobs.early_stopping_job(spark, sf0001).collect()
    assert curve and 1 <= curve[0]["best_round"] <= 40


def test_model_roundtrip_identical(spark, sf0001, trained):
    rows = jobs.model_roundtrip_job(spark, sf0001).collect()
    assert rows and all(r["score_before"] == r["score_after"] for r in rows)
    assert all(0 <= r["score_before"] <= 1 for r in rows)


def test_refit_repeats_staged_margins(spark, sf0001, trained):
    """A fit with fewer rounds repeats the first trees of a longer fit."""
    _, root = trained
    from fraudscope.operators.models import train_boosted

    split = spark.read.parquet(f"{root}/split")
    train = split.where("split = 'train'").cache()
    long_model = train_boosted(train, 6, positive_weight=2.0)
    short_model = train_boosted(train, 3, positive_weight=2.0)
    a = np.array(long_model.stages[-1].treeWeights[:3])
    assert np.allclose(a, short_model.stages[-1].treeWeights)
    def body(model):
        return model.stages[-1].trees[2].toDebugString.split("\n", 1)[1]

    assert body(long_model) == body(short_model)


def test_validation_loss_stopping(spark, sf0001):
    metrics = jobs.training_run(spark, sf0001, max_rounds=30, stopping="validation_loss").first()
    assert metrics["true_negatives"] + metrics["false_positives"] + metrics["false_negatives"] + metrics["true_positives"] > 0
    rounds = jobs.early_stopping_job(spark, sf0001).first()["best_round"]
    assert 1 <= rounds <= 30


def _average_precision(scores, labels):
    """Brute-force average precision: sum over distinct thresholds of recall step times precision."""
    positives = sum(labels)
    if positives == 0:
        return None
    total, prev_recall = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        flagged = [y for s, y in zip(scores, labels) if s >= t]
        tp = sum(flagged)
        recall = tp / positives
        total += (recall - prev_recall) * tp / len(flagged)
        prev_recall = recall
    return total


def test_long_fits_release_what_finished_jobs_left(spark):
    import time

    from fraudscope.operators.models import released_regularly

    beans = spark.sparkContext._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()

    def collections():
        return sum(b.getCollectionCount() for b in beans)

    before = collections()
    with released_regularly(spark, seconds=0.1):
        time.sleep(2)
    assert collections() > before
