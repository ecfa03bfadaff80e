"""Results do not depend on how the input is partitioned."""

from helpers import assert_same_rows, rows_of_spark

from fraudscope.operators.features import account_behaviour
from fraudscope.operators.monitoring import amount_spikes
from fraudscope.operators.sampling import label_exact_sample
from fraudscope.operators.scores import labelled_scores, ranking_metrics
from fraudscope.sources.tables import read_table


def _same(a, b):
    assert_same_rows(rows_of_spark(a, a.columns), rows_of_spark(b, a.columns), rel=1e-12)


def test_profiles_and_spikes_survive_repartitioning(spark, sf001):
    txns = read_table(spark, sf001, "txns")
    shuffled = txns.repartition(13)
    _same(account_behaviour(txns), account_behaviour(shuffled))
    _same(amount_spikes(txns), amount_spikes(shuffled))


def test_relabelling_survives_repartitioning(spark, sf001):
    txns = read_table(spark, sf001, "txns")
    a, _ = label_exact_sample(txns)
    b, _ = label_exact_sample(txns.repartition(11))
    cols = ["transaction_id", "received_at", "is_fraud", "_draw"]
    assert_same_rows(rows_of_spark(a, cols), rows_of_spark(b, cols), rel=0.0)


def test_ranking_metrics_survive_repartitioning(spark, sf001):
    log, reports = read_table(spark, sf001, "score_log"), read_table(spark, sf001, "fraud_reports")
    a = ranking_metrics(labelled_scores(log, reports))
    b = ranking_metrics(labelled_scores(log.repartition(9), reports.repartition(3)))
    _same(a, b)
