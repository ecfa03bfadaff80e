"""Features as known at monthly cut-offs: equal to a direct computation, and blind to what came later."""

import datetime

from conftest import duck
from helpers import assert_same_rows, compare_with_sql, rows_of_spark
from pyspark.sql import functions as F

from fraudscope.operators.point_in_time import POINT_IN_TIME_FEATURES_SQL, point_in_time_features
from fraudscope.plans.features import point_in_time_features_job
from fraudscope.plans.training import forecast_training_run
from fraudscope.sources.tables import read_table


def test_equals_each_cutoff_computed_by_itself(spark, sf001):
    compare_with_sql(point_in_time_features_job(spark, sf001), duck(sf001), POINT_IN_TIME_FEATURES_SQL, rel=1e-7)


def test_later_rows_change_no_earlier_feature(spark, sf001):
    txns, accounts = read_table(spark, sf001, "txns"), read_table(spark, sf001, "accounts")
    june = datetime.datetime(2024, 6, 1, tzinfo=datetime.timezone.utc)
    # Made up for the test: old transactions received in June, June transactions, and June account versions.
    late = txns.limit(200).withColumns({"received_at": F.lit(june), "amount": F.lit(1e6)})
    future = txns.limit(200).withColumns({"timestamp": F.lit(june), "received_at": F.lit(june)})
    versions = accounts.withColumns({"updated_at": F.lit(june), "credit_limit": F.lit(7.0)})
    plain = point_in_time_features(txns, accounts).where("cutoff <= '2024-06-01'").drop("label")
    more = point_in_time_features(txns.union(late).union(future), accounts.union(versions)).where("cutoff <= '2024-06-01'")
    assert_same_rows(rows_of_spark(more, plain.columns), rows_of_spark(plain, plain.columns), rel=1e-9)


def test_forecast_is_blind_to_test_labels(spark, sf0001, tmp_path, monkeypatch):
    from fraudscope.plans import training

    whole = training.build_point_in_time_features(spark, sf0001).checkpoint()
    runs = []
    for name, labels in (("a", F.col("label")), ("b", 1 - F.col("label"))):
        changed = whole.withColumn("label", F.when(F.col("cutoff") > "2024-09-01", labels).otherwise(F.col("label")))
        monkeypatch.setattr(training, "build_point_in_time_features", lambda *_: changed)
        metrics = forecast_training_run(spark, sf0001, str(tmp_path / name), max_rounds=4, patience=2).collect()
        for m in metrics:
            assert m.true_negatives + m.false_positives + m.false_negatives + m.true_positives == m.rows
            assert m.true_positives + m.false_negatives == m.positives
        scores = spark.read.parquet(str(tmp_path / name / "test_scores"))
        runs.append(sorted((r.cutoff, r.risk_score) for r in scores.collect()))
    assert runs[0] == runs[1] and runs[0]
