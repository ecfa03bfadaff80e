import pytest
from conftest import duck
from helpers import assert_same_rows, compare_with_sql, rows_of_spark
from pyspark.sql import functions as F

from fraudscope.functions.columns import utc_date
from fraudscope.operators.features import ACCOUNT_FEATURES_SQL
from fraudscope.plans import incremental as jobs
from fraudscope.plans.features import build_account_features
from fraudscope.schemas import FEATURE_TABLE_COLUMNS
from fraudscope.sources.tables import read_table


def test_one_pass_equals_batch_features(spark, sf001):
    compare_with_sql(jobs.account_features_incremental_job(spark, sf001), duck(sf001), ACCOUNT_FEATURES_SQL)


def test_daily_chunks_and_replay(spark, sf001, tmp_path):
    root = str(tmp_path / "inc")
    txns = read_table(spark, sf001, "txns").withColumn("_day", F.unix_date(utc_date("received_at")))
    accounts = read_table(spark, sf001, "accounts")
    days = sorted(r[0] for r in txns.select("_day").distinct().collect())
    cuts = [days[len(days) // 3], days[2 * len(days) // 3], days[-1]]
    lo = -1
    for cut in cuts:
        batch = txns.where((F.col("_day") > lo) & (F.col("_day") <= cut)).drop("_day")
        jobs.apply_received_batch(spark, root, batch, accounts, cut)
        if lo == -1:
            before = rows_of_spark(spark.read.parquet(f"{root}/features"), FEATURE_TABLE_COLUMNS)
            jobs.apply_received_batch(spark, root, batch, accounts, cut)  # replay: no change
            after = rows_of_spark(spark.read.parquet(f"{root}/features"), FEATURE_TABLE_COLUMNS)
            assert_same_rows(before, after, rel=0.0)
        lo = cut
    final = spark.read.parquet(f"{root}/features").select(*FEATURE_TABLE_COLUMNS)
    compare_with_sql(final, duck(sf001), ACCOUNT_FEATURES_SQL)


def test_growing_feed_and_a_stop_between_the_writes(spark, sf0001, tmp_path, monkeypatch):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "table")
    txns, accounts = read_table(spark, sf0001, "txns"), read_table(spark, sf0001, "accounts")
    accounts.write.parquet(f"{feed}/accounts.parquet")
    cuts = txns.select(F.percentile(F.unix_micros("received_at"), F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    bounds = [None, *[int(c) for c in cuts], 1 << 60]

    def arrive(i):
        received = F.unix_micros("received_at")
        part = txns.where((received > (bounds[i] or 0)) & (received <= bounds[i + 1]))
        part.write.mode("append").parquet(f"{feed}/txns.parquet")

    def check():
        want = build_account_features(spark, feed)
        got = jobs.account_features_incremental_job(spark, feed, root)
        assert_same_rows(rows_of_spark(got, FEATURE_TABLE_COLUMNS), rows_of_spark(want, FEATURE_TABLE_COLUMNS))

    def stop(*_):
        raise InterruptedError

    arrive(0)
    check()
    arrive(1)
    with monkeypatch.context() as m:
        m.setattr(jobs, "refresh_features", stop)
        with pytest.raises(InterruptedError):
            jobs.account_features_incremental_job(spark, feed, root)
    arrive(2)
    check()
    check()
