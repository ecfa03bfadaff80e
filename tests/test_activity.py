"""Velocity, fraud patterns, corrected labels and training-serving skew against reference SQL and small cases."""

import datetime
import os
import random

import pytest
from conftest import data_root, duck
from helpers import compare_with_sql

from fraudscope.operators.outcomes import FRAUD_PATTERNS_SQL, LABEL_BACKFILL_SQL
from fraudscope.operators.requests import REQUEST_VALIDATION_SQL
from fraudscope.operators.serving import training_serving_skew, training_serving_skew_sql
from fraudscope.operators.velocity import TRANSACTION_VELOCITY_SQL, transaction_velocity
from fraudscope.plans import features as jobs
from fraudscope.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.transaction_velocity_job, TRANSACTION_VELOCITY_SQL),
        (jobs.fraud_patterns_job, FRAUD_PATTERNS_SQL),
        (jobs.label_backfill_job, LABEL_BACKFILL_SQL),
        (jobs.training_serving_skew_job, training_serving_skew_sql(REQUEST_VALIDATION_SQL)),
    ],
)
def test_equals_reference_sql(spark, job, sql, folder):
    data = os.path.join(data_root(), folder)
    compare_with_sql(job(spark, data), duck(data), sql, rel=1e-7)


def test_velocity_of_a_busy_account_with_ties_equals_a_direct_search(spark):
    """Made-up transactions: one account with most rows, many at the same instant or exactly one span apart."""
    rng = random.Random(3)
    start = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    rows = []
    for i in range(400):
        minutes = rng.choice([0, 60, 1440, 10080]) + rng.choice([0, 0, 1, 30, 59, 61, 600, 3000])
        at = start + datetime.timedelta(minutes=minutes)
        amount = rng.choice([None, float("nan"), -5.0, 10.25, 1e9])
        rows.append((f"t{i}", "hot" if i % 3 else f"a{i % 7}", at, at, amount, rng.choice([None, True, False])))
    schema = "transaction_id string, account_id string, timestamp timestamp, received_at timestamp, amount double, is_international boolean"
    got = {r.transaction_id: r for r in transaction_velocity(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    for name, account, at, _, _, _ in rows:
        def recent(hours):
            return [r for r in rows if r[1] == account and at - datetime.timedelta(hours=hours) <= r[2] < at]

        r, day = got[name], recent(24)
        assert (r.tx_1h, r.tx_24h, r.tx_7d) == (len(recent(1)), len(day), len(recent(168)))
        assert r.amount_24h == pytest.approx(sum(x[4] for x in day if x[4] is not None and x[4] == x[4]))
        assert r.international_7d == sum(x[5] is True for x in recent(168))


def test_skew_laws(spark, sf0001):
    rows = jobs.build_account_features(spark, sf0001)
    same = training_serving_skew(rows, rows.union(rows)).collect()
    assert len(same) == 17 and all(r.distance == 0 for r in same)
    high, empty = rows.where("tx_count > 20"), rows.limit(0)
    there = {r.feature: r.distance for r in training_serving_skew(rows, high).collect()}
    back = {r.feature: r.distance for r in training_serving_skew(high, rows).collect()}
    assert there == pytest.approx(back) and there["tx_count"] > 0.3
    assert {(r.request_rows, r.request_missing, r.distance) for r in training_serving_skew(rows, empty).collect()} == {(0, None, None)}


def test_backfilled_feed_keeps_all_columns(spark, sf0001, tmp_path):
    jobs.label_backfill_job(spark, sf0001, str(tmp_path / "feed"))
    feed, txns = spark.read.parquet(str(tmp_path / "feed")), read_table(spark, sf0001, "txns")
    assert set(txns.columns) <= set(feed.columns) and feed.count() == txns.count()
