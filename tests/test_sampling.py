from collections import Counter

from fractions import Fraction
from pyspark.sql import functions as F

from fraudscope.operators import cumulative
from fraudscope.operators.features import account_behaviour, account_features
from fraudscope.operators.sampling import (
    exact_count,
    label_exact_sample,
    proportional_quotas,
    split_quotas,
    stratified_split,
)
from fraudscope.plans import features as jobs
from fraudscope.schemas import HIGH_RISK_MCC
from fraudscope.sources.tables import read_table


def test_quotas_are_whole_and_proportional():
    for counts in ({0: 7, 1: 3}, {0: 1, 1: 1}, {0: 1000, 1: 1}, {0: 13}, {0: 5, 1: 5, 2: 1}):
        size = -(-sum(counts.values()) * 2 // 10)
        q = proportional_quotas(counts, size)
        assert sum(q.values()) == size
        for k, v in counts.items():
            assert abs(q[k] - Fraction(size * v, sum(counts.values()))) < 1


def test_split_sizes_exact_and_stable(spark, sf001):
    feats = jobs.build_account_features(spark, sf001)
    counts = {r["label"]: r["count"] for r in feats.groupBy("label").count().collect()}
    test_q, val_q = split_quotas(counts)
    a = jobs.stratified_split_job(spark, sf001)
    rows = a.collect()
    assert len(rows) == sum(counts.values())
    got = Counter((r["split"], r["label"]) for r in rows)
    for k in counts:
        assert got[("test", k)] == test_q[k] and got[("validation", k)] == val_q[k]
    again = jobs.split_rows(spark, sf001).repartition(7)
    b = Counter((r["account_id"], r["label"], r["split"]) for r in again.select("account_id", "label", "split").collect())
    assert b == Counter((r["account_id"], r["label"], r["split"]) for r in rows)


def test_class_weight(spark, sf001):
    w = jobs.class_weight_job(spark, sf001).first()
    assert w["positive_weight"] == w["negatives"] / w["positives"]


def test_label_exact_sample_and_patterns(spark, sf001):
    n = read_table(spark, sf001, "txns").count()
    lab = jobs.label_exact_sample_job(spark, sf001)
    assert lab.where("is_fraud = 1").count() == exact_count(n, 0.025) == n * 25 // 1000
    planted = jobs.inject_fraud_patterns_job(spark, sf001)
    fraud = planted.where("is_fraud = 1").collect()
    m = len(fraud)
    high = [r for r in fraud if r["amount"] is not None and r["amount"] >= 2000]
    assert len(high) >= m // 3
    assert sum(1 for r in fraud if r["is_international"]) >= m // 2
    assert all(r["mcc_code"] in HIGH_RISK_MCC or r["amount"] >= 2000 or 1 <= r["hour_of_day"] <= 4 for r in fraud)
    # Non-fraud rows keep their values.
    orig = read_table(spark, sf001, "txns").select("transaction_id", "received_at", F.col("amount").alias("a0"))
    kept = planted.where("is_fraud = 0").join(orig, ["transaction_id", "received_at"])
    assert kept.where(~F.col("amount").eqNullSafe(F.col("a0")) & ~(F.isnan("amount") & F.isnan("a0"))).count() == 0


def test_exact_rank_with_many_copies(spark, monkeypatch):
    """Copies of one row that overfill a range are dealt into slots; ranks stay exact."""
    from fraudscope.operators import cumulative

    monkeypatch.setattr(cumulative, "ROWS_PER_RANGE", 50)
    # Made-up rows: one row repeated 600 times plus 400 distinct rows.
    rows = [("same", 1)] * 600 + [(f"r{i}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    from fraudscope.operators.sampling import content_hash

    keyed = df.withColumn("_h", content_hash(df, 42, "t"))
    ranks = sorted(r["_rank"] for r in cumulative.exact_row_rank(keyed, [], ["_h", "k", "v"], "_h", 1000).collect())
    assert ranks == list(range(1000))
    relabelled, m = __import__("fraudscope.operators.sampling", fromlist=["x"]).label_exact_sample(df, 0.3)
    assert relabelled.where("is_fraud = 1").count() == m == 300


def test_split_survives_repartitioned_input(spark, sf001):
    def split(txns):
        feats = account_features(account_behaviour(txns), read_table(spark, sf001, "accounts"))
        return Counter((r["account_id"], r["split"]) for r in stratified_split(feats).select("account_id", "split").collect())

    txns = read_table(spark, sf001, "txns")
    assert split(txns) == split(txns.repartition(13))


def test_draw_survives_repartitioned_copies(spark, monkeypatch):
    monkeypatch.setattr(cumulative, "ROWS_PER_RANGE", 50)
    # Made-up rows: one row repeated 600 times plus 400 distinct rows.
    df = spark.createDataFrame([("same", 1)] * 600 + [(f"r{i}", i) for i in range(400)], "k string, v int")
    draws = [
        Counter(tuple(r) for r in label_exact_sample(df.repartition(n), 0.3)[0].select("k", "is_fraud").collect())
        for n in (3, 7)
    ]
    assert draws[0] == draws[1]
