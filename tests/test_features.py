from conftest import duck
from helpers import compare_with_sql

from fraudscope.operators.features import (
    ACCOUNT_BEHAVIOUR_SQL,
    ACCOUNT_FEATURES_SQL,
    FRAUD_RATE_SUMMARY_SQL,
)
from fraudscope.plans import features as jobs
from fraudscope.schemas import FEATURE_TABLE_COLUMNS


def test_account_behaviour_matches_sql(spark, sf001):
    compare_with_sql(jobs.account_behaviour_job(spark, sf001), duck(sf001), ACCOUNT_BEHAVIOUR_SQL)


def test_account_features_matches_sql_and_is_written(spark, sf001):
    df = jobs.account_features_job(spark, sf001)
    assert tuple(df.columns) == FEATURE_TABLE_COLUMNS
    compare_with_sql(df, duck(sf001), ACCOUNT_FEATURES_SQL)


def test_fraud_rate_summary(spark, sf001):
    compare_with_sql(jobs.fraud_rate_summary_job(spark, sf001), duck(sf001), FRAUD_RATE_SUMMARY_SQL)


def test_golden_account_features(spark):
    from fraudscope.operators.features import account_behaviour, account_features

    # Made-up transactions: A has two risky codes and two night rows, C a missing amount and code,
    # X is not in the account table and the last row has no account.
    tx = spark.createDataFrame(
        [
            ("t1", "A", 100.0, 5411, "online", 0, False, 0),
            ("t2", "A", 300.0, 7995, "pos", 4, True, 1),
            ("t3", "A", 200.0, 7995, "online", 5, False, 0),
            ("t4", "B", 50.0, 5812, "atm", 23, False, 0),
            ("t5", "C", 10.0, 6051, "mobile", 2, True, 0),
            ("t6", "C", None, None, "online", 12, False, 0),
            ("t7", "X", 80.0, 4111, "pos", 9, False, 0),
            ("t8", None, 999.0, 5411, "pos", 9, False, 1),
        ],
        "transaction_id string, account_id string, amount double, mcc_code int, channel string, "
        "hour_of_day int, is_international boolean, is_fraud int",
    )
    accounts = spark.createDataFrame(
        [(a, 100, lim, "checking", "retail", True) for a, lim in (("A", 1000.0), ("B", 0.0), ("C", 50000.0), ("D", 5000.0))],
        "account_id string, account_age_days int, credit_limit double, account_type string, "
        "customer_segment string, kyc_verified boolean",
    )
    rows = {r["account_id"]: r for r in account_features(account_behaviour(tx), accounts).collect()}
    assert set(rows) == {"A", "B", "C", "X"}
    a, b, c, x = rows["A"], rows["B"], rows["C"], rows["X"]
    assert (a["tx_count"], a["avg_amount"], a["max_amount"], a["std_amount"], a["total_amount"]) == (3, 200.0, 300.0, 100.0, 600.0)
    assert (a["unique_mcc_count"], a["international_tx_count"], a["high_risk_mcc_count"]) == (2, 1, 2)
    assert (a["late_night_tx_count"], a["online_tx_count"], a["label"], a["utilization_ratio"]) == (2, 2, 1, 0.2)
    assert (b["std_amount"], b["utilization_ratio"], b["label"]) == (0.0, 50.0, 0)
    assert (c["tx_count"], c["avg_amount"], c["total_amount"], c["unique_mcc_count"]) == (2, 10.0, 10.0, 1)
    assert abs(c["utilization_ratio"] - 0.0002) < 1e-12 and c["late_night_tx_count"] == 1
    assert x["utilization_ratio"] is None and x["kyc_verified"] is None and x["credit_limit"] is None
    for r in rows.values():
        assert 0 <= r["late_night_ratio"] <= 1 and 0 <= r["online_ratio"] <= 1 and 0 <= r["international_ratio"] <= 1
