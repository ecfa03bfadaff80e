from conftest import duck
from helpers import compare_with_sql

from fraudscope.operators.requests import REQUEST_VALIDATION_SQL, request_validation, validate_requests
from fraudscope.sources.tables import read_table


def test_request_validation_matches_sql(spark, sf001):
    df = request_validation(read_table(spark, sf001, "score_requests"))
    compare_with_sql(df, duck(sf001), REQUEST_VALIDATION_SQL)


def test_rule_order_on_made_up_payloads(spark):
    # Made-up payloads covering each rule.
    payloads = [
        ("{bad", "malformed"),
        ("[1, 2]", "malformed"),
        ('{"account_id": "A"} xyz', "malformed"),
        ('{"account_id": "A"}}', "malformed"),
        ('{"account_id": "A"}, {"account_id": "B"}', "malformed"),
        ('{"tx_count": 1}', "missing_account_id"),
        ('{"account_id": 12}', "missing_account_id"),
        ('{"account_id": "  "}', "missing_account_id"),
        ('{"account_id": "A", "tx_count": "3"}', "bad_feature:tx_count"),
        ('{"account_id": "A", "tx_count": 3, "avg_amount": -1}', "bad_feature:avg_amount"),
        ('{"account_id": "A", "kyc_verified": true}', "bad_feature:kyc_verified"),
        ('{"account_id": "A", "tx_count": null, "extra": "x"}', None),
        ('{"account_id": "A", "avg_amount": 1.5e2, "credit_limit": 5000.00}', None),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(payloads)], "request_id long, payload string")
    got = {r["request_id"]: r["reason"] for r in validate_requests(df).collect()}
    assert [got[i] for i in range(len(payloads))] == [e for _, e in payloads]
