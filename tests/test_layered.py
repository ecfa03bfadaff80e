import math

from conftest import duck
from helpers import compare_with_sql, rows_of_spark, assert_same_rows
from pyspark.sql import functions as F

from fraudscope.operators import clean
from fraudscope.plans import layered


def test_silver_transactions(spark, sf001):
    compare_with_sql(layered.silver_transactions_job(spark, sf001), duck(sf001), clean.SILVER_TRANSACTIONS_SQL)


def test_silver_accounts(spark, sf001):
    compare_with_sql(layered.silver_accounts_job(spark, sf001), duck(sf001), clean.SILVER_ACCOUNTS_SQL)


def test_gold(spark, sf001):
    compare_with_sql(layered.gold_risk_features_job(spark, sf001), duck(sf001), clean.GOLD_RISK_FEATURES_SQL)


def test_gold_export_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "export")
    first_count = layered.gold_csv_export_job(spark, sf001, folder).count()
    again = layered.gold_csv_export_job(spark, sf001, folder)
    data_files = [p for p in (tmp_path / "export").iterdir() if p.name.endswith(".csv")]
    assert len(data_files) == 1
    compare_with_sql(again, duck(sf001), clean.GOLD_RISK_FEATURES_SQL, rel=0.0)
    assert first_count == again.count()


def test_dirty_bronze_rows(spark):
    # Made-up landed rows covering the parsing edge cases.
    rows = [
        ("d1", "a1", "12.50", "grocery", "2025-12-01T10:10:00Z", "0"),
        ("d1", "a1", "12.50", "grocery", "2025-12-01T10:10:00Z", "0"),
        ("d2", "a1", "abc", None, "2025-12-01T10:10:00Z", "0"),
        ("d3", "a1", "NaN", None, "2025-12-01T10:10:00Z", "0"),
        ("d4", "a1", "1.00", None, "not-a-date", "0"),
        (None, "a1", "1.00", None, "2025-12-01T10:10:00Z", "0"),
        ("d5", "", "1.00", None, "2025-12-01T10:10:00Z", "0"),
        ("d6", "a2", "-5.00", None, "2025-12-01T10:10:00Z", "yes"),
        ("d7", "a2", "7.00", None, "2025-12-01 10:10:00", "1.0"),
        ("d8", "a2", " 1e3 ", None, "2025-12-01T12:10:00.123456+02:00", "1"),
        ("d9", "a2", "1,234.50", None, "2025-12-01T10:10:00Z", "1"),
        ("d10", "a2", "3", None, "2025-02-30T10:10:00Z", "1"),
        ("d11", "a2", "3", None, "2025-02-03T10:10:60Z", "1"),
        ("d12", "a2", "3", None, "2025-02-03T24:00:00Z", "1"),
    ]
    bronze = spark.createDataFrame(
        rows, "transaction_id string, account_id string, amount string, merchant_category string, timestamp string, is_fraud string"
    ).withColumns({"_source_file": F.lit("f.csv"), "_ingested_at": F.current_timestamp()})
    out = {r["transaction_id"]: r for r in clean.silver_transactions(bronze).collect()}
    assert sorted(out) == ["d1", "d6", "d7", "d8"]
    assert out["d6"]["is_fraud"] is None and out["d6"]["amount"] == -5.0
    assert out["d7"]["is_fraud"] == 1
    assert out["d8"]["amount"] == 1000.0
    assert out["d8"]["timestamp"].astimezone(__import__("datetime").timezone.utc).hour == 10


def test_accounts_latest(spark, sf001):
    compare_with_sql(layered.accounts_latest_job(spark, sf001), duck(sf001), layered.ACCOUNTS_LATEST_SQL)


def test_upserts_match_sql_and_repeat_is_noop(spark, sf001, tmp_path):
    path = str(tmp_path / "silver_tx")
    df = layered.silver_transactions_upsert_job(spark, sf001, path)
    compare_with_sql(df, duck(sf001), layered.SILVER_TRANSACTIONS_UPSERT_SQL)
    before = rows_of_spark(df, df.columns)
    layered.silver_transactions_upsert_job(spark, sf001, path)
    after = layered.read_latest_table(spark, path, df.columns)
    assert_same_rows(before, rows_of_spark(after, df.columns), rel=0.0)
    compare_with_sql(layered.silver_accounts_upsert_job(spark, sf001), duck(sf001), layered.SILVER_ACCOUNTS_UPSERT_SQL)


def test_logistic_training_and_batch_score(spark, sf001):
    coef = {r["feature"]: r["coefficient"] for r in layered.gold_logistic_training_job(spark, sf001).collect()}
    assert len(coef) == 6
    scored = layered.gold_batch_score_job(spark, sf001)
    rows = scored.collect()
    gold_n = layered.build_gold(spark, sf001).count()
    assert len(rows) == gold_n
    for r in rows[:200]:
        z = coef["(intercept)"] + sum(coef[f] * float(r[f] or 0) for f in layered.GOLD_MODEL_FEATURES)
        assert math.isclose(r["risk_score"], 1 / (1 + math.exp(-z)), rel_tol=1e-9, abs_tol=1e-12)
        assert r["risk_flag"] == int(r["risk_score"] >= 0.5)


def test_csv_without_schema_infers_types(spark, sf001, tmp_path):
    from fraudscope.sources.sinks import read_csv, write_csv

    gold = layered.build_gold(spark, sf001)
    write_csv(gold, str(tmp_path / "g"))
    back = read_csv(spark, str(tmp_path / "g"))
    types = dict(back.dtypes)
    assert types["tx_count"] in ("int", "bigint") and types["avg_amount"] == "double"
    assert back.count() == gold.count()
