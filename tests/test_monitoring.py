import math
import statistics

import pytest
from conftest import duck
from helpers import compare_with_sql
from pyspark.sql import functions as F

from fraudscope.operators import monitoring as mon
from fraudscope.plans import monitoring as jobs
from fraudscope.sources.tables import read_table


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.null_rates_job, mon.NULL_RATES_SQL),
        (jobs.amount_spikes_job, mon.AMOUNT_SPIKES_SQL),
        (jobs.mcc_drift_job, mon.MCC_DRIFT_SQL),
        (jobs.score_drift_job, mon.SCORE_DRIFT_SQL),
        (jobs.flag_rate_spikes_job, mon.FLAG_RATE_SPIKES_SQL),
        (jobs.calibration_bins_job, mon.CALIBRATION_BINS_SQL),
        (jobs.calibration_summary_job, mon.CALIBRATION_SUMMARY_SQL),
        (jobs.delayed_label_metrics_job, mon.DELAYED_LABEL_METRICS_SQL),
    ],
)
def test_monitor_matches_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), duck(sf001), sql, rel=1e-7)


def test_amount_spikes_independent_of_chunking(spark, sf001):
    txns = read_table(spark, sf001, "txns")
    a = {r["transaction_id"] + str(r["received_at"]) for r in mon.amount_spikes(txns, chunk_seconds=3600).collect()}
    b = {r["transaction_id"] + str(r["received_at"]) for r in mon.amount_spikes(txns, chunk_seconds=86400 * 400).collect()}
    assert a == b and len(a) > 0


def test_schema_drift(spark, sf001):
    rows = {r["column"]: r for r in jobs.schema_drift_job(spark, sf001).collect()}
    assert rows["received_at"]["change"] == "added"
    assert rows["mcc_code"]["change"] == "retyped" and rows["mcc_code"]["new_type"] == "int"
    assert "amount" not in rows


def test_psi_of_known_shift(spark):
    # Made-up shares: half and half moving to a quarter and three quarters.
    df = spark.createDataFrame([(1, 0.5, 0.25), (2, 0.5, 0.75)], "mcc_code int, b double, c double")
    total = df.select(mon.psi_term("b", "c").alias("t")).agg(F.sum("t")).first()[0]
    assert math.isclose(total, math.log(3) / 4, rel_tol=1e-9)


def test_bronze_quality_counts(spark, sf001):
    rows = {(r["table_name"], r["column"]): r for r in jobs.bronze_quality_report_job(spark, sf001).collect()}
    assert len(rows) == 11
    amt = rows[("bronze_txns", "amount")]
    assert amt["unparseable"] > 0 and amt["missing"] > 0
    assert rows[("bronze_txns", "merchant_category")]["unparseable"] == 0
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM bronze_txns").fetchall()[0][0]
    kept = con.execute(
        "SELECT count(*) FROM bronze_txns WHERE amount IS NOT NULL AND trim(amount) <> ''"
    ).fetchall()[0][0]
    assert amt["rows"] == n and amt["missing"] == n - kept


def test_calibration_and_delayed_labels(spark, sf001):
    bins = jobs.calibration_bins_job(spark, sf001).collect()
    assert all(0 <= r["bin"] <= 9 and 0 <= r["positive_rate"] <= 1 for r in bins)
    summary = jobs.calibration_summary_job(spark, sf001).collect()
    assert all(0 <= r["brier"] <= 1 and 0 <= r["ece"] <= 1 for r in summary)
    assert sum(r["rows"] for r in bins) == sum(r["rows"] for r in summary)
    delayed = jobs.delayed_label_metrics_job(spark, sf001).collect()
    assert all(r["labelled"] <= r["scores"] for r in delayed)
    assert any(r["roc_auc"] is not None for r in delayed)


def test_percentiles_and_active_accounts(spark, sf001):
    pct = jobs.amount_percentiles_job(spark, sf001).collect()
    assert all(r["p50"] <= r["p95"] <= r["p99"] for r in pct)
    con = duck(sf001)
    exact = dict(
        con.execute(
            "SELECT CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE), count(DISTINCT account_id) FROM txns GROUP BY 1"
        ).fetchall()
    )
    for r in jobs.active_accounts_daily_job(spark, sf001).collect():
        assert abs(r["active_accounts"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_alerts_append(spark, sf001, tmp_path):
    path = str(tmp_path / "alerts")
    first = jobs.alerts_job(spark, sf001, path).count()
    assert jobs.alerts_job(spark, sf001, path).count() == first
    assert spark.read.parquet(path).count() == 2 * first
    checks = {r["check"] for r in jobs.build_alerts(spark, sf001).collect()}
    assert "schema_drift" in checks


def test_amount_percentiles_rank_error(spark, sf001):
    txns = read_table(spark, sf001, "txns").where("mcc_code IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)")
    by_code = {}
    for r in txns.select("mcc_code", "amount").collect():
        by_code.setdefault(r[0], []).append(r[1])
    for r in jobs.amount_percentiles_job(spark, sf001).collect():
        values = sorted(by_code[r["mcc_code"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            # A rank is a whole number, so small groups are allowed one rank.
            slack = max(0.01 * n, 1.0)
            assert lo - slack <= q * n <= hi + slack


def test_spike_over_large_steady_amounts(spark):
    # Made-up amounts near 1e8 that differ by cents, then a jump by one.
    amounts = [1e8 + 0.01 * (i % 3) for i in range(30)] + [1e8 + 1.0]
    rows = [(f"t{i:02}", "a", x, i * 600) for i, x in enumerate(amounts)]
    txns = spark.createDataFrame(rows, "transaction_id string, account_id string, amount double, s long").select(
        "transaction_id", "account_id", "amount", F.timestamp_seconds("s").alias("timestamp"), F.timestamp_seconds("s").alias("received_at")
    )
    found = mon.amount_spikes(txns).collect()
    assert [r["transaction_id"] for r in found] == ["t30"]
    assert math.isclose(found[0]["history_std"], statistics.stdev(amounts[:30]), rel_tol=1e-4)
