"""Streams equal their batch counterparts, also when fed in several files and restarted."""

from conftest import duck
from helpers import assert_same_rows, compare_with_sql, rows_of_spark
from pyspark.sql import functions as F

from fraudscope.functions.columns import utc_date
from fraudscope.operators.clean import SILVER_TRANSACTIONS_SQL
from fraudscope.operators.features import ACCOUNT_BEHAVIOUR_SQL
from fraudscope.operators.requests import request_validation
from fraudscope.plans import streams as jobs
from fraudscope.sources.tables import read_table
from fraudscope.streaming import requests as req
from fraudscope.streaming import scores as sc
from fraudscope.streaming import tables as tb
from fraudscope.streaming.common import file_stream


def _land_in_parts(spark, df, ts_col, folder, parts=4):
    """Writes a table as several files, in time order, for a file stream to pick up in turn."""
    days = df.select(F.unix_date(utc_date(ts_col)).alias("d"))
    lo, hi = days.agg(F.min("d"), F.max("d")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.unix_date(utc_date(ts_col)) >= lo + i * step) & (F.unix_date(utc_date(ts_col)) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_silver_stream_equals_batch(spark, sf001):
    compare_with_sql(jobs.streaming_silver_transactions_job(spark, sf001), duck(sf001), SILVER_TRANSACTIONS_SQL)


def test_profile_stream_in_parts_with_restart(spark, sf001, tmp_path):
    txns = read_table(spark, sf001, "txns")
    landing = str(tmp_path / "landing")
    parts = _land_in_parts(spark, txns, "received_at", landing)
    stream_dir = str(tmp_path / "stream_in")
    out = str(tmp_path / "out")
    import shutil

    for i, part in enumerate(parts):
        # New files arrive; each run drains what has arrived, then stops (a restart).
        shutil.copytree(part, f"{stream_dir}/p{i}")
        stream = file_stream(spark, stream_dir + "/*", txns.schema)
        tb.run_profile_stream(stream, f"{out}/state", f"{out}/_checkpoint")
    compare_with_sql(tb.read_profiles(spark, f"{out}/state"), duck(sf001), ACCOUNT_BEHAVIOUR_SQL)


def test_score_stream_hourly_equals_batch(spark, sf001):
    hourly = jobs.hourly_score_metrics_job(spark, sf001)
    con = duck(sf001)
    sql = """
      SELECT time_bucket(INTERVAL 1 HOUR, scored_at AT TIME ZONE 'UTC') AS hour, CAST(count(*) AS BIGINT) AS rows,
             avg(risk_score) AS mean_score, avg(CASE WHEN risk_score >= 0.35 THEN 1.0 ELSE 0.0 END) AS flag_rate
      FROM (SELECT DISTINCT ON (score_id) * FROM score_log) WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
      GROUP BY 1"""
    compare_with_sql(hourly, con, sql, rel=1e-9)
    batches = jobs.microbatch_metrics_job(spark, sf001).collect()
    assert sum(r["rows"] for r in batches) == hourly.agg(F.sum("rows")).first()[0]


def test_request_metrics(spark, sf001):
    hourly = jobs.hourly_request_metrics_job(spark, sf001).collect()
    reqs = read_table(spark, sf001, "score_requests")
    assert sum(r["deliveries"] for r in hourly) == reqs.count()
    assert sum(r["deliveries"] - r["redeliveries"] for r in hourly) == reqs.select("request_id").distinct().count()
    assert all(r["valid"] + r["rejected"] == r["deliveries"] for r in hourly)


def test_stream_score_once_per_valid_request(spark, sf0001):
    scored = jobs.stream_score_job(spark, sf0001)
    valid = request_validation(read_table(spark, sf0001, "score_requests")).where("valid")
    got = rows_of_spark(scored, ["request_id", "received_at"])
    assert_same_rows(got, rows_of_spark(valid, ["request_id", "received_at"]), rel=0.0)
    assert all(0 <= r["risk_score"] <= 1 and r["risk_flag"] == int(r["risk_score"] >= 0.35) for r in scored.collect())


def test_request_metrics_in_parts_with_restart(spark, sf001, tmp_path):
    reqs = read_table(spark, sf001, "score_requests")
    parts = _land_in_parts(spark, reqs, "received_at", str(tmp_path / "landing"), parts=3)
    stream_dir = str(tmp_path / "stream_in")
    out = str(tmp_path / "out")
    import shutil

    for i, part in enumerate(parts):
        shutil.copytree(part, f"{stream_dir}/p{i}")
        req.run_hourly_request_metrics(file_stream(spark, stream_dir + "/*", reqs.schema), out)
    got = req.read_hourly_request_metrics(spark, out)
    validity = request_validation(reqs).select("request_id", "valid")
    first = reqs.groupBy("request_id").agg(F.min("received_at").alias("first_at"))
    from fraudscope.functions.columns import utc_hour_start

    want = (
        reqs.join(first, "request_id").join(validity, "request_id")
        .groupBy(utc_hour_start("received_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("received_at") != F.col("first_at")).alias("redeliveries"),
            F.count_if("valid").alias("valid"),
            F.count_if(~F.col("valid")).alias("rejected"),
        )
    )
    cols = ["hour", "deliveries", "redeliveries", "valid", "rejected"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols), rel=0.0)


def test_hourly_scores_in_parts_with_restart(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "score_log")
    parts = _land_in_parts(spark, log, "logged_at", str(tmp_path / "landing"), parts=3)
    stream_dir = str(tmp_path / "stream_in")
    out = str(tmp_path / "out")
    import shutil

    for i, part in enumerate(parts):
        shutil.copytree(part, f"{stream_dir}/p{i}")
        sc.run_hourly_score_metrics(file_stream(spark, stream_dir + "/*", log.schema), out)
    got = sc.read_hourly_score_metrics(spark, out)
    sql = """
      SELECT time_bucket(INTERVAL 1 HOUR, scored_at AT TIME ZONE 'UTC') AS hour, CAST(count(*) AS BIGINT) AS rows,
             avg(risk_score) AS mean_score, avg(CASE WHEN risk_score >= 0.35 THEN 1.0 ELSE 0.0 END) AS flag_rate
      FROM (SELECT DISTINCT ON (score_id) * FROM score_log) WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
      GROUP BY 1"""
    compare_with_sql(got, duck(sf001), sql, rel=1e-9)


def test_stream_score_in_parts_with_restart(spark, sf001, sf0001, tmp_path):
    from fraudscope.plans.training import latest_run_dir

    model_path = f"{latest_run_dir(spark, sf0001)}/model"
    reqs = read_table(spark, sf001, "score_requests")
    parts = _land_in_parts(spark, reqs, "received_at", str(tmp_path / "landing"), parts=3)
    stream_dir = str(tmp_path / "stream_in")
    out = str(tmp_path / "out")
    import shutil

    for i, part in enumerate(parts):
        shutil.copytree(part, f"{stream_dir}/p{i}")
        req.run_stream_score(file_stream(spark, stream_dir + "/*", reqs.schema), model_path, out)
    checked = request_validation(reqs)
    scored = req.read_scores(spark, out)
    cols = ["request_id", "received_at"]
    assert_same_rows(rows_of_spark(scored, cols), rows_of_spark(checked.where("valid"), cols), rel=0.0)
    quarantined = spark.read.parquet(f"{out}/quarantine").select("request_id", "reason")
    assert_same_rows(
        rows_of_spark(quarantined, ["request_id", "reason"]),
        rows_of_spark(checked.where("NOT valid"), ["request_id", "reason"]),
        rel=0.0,
    )


def test_silver_stream_in_parts_with_restart(spark, sf001, tmp_path):
    bronze = read_table(spark, sf001, "bronze_txns")
    parts = _land_in_parts(spark, bronze, "_ingested_at", str(tmp_path / "landing"), parts=3)
    stream_dir = str(tmp_path / "stream_in")
    out = str(tmp_path / "out")
    import shutil

    for i, part in enumerate(parts):
        shutil.copytree(part, f"{stream_dir}/p{i}")
        tb.run_silver_stream(file_stream(spark, stream_dir + "/*", bronze.schema), f"{out}/table", f"{out}/_checkpoint")
    # Running again with nothing new adds nothing.
    tb.run_silver_stream(file_stream(spark, stream_dir + "/*", bronze.schema), f"{out}/table", f"{out}/_checkpoint")
    compare_with_sql(tb.read_silver(spark, f"{out}/table"), duck(sf001), SILVER_TRANSACTIONS_SQL)


def test_folder_tables_are_streamed_whole(spark, sf0001, tmp_path):
    from fraudscope.streaming.common import run_stream, table_stream

    log = spark.read.parquet(f"{sf0001}/score_log.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "score_log.parquet"))
    for i, folder in enumerate((sf0001, str(tmp_path))):
        seen = []
        run_stream(table_stream(spark, folder, "score_log"), str(tmp_path / f"state{i}"), lambda df, _: seen.append(df.count()))
        assert sum(seen) == log.count()


def test_redelivery_after_a_month_and_late_scores(spark, tmp_path):
    # Made-up ids: 1 comes again in a later batch, whatever the time between.
    log = str(tmp_path / "seen")
    batches = [[(1, 0), (2, 5)], [(1, 30 * 86400), (3, 30 * 86400)]]
    frames = [
        spark.createDataFrame(b, "request_id long, s long").select("request_id", F.timestamp_seconds("s").alias("received_at"))
        for b in batches
    ]
    marks = [{r["request_id"]: r["is_first"] for r in req.mark_first_in_batch(f, i, log).collect()} for i, f in enumerate(frames)]
    assert marks == [{1: True, 2: True}, {1: False, 3: True}]

    # A score logged hours before the newest one still counts; a repeated one does not.
    seen = str(tmp_path / "scores")
    scores = [[(1, 0.5), (1, 0.5), (2, 0.1)], [(2, 0.1), (3, 0.9), (4, None)]]
    kept = [
        sorted(r["score_id"] for r in sc.distinct_scores(spark.createDataFrame(b, "score_id long, risk_score double"), i, seen).collect())
        for i, b in enumerate(scores)
    ]
    assert kept == [[1, 2], [3]]
