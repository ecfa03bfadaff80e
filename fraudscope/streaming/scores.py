"""Metrics of the served-score log read as a stream: hourly aggregates and per-micro-batch figures.

A score logged twice counts once: every micro-batch is compared with the log
of all score ids seen before, so no row is too late to count.  Hourly
aggregates are kept as per-batch partial sums in batch folders: a late row
adds a partial to its own hour (the hour's row updates), a re-run batch
replaces its own partials, and reading the table sums the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import nan_to_null, safe_ratio, utc_hour_start
from fraudscope.schemas import FLAG_THRESHOLD
from fraudscope.streaming.common import only_unseen, read_batch_log, run_stream, write_batch_folder

HOURLY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("flagged", T.LongType()),
    ]
)
MICROBATCH_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
    ]
)


def distinct_scores(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The micro-batch's scores with a value, each score_id once in the whole stream."""
    once = only_unseen(batch.dropDuplicates(["score_id"]), "score_id", batch_id, seen_path)
    return once.withColumn("risk_score", nan_to_null("risk_score")).where(F.col("risk_score").isNotNull())


def run_hourly_score_metrics(
    score_log: DataFrame,
    out_root: str,
    threshold: float = FLAG_THRESHOLD,
    until_done: bool = True,
):
    """Per-batch partial sums per hour of scoring; ``read_hourly_score_metrics`` combines them."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partial = distinct_scores(batch, batch_id, f"{out_root}/seen").groupBy(utc_hour_start("scored_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("risk_score").alias("score_sum"),
            F.count_if(F.col("risk_score") >= threshold).alias("flagged"),
        )
        write_batch_folder(partial, f"{out_root}/partials", batch_id)

    return run_stream(score_log, f"{out_root}/_checkpoint", on_batch, until_done=until_done)


def read_hourly_score_metrics(spark, out_root: str) -> DataFrame:
    """Rows, mean score and flag rate per hour from the per-batch partial sums."""
    log = read_batch_log(spark, f"{out_root}/partials", HOURLY_PARTIAL_SCHEMA)
    if log is None:
        log = spark.createDataFrame([], HOURLY_PARTIAL_SCHEMA)
    sums = log.groupBy("hour").agg(F.sum("rows").alias("rows"), F.sum("score_sum").alias("s"), F.sum("flagged").alias("f"))
    return sums.select("hour", "rows", safe_ratio("s", "rows").alias("mean_score"), safe_ratio("f", "rows").alias("flag_rate"))


def run_microbatch_metrics(
    score_log: DataFrame,
    out_root: str,
    threshold: float = FLAG_THRESHOLD,
    until_done: bool = True,
):
    """Rows, flagged rows and score sum of each micro-batch, one record per batch id."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        record = distinct_scores(batch, batch_id, f"{out_root}/seen").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("risk_score") >= threshold).alias("flagged"),
            F.coalesce(F.sum("risk_score"), F.lit(0.0)).alias("score_sum"),
        )
        write_batch_folder(record.coalesce(1), f"{out_root}/batches", batch_id)

    return run_stream(score_log, f"{out_root}/_checkpoint", on_batch, until_done=until_done)


def read_microbatch_metrics(spark, out_root: str) -> DataFrame:
    """One record per micro-batch: batch id, rows, flagged rows and score sum."""
    log = read_batch_log(spark, f"{out_root}/batches", MICROBATCH_SCHEMA)
    if log is None:
        return spark.createDataFrame([], T.StructType([T.StructField("batch_id", T.LongType())] + MICROBATCH_SCHEMA.fields))
    return log.select("batch_id", "rows", "flagged", "score_sum")
