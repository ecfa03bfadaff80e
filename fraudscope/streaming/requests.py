"""The scoring-request stream: first-delivery tracking, scoring with the boosted model, hourly metrics.

Redeliveries of a request (same request_id and payload, later received_at)
are recognised however late they come: the batch's earliest delivery of each
request id is compared with the log of all ids seen by earlier batches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import risk_flag, risk_level, utc_hour_start
from fraudscope.operators.models import score_probability
from fraudscope.operators.requests import request_features, validate_requests
from fraudscope.schemas import FLAG_THRESHOLD, MODEL_FEATURES
from fraudscope.streaming.common import only_unseen, read_batch_log, run_stream, write_batch_folder


def mark_first_in_batch(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """Adds ``is_first`` to a micro-batch: true on the earliest delivery of a request id in the stream.

    Records the batch's new request ids in the seen log at ``seen_path``.
    """
    earliest = batch.groupBy("request_id").agg(F.min("received_at").alias("_first_at"))
    earliest = only_unseen(earliest, "request_id", batch_id, seen_path)
    marked = batch.join(earliest, on="request_id", how="left")
    return marked.withColumn("is_first", F.coalesce(F.col("received_at") == F.col("_first_at"), F.lit(False))).drop(
        "_first_at"
    )


def score_requests(model: PipelineModel, validated: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Risk score, flag and level of valid requests from their payload features (missing read as 0)."""
    rows = request_features(validated.where("valid"))
    scored = score_probability(model, rows.select("request_id", "account_id", "received_at", *MODEL_FEATURES),
                               MODEL_FEATURES)
    return scored.select(
        "request_id",
        "account_id",
        "received_at",
        "risk_score",
        risk_flag("risk_score", threshold).alias("risk_flag"),
        risk_level("risk_score", threshold).alias("risk_level"),
    )


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_flag", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def run_stream_score(
    requests: DataFrame,
    model_path: str,
    out_root: str,
    threshold: float = FLAG_THRESHOLD,
    until_done: bool = True,
):
    """Scores the request stream: responses to ``out_root/scores``, rejects to ``out_root/quarantine``.

    The model is loaded once for the query; each micro-batch writes its own
    folders, so a batch re-run after a restart replaces its earlier output.
    """
    model = PipelineModel.load(model_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; read its files once.
        batch = batch.persist()
        firsts = mark_first_in_batch(batch, batch_id, f"{out_root}/seen").where("is_first")
        checked = validate_requests(firsts).persist()
        write_batch_folder(score_requests(model, checked, threshold), f"{out_root}/scores", batch_id)
        rejected = checked.where(~F.col("valid")).select("request_id", "received_at", "payload", "reason")
        write_batch_folder(rejected, f"{out_root}/quarantine", batch_id)
        checked.unpersist()
        batch.unpersist()

    return run_stream(requests, f"{out_root}/_checkpoint", on_batch, until_done=until_done)


def read_scores(spark, out_root: str) -> DataFrame:
    """All scored requests written by the stream."""
    log = read_batch_log(spark, f"{out_root}/scores", SCORE_SCHEMA)
    return log.select(*SCORE_SCHEMA.fieldNames()) if log is not None else spark.createDataFrame([], SCORE_SCHEMA)


HOURLY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("redeliveries", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def run_hourly_request_metrics(
    requests: DataFrame, out_root: str, until_done: bool = True
):
    """Per-batch partial counts per hour of arrival; ``read_hourly_request_metrics`` sums them."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        marked = mark_first_in_batch(batch, batch_id, f"{out_root}/seen")
        checked = validate_requests(marked)
        partial = checked.groupBy(utc_hour_start("received_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~F.col("is_first")).alias("redeliveries"),
            F.count_if(F.col("valid")).alias("valid"),
            F.count_if(~F.col("valid")).alias("rejected"),
        )
        write_batch_folder(partial, f"{out_root}/partials", batch_id)
        batch.unpersist()

    return run_stream(requests, f"{out_root}/_checkpoint", on_batch, until_done=until_done)


def read_hourly_request_metrics(spark, out_root: str) -> DataFrame:
    """Deliveries, redeliveries, valid and rejected requests per hour, summed over batches."""
    log = read_batch_log(spark, f"{out_root}/partials", HOURLY_PARTIAL_SCHEMA)
    if log is None:
        return spark.createDataFrame([], HOURLY_PARTIAL_SCHEMA)
    return log.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("deliveries", "redeliveries", "valid", "rejected")])
