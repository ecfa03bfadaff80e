"""Tables kept current from streams: the silver transactions and the rolling account profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators.clean import SILVER_TXN_COLUMNS, silver_transactions
from fraudscope.operators.incremental import apply_batch, read_state, state_profile
from fraudscope.streaming.common import run_stream


def run_silver_stream(bronze: DataFrame, table_path: str, checkpoint: str, until_done: bool = True):
    """Applies the silver rules to landed rows as they arrive and appends them to the silver table.

    The file sink and its checkpoint commit each micro-batch exactly once, so
    a restart neither loses nor repeats rows.
    """
    writer = (
        silver_transactions(bronze)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def read_silver(spark: SparkSession, table_path: str) -> DataFrame:
    """The silver table written by the stream."""
    return spark.read.parquet(table_path).select(*SILVER_TXN_COLUMNS)


def run_profile_stream(txns: DataFrame, state_path: str, checkpoint: str, until_done: bool = True):
    """Merges each micro-batch of card transactions into the per-account state.

    Only accounts present in a batch are rewritten; the batch id recorded in
    each state row makes a re-run batch a no-op.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, state_path, batch, batch_id)

    return run_stream(txns, checkpoint, on_batch, until_done=until_done)


def read_profiles(spark: SparkSession, state_path: str) -> DataFrame:
    """The behaviour profile of every account from the stream state."""
    return state_profile(read_state(spark, state_path))
