"""Incremental upkeep of the account feature table from batches of received transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import run_dir
from fraudscope.operators.features import account_features
from fraudscope.operators.incremental import apply_batch, batch_state, refresh_features, state_profile
from fraudscope.schemas import FEATURE_TABLE_COLUMNS
from fraudscope.sources.tables import read_if_written, read_table


BATCH_SCHEMA = "after bigint, through bigint"


def apply_received_batch(
    spark: SparkSession, root: str, batch: DataFrame, accounts: DataFrame, batch_id: int
) -> None:
    """Merges one batch into the state and feature tables; later batches need greater ids."""
    touched = apply_batch(spark, f"{root}/state", batch, batch_id)
    refresh_features(spark, f"{root}/features", touched, accounts)


def newest_batch(spark: SparkSession, path: str):
    """Bounds of the newest batch noted at ``path``, or None."""
    noted = read_if_written(spark, path)
    return noted.orderBy(F.desc("through")).first() if noted is not None else None


def received_between(txns: DataFrame, after: int | None, through: int) -> DataFrame:
    """Rows received after one instant up to another, in microseconds; the first batch takes rows without a time."""
    received = F.col("received_at")
    rows = txns.where(received.isNull() | (received <= F.timestamp_micros(F.lit(through))))
    return rows if after is None else rows.where(received > F.timestamp_micros(F.lit(after)))


def account_features_incremental_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Brings the feature table at ``root`` up to date with the card feed.

    Each call merges the rows received since the call before.  The bounds of
    a batch are noted before its first write; if a call stops half-way, the
    next one finishes that batch, then applies what has come since.
    """
    root = root or run_dir(spark, "account_features_incremental")
    txns, accounts = read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "accounts")
    begun, finished = newest_batch(spark, f"{root}/begun"), newest_batch(spark, f"{root}/finished")
    pending = [(begun.after, begun.through)] if begun and begun != finished else []
    after = begun.through if begun else None
    rows, through = txns.agg(F.count(F.lit(1)), F.coalesce(F.max(F.unix_micros("received_at")), F.lit(0))).first()
    if rows and (after is None or through > after):
        pending.append((after, through))
    for bounds in pending:
        note = spark.createDataFrame([bounds], BATCH_SCHEMA)
        if begun is None or bounds != tuple(begun):
            note.write.mode("append").parquet(f"{root}/begun")
        apply_received_batch(spark, root, received_between(txns, *bounds), accounts, bounds[1])
        note.write.mode("append").parquet(f"{root}/finished")
    features = read_if_written(spark, f"{root}/features")
    if features is None:
        features = account_features(state_profile(batch_state(txns, 0)), accounts)
    return features.select(*FEATURE_TABLE_COLUMNS)
