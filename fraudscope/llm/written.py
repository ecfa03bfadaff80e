"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudscope.config import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back.

    Later steps know its size when they are planned, and a lost executor does not
    repeat the steps before it.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
