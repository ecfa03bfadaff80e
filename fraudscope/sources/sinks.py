"""Writers: replaced Parquet tables, single-file CSV exports and JSON records.

All writes go through Spark's committers, so a lost executor re-runs its task
without leaving partial files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Keeps microseconds in CSV timestamps (Spark's default format cuts them to milliseconds).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole content of the Parquet table at ``path``; return it re-read."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV that reads back to the same values; nulls are empty fields.

    ``single_file`` shuffles everything into one task so the folder holds one
    data file; the upstream plan still runs in parallel.  Use it only for
    outputs known to be small (an export for a downstream tool).
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV with a declared schema; without one, types are inferred (an extra pass over the files)."""
    reader = (
        spark.read.option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("multiLine", True)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_json_record(df: DataFrame, path: str) -> DataFrame:
    """Write a small record table as JSON lines (replacing it) and return it read back."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
