"""Landing CSV files into bronze tables: every field kept as text, with its source file.

The reader is schema-on-read with all fields typed as strings, so nothing is
parsed, trimmed or re-cased; typing happens later under the silver rules.
Quoted fields may span lines, so files are read whole per task
(``multiLine``); the landing folder of a day is many files, which keeps the
read parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landed_csv(spark: SparkSession, landing_root: str, fields) -> DataFrame:
    """Rows of every headed CSV file under ``landing_root``, plus ``_source_file``.

    An empty field is NULL; ``_source_file`` is the file's path relative to
    the landing root.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    root = landing_root.rstrip("/")
    rows = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .schema(schema)
        .csv(root)
    )
    # The path comes URL-encoded, but for plus signs, which decoding would turn into spaces.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    marker = root.split("://", 1)[-1]
    relative = F.substring(path, F.locate(marker, path) + F.lit(len(marker) + 1), 1 << 20)
    return rows.select(*fields, relative.alias("_source_file"))


def land_csv(spark: SparkSession, landing_root: str, fields, table_path: str) -> DataFrame:
    """Appends the landed files' rows to the bronze table at ``table_path``.

    Each row gets ``_ingested_at``, the landing time.  Returns the rows read
    from the files (without ``_ingested_at``).
    """
    landed = read_landed_csv(spark, landing_root, fields)
    landed.withColumn("_ingested_at", F.current_timestamp()).write.mode("append").parquet(table_path)
    return landed
