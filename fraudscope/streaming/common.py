"""Stream sources, idempotent per-batch sinks and the query runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraudscope.sources.tables import read_if_written


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, one file or a folder of part files, as a stream."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    schema = table.schema
    if not all(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return file_stream(spark, path, schema, "*.parquet", max_files_per_trigger)
    return file_stream(spark, data_dir, schema, f"{name}.parquet", max_files_per_trigger)


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch's rows to ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All batch folders of a log, with their ``batch_id`` column; None if nothing was written."""
    if schema is not None:
        schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return read_if_written(spark, path, schema)


def only_unseen(rows: DataFrame, key: str, batch_id: int, log_path: str) -> DataFrame:
    """The rows, one per ``key``, whose key no earlier batch has recorded in the log.

    Records them under this batch.  The log keeps every key, sorted inside its
    files, so that a batch reads only the row groups around its own keys.  A
    batch that is run again ignores and replaces what it recorded before.
    """
    lowest, highest = rows.agg(F.min(key), F.max(key)).first()
    seen = read_batch_log(rows.sparkSession, log_path)
    if seen is not None and lowest is not None:
        earlier = seen.where((F.col("batch_id") < batch_id) & F.col(key).between(lowest, highest))
        rows = rows.join(earlier.select(key), key, "left_anti")
    write_batch_folder(rows.select(key).sortWithinPartitions(key), log_path, batch_id)
    return rows


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    name: str | None = None,
    until_done: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts a ``foreachBatch`` query; with ``until_done`` it drains what is available and stops.

    The checkpoint records which batches committed, so a restarted query
    resumes after the last committed batch and re-runs an uncommitted one
    with the same batch id (which the per-batch sinks make harmless).
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    if until_done:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query
