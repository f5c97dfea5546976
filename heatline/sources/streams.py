"""Streaming sources and sinks.

Offline, a folder of Parquet files stands in for the topic or a table read as a
stream: Spark's file source remembers the files it has read in the query's
checkpoint, so a restarted query continues after its last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heatline.sources.tables import hadoop_path, is_table_name


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a catalog table, the Parquet files of a folder, or a single ``*.parquet`` file.

    The file source needs a folder; a single file is read through its folder
    with a file-name filter.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_table_name(path):
        return reader.table(path)
    fs, found = hadoop_path(spark, path)
    if path.endswith(".parquet") and fs.exists(found) and fs.getFileStatus(found).isFile():
        return reader.schema(schema).option("pathGlobFilter", found.getName()).parquet(found.getParent().toString())
    return reader.schema(schema).parquet(path)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` for bounded catch-up runs, else a processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder or catalog table (created when absent), checkpointed."""
    writer = (
        df.writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = with_trigger(writer, available_now)
    return writer.toTable(path) if is_table_name(path) else writer.start(path)


def stream_id(batch: DataFrame) -> str:
    """The id of the stream a micro-batch belongs to; it lives in the checkpoint, so a restart keeps it."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (availableNow) query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")
