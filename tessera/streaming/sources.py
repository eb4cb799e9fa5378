"""Streaming file sources and a run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Process everything available now in as many micro-batches as needed, then stop.

    Progress is kept in ``checkpoint``; running again later picks up only the
    files that arrived since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    started = query.start(path) if path else query.start()
    started.awaitTermination()
    return started
