"""Keyed running aggregates published per micro-batch, and their current values.

A streaming aggregation in update mode emits, for each micro-batch, the new
running totals of the keys that batch touched. ``publish`` appends them, tagged
with the micro-batch id, under ``<output>/updates``; a micro-batch replayed
after a failure writes the same totals again. ``current_totals`` keeps, per
key, the totals of its latest micro-batch, so replays never count twice. Late
rows simply update their key's totals; nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming.sources import run_available


def output_schema(totals: DataFrame) -> T.StructType:
    return T.StructType(list(totals.schema.fields) + [T.StructField("batch_id", T.LongType())])


def _updates(path: str) -> str:
    return f"{path.rstrip('/')}/updates"


def publish(totals: DataFrame, output_path: str, checkpoint: str):
    """Run the update-mode aggregation ``totals`` over all available input, appending its updates."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            _updates(output_path)
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    return run_available(writer, checkpoint)


def _latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def current_totals(
    spark: SparkSession, output_path: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """Latest published totals per key; no rows if nothing has been published yet."""
    values = [f.name for f in schema.fields if f.name not in keys and f.name != "batch_id"]
    try:
        updates = spark.read.schema(schema).parquet(_updates(output_path))
    except AnalysisException:
        updates = spark.createDataFrame([], schema)
    return _latest_per_key(updates, keys, values)
