"""Exact ranks over a whole table without one task that holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices that the distinct values are cut into; each is sorted by a task of its own.
SLICES = 256


def rows_below(df: DataFrame, value: str, name: str, slices: int = SLICES) -> DataFrame:
    """(value, name) for each distinct ``value`` of ``df``: how many rows have a strictly smaller one.

    Rows are counted per distinct value first, so a value that most rows share is one row
    afterwards. Quantiles cut the distinct values into slices, each with a running sum of its
    own, and the few totals of the slices before it are added. ``value`` must not be NULL.
    ``df`` is read several times, so pass a stored table.
    """
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    cuts = [i / slices for i in range(1, slices)]
    borders = counts.agg(F.percentile_approx("_value", cuts, 100 * slices)).scalar()
    sliced = counts.withColumn("_borders", borders)
    sliced = sliced.select("_value", "_rows", F.size(F.filter("_borders", lambda cut: cut < F.col("_value"))).alias("_slice"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sliced.groupBy("_slice").agg(F.sum("_rows").alias("_rows")).select("_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_slice").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.select("_value", "_slice", F.coalesce(F.sum("_rows").over(inside), F.lit(0)).alias("_inside")).join(earlier, "_slice")
    return placed.select(F.col("_value").alias(value), (F.col("_earlier") + F.col("_inside")).alias(name))
