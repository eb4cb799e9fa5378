"""Profiles of any flat table: shape, numeric summary and NULL counts.

Each profile is a single aggregation over the table, so it reads the data once
and keeps only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_STATS = ("count", "mean", "stddev", "min", "max")


def simple_type_name(dt: T.DataType) -> str:
    """Short type name: string, int, bigint, double, timestamp, ...

    Wall-clock timestamps (``timestamp_ntz``) are reported as ``timestamp``.
    """
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, column_name, data_type, and the table's row_count."""
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(simple_type_name(field.dataType)).alias("data_type"),
        )
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*entries)), "row_count")


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a glance at the data."""
    return df.limit(n)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, as five labelled rows.

    Values stay doubles. NaN sorts above every number: it is never the minimum,
    it is the maximum when present, and it makes mean and stddev NaN.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{stat}', " + ", ".join(f"`{c}__{stat}`" for c in columns) for stat in SUMMARY_STATS
    )
    out_cols = ", ".join(f"`{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(SUMMARY_STATS)}, {rows}) AS (summary, {out_cols})")


def null_counts(df: DataFrame) -> DataFrame:
    """One row holding, per column, the number of NULLs; NaN and empty text are values."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
