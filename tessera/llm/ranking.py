"""Exact ranks inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def seeded_order(seed: int, *cols: Column | str) -> Column:
    """A non-negative 63-bit hash that shuffles rows the same way in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def hash_bucket(order: Column) -> Column:
    """The leading bits of ``seeded_order``: buckets that ascend with it."""
    return F.shiftrightunsigned(order, 63 - BUCKET_BITS)


def rank_within(df: DataFrame, groups: list[str], bucket: str, order: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's 0-based ``rank`` in its group and the group's row count ``total``.

    ``bucket`` must ascend with the leading ``order`` column. Only the rows of one
    (group, bucket) are sorted together; the number of rows in a group's earlier
    buckets comes from a small table of counts, joined where the rows already are. ``groups``
    and ``bucket`` must not be NULL; a struct of a column never is.
    """
    keys = [*groups, bucket]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias(total))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    ranked = df.withColumn("_place", place).join(offsets, keys)
    return ranked.select(*df.columns, (F.col("_before") + F.col("_place")).alias(rank), total)
