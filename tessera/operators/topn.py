"""Top N overall and top N per group.

Both keep whole groups intact: nothing is sampled. The global form plans as a
``TakeOrderedAndProject`` (each task keeps its own best N, then one merge); the
per-group form ranks with ``row_number`` and filters on the rank directly, so
Spark adds a ``WindowGroupLimit`` before the shuffle and a hot group sends at
most N rows per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``; no rows when ``n`` is 0 or less."""
    return df.orderBy(*order).limit(max(int(n), 0))


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..``n`` inside each group of ``group_cols``, in ``order``.

    Ties get distinct ranks, so each group yields min(n, group size) rows. The
    order should end in enough columns to make the ranking deterministic.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= F.lit(int(n)))
