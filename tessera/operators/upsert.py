"""Keyed upserts (MERGE without delete) as joins and aggregates.

Match rule: a target row matches a source row when every key column is equal;
a NULL key part never matches. A matched target row takes the source row's
values for the ``set_cols``; a source row matching nothing is inserted, every
copy; nothing is deleted. Source rows whose key occurs more than once in the
source and matches a target row are set aside (quarantined) and change nothing.

Every step is an aggregate or an equi-join on the key: a key holding a large
share of the rows collapses to one row per task in the aggregates, and
adaptive execution splits it across tasks in the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_present(keys: Sequence[str]) -> Column:
    """True when no key part is NULL, so the row can match."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass
class MergeResult:
    table: DataFrame
    inserted: DataFrame
    updated: DataFrame
    quarantined: DataFrame
    source: DataFrame

    def source_rows(self) -> int:
        """Number of rows in the applied batch (runs a count)."""
        return self.source.count()


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], set_cols: Sequence[str]) -> MergeResult:
    """Merge ``source`` into ``target``; returns the merged table and the rows behind it."""
    keys = list(keys)
    columns = target.columns
    present = keys_present(keys)
    source_keys = source.filter(present).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(f"_new_{c}") for c in set_cols],
    )
    target_keys = target.filter(present).select(*keys).distinct()
    matched = source_keys.join(target_keys, keys, "left_semi")
    updates = matched.filter(F.col("_copies") == 1).withColumn("_matched", F.lit(True))

    joined = target.join(updates, keys, "left")
    is_matched = F.coalesce(F.col("_matched"), F.lit(False))
    merged_target = joined.select(
        *[
            F.when(is_matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
            for c in columns
        ]
    )
    updated = joined.filter(is_matched).select(*columns)
    inserted = source.join(target_keys, keys, "left_anti").select(*columns)
    conflicting = matched.filter(F.col("_copies") > 1).select(*keys)
    quarantined = source.join(conflicting, keys, "left_semi").select(*columns)
    return MergeResult(
        table=merged_target.unionByName(inserted),
        inserted=inserted,
        updated=updated,
        quarantined=quarantined,
        source=source,
    )
