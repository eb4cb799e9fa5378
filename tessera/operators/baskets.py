"""Products that are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.topn import rank_within

# Products of one basket that a single task pairs with each other.
BASKET_BLOCK = 1_000
# Parts of the products whose pairs are counted apart, so that a task holds the pairs of one part.
PARTS = 4


def pair_counts(items: DataFrame, basket: str, item: str, block: int = BASKET_BLOCK) -> DataFrame:
    """(first, second, together) for every two items, first < second, that share a basket.

    ``items`` holds distinct (basket, item) rows. A basket with more than ``block`` items is
    dealt to a grid of blocks, so that many tasks share its pairs. Pairs are counted inside
    each task before the shuffle, so a very common pair sends one row per task. A task counts
    the pairs of one part of the first items only, which keeps its table of counts small.
    """
    sizes = items.groupBy(basket).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).filter("blocks > 1")
    dealt = items.join(sizes, basket, "left").select(
        F.col(basket).alias("basket"),
        F.col(item).alias("item"),
        F.pmod(F.xxhash64(item), F.coalesce("blocks", F.lit(1))).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"),
    )
    first = dealt.select("basket", F.col("own").alias("row"), F.col("other").alias("column"), F.col("item").alias("first"))
    second = dealt.select("basket", F.col("other").alias("row"), F.col("own").alias("column"), F.col("item").alias("second"))
    part = F.pmod(F.xxhash64(F.lit(1), "first"), F.lit(PARTS))
    met = reduce(DataFrame.union, (first.filter(part == k).join(second, ["basket", "row", "column"]).filter("first < second") for k in range(PARTS)))
    return met.groupBy("first", "second").agg(F.count(F.lit(1)).alias("together"))


def bought_together(clean: DataFrame, n: int = 5) -> DataFrame:
    """For every product the ``n`` others most often on the same invoice, ranked from 1.

    A basket is the set of products of one invoice. ``confidence`` is the share of the
    product's baskets that hold the companion too, ``lift`` how many times that exceeds the
    companion's share of all baskets. Ties go to the companion first in order. Products never
    bought with another have no row.
    """
    items = clean.select("InvoiceNo", "StockCode").distinct()
    pairs = pair_counts(items, "InvoiceNo", "StockCode")
    both = F.explode(
        F.array(F.struct(F.col("first").alias("StockCode"), F.col("second").alias("companion")),
                F.struct(F.col("second").alias("StockCode"), F.col("first").alias("companion")))
    )
    companions = pairs.select(both.alias("pair"), "together").select("pair.*", F.col("together").alias("baskets_together"))
    best = rank_within(companions, ["StockCode"], [F.desc("baskets_together"), F.asc("companion")], n)
    held = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
    baskets = items.agg(F.count_distinct("InvoiceNo")).scalar()
    confidence = F.col("baskets_together") / F.col("baskets")
    return (
        best.join(held, "StockCode")
        .join(held.select(F.col("StockCode").alias("companion"), F.col("baskets").alias("companion_baskets")), "companion")
        .select(
            "StockCode",
            "rank",
            "companion",
            "baskets_together",
            confidence.alias("confidence"),
            (confidence / (F.col("companion_baskets") / baskets)).alias("lift"),
        )
    )
