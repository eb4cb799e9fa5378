"""Which returned units are covered by what the same customer had bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["CustomerID", "StockCode"]


def match_returns(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer and product with a return: units bought, returned, matched and unmatched, and the net units.

    Both inputs have ``CustomerID, StockCode, InvoiceDate`` and ``Quantity``, negative in
    ``returns``; rows without a date are left out. In order of time each return takes units
    bought at or before its own time that no earlier return has taken; what it can't take
    stays unmatched for good.

    The unmatched units up to any moment are the most by which returned units have ever
    exceeded bought ones, so one running maximum replaces going through the returns one by
    one. Most pairs have no return, so their purchases are left out before anything else.
    Units are added up per minute next, which bounds the rows of a very busy pair.
    """
    returned_pairs = returns.select(*PAIR).distinct().toDF("_customer", "_product")
    same_pair = F.col("CustomerID").eqNullSafe(F.col("_customer")) & F.col("StockCode").eqNullSafe(F.col("_product"))
    purchases = purchases.join(returned_pairs, same_pair, "left_semi")
    quantity = F.col("Quantity").cast("bigint")
    bought = purchases.select(*PAIR, "InvoiceDate", quantity.alias("bought"), F.lit(0).cast("bigint").alias("returned"))
    given_back = returns.select(*PAIR, "InvoiceDate", F.lit(0).cast("bigint").alias("bought"), (-quantity).alias("returned"))
    moments = (
        bought.unionByName(given_back)
        .filter(F.col("InvoiceDate").isNotNull())
        .groupBy(*PAIR, "InvoiceDate")
        .agg(F.sum("bought").alias("bought"), F.sum("returned").alias("returned"))
    )
    so_far = Window.partitionBy(*PAIR).orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excess = F.sum(F.col("returned") - F.col("bought")).over(so_far).alias("excess")
    pairs = (
        moments.select(*PAIR, "bought", "returned", excess)
        .groupBy(*PAIR)
        .agg(
            F.sum("bought").alias("bought_units"),
            F.sum("returned").alias("returned_units"),
            F.greatest(F.max("excess"), F.lit(0)).alias("unmatched_units"),
        )
        .filter("returned_units > 0")
    )
    matched = F.col("returned_units") - F.col("unmatched_units")
    return pairs.select(
        *PAIR,
        "bought_units",
        "returned_units",
        matched.alias("matched_units"),
        "unmatched_units",
        (F.col("bought_units") - matched).alias("net_units"),
    )
