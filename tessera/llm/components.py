"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import ensure_checkpoint_dir


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component_id) for every id in a link, the component being its smallest id.

    Alternates the large-star and small-star steps until the links stay the same; each
    round hangs the neighbours of an id on the smallest one, so long chains fold up in a
    logarithmic number of rounds. Only the state of the links is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).filter("u < v").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.join(least, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        large = large.union(least.filter("m < v").select("v", F.col("m").alias("u"))).filter("u < v").distinct()
        small = large.groupBy("v").agg(F.min("u").alias("m"))
        hung = large.join(small, "v").filter("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = small.select("v", F.col("m").alias("u")).union(hung).filter("u < v").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # At rest every id hangs on the smallest of its component.
    roots = edges.select(F.col("u").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component_id")).union(roots)
