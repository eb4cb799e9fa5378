"""Near-duplicate vectors and the groups they form.

The vectors of one label are dealt to blocks, and every pair of blocks is compared whole,
so no link is lost, however many vectors a label has. The work grows with the square of
the distinct vectors in a label; any pair of blocks can run on any machine. Cosines close
to the limit are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.llm.components import components
from tessera.sources.tables import read_parquet, read_table, write_parquet

COSINE = 0.93
# Numbers in a block: 8,192 vectors of 64. A task holds two blocks.
BLOCK = 2**19


def near_pairs(x: np.ndarray, y: np.ndarray, cosine: float, chunk: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (rows of ``x``, rows of ``y``) whose cosine reaches the limit; all rows are unit vectors."""
    short = y.astype(np.float32).T
    for low in range(0, len(x), chunk):
        alike = x[low : low + chunk].astype(np.float32) @ short
        near = alike >= cosine
        q, v = np.nonzero(np.abs(alike - cosine) < 1e-3)
        near[q, v] = np.einsum("ij,ij->i", x[low + q], y[v]) >= cosine
        q, v = np.nonzero(near)
        yield low + q, v


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of the linked places ``a`` and ``b``; ``root`` holds the smallest place of each one's group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(cosine: float):
    def compare(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        low, high = key[-2:]
        pair = pair.sort_values("id")
        ids, block, copies = (pair[c].to_numpy() for c in ("id", "block", "copies"))
        x = np.stack(pair["unit"].to_numpy())
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for q, v in near_pairs(x[one], x[two], cosine):
            q, v = one[q], two[v]
            q, v = q[q != v], v[q != v]
            np.add.at(links, q, copies[v])
            if low != high:
                np.add.at(links, v, copies[q])
            join_groups(root, q, v)
        return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})

    return compare


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of columns (vec_id, embedding, label).

    Vectors link when their labels are equal and not NULL and their cosine is at least
    ``cosine``. Vectors that are NULL, empty or zero, or hold a NULL or non-finite number,
    link with nothing, and vectors of different lengths not with each other. Equal vectors
    are compared once, as one vector with as many copies.
    """
    spark = vectors.sparkSession
    base = workspace.run_dir(spark, "vector_links")
    numbers = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), "label", numbers.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))
    # A NULL or non-finite number makes the norm NULL, NaN or infinite.
    usable = F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False)) & F.col("label").isNotNull()
    rows = rows.withColumns({"norm": norm, "usable": usable, "one": F.xxhash64("label", "v"), "two": F.hash("v", "label")})
    same = ["label", "one", "two"]
    whole = rows.filter("usable").groupBy(*same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by(F.transform("v", lambda c: c / F.col("norm")), "id").alias("unit")
    )
    write_parquet(whole.withColumn("width", F.size("unit")), f"{base}/distinct")
    known = read_parquet(spark, f"{base}/distinct")
    blocks = known.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) * F.col("width") / BLOCK).cast("int").alias("blocks"))
    dealt = known.join(blocks, ["label", "width"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("label", "width", "id", "copies", "unit", "block", other)
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = met.groupBy("label", "width", "low", "high").applyInPandas(_compare(cosine), "id bigint, links bigint, root bigint")
    write_parquet(found, f"{base}/found")
    found = read_parquet(spark, f"{base}/found")
    groups = components(found.select("id", "root"), "id", "root")
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    classes = known.select(*same, F.col("id").alias("first"), "copies").join(counts.withColumnRenamed("id", "first"), "first")
    classes = classes.select(*same, (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "first").alias("component"))
    placed = rows.select("id", "usable", *same).join(classes, same, "left")
    return placed.select(
        F.col("id").alias("vec_id"),
        F.when(F.col("usable"), F.col("links")).otherwise(0).cast("bigint").alias("n_links"),
        F.when(F.col("usable"), F.col("component")).otherwise(F.col("id")).cast("bigint").alias("component_id"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links and component, and whether it is the one of its component to keep."""
    found = vector_links(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
