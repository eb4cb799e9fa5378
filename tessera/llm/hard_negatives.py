"""Hard negatives for training an embedding model, found by segment summaries.

For some rows, the anchors, the search finds the most similar rows of the same label and,
for each of them, the most similar rows of other labels whose score is close to, but well
below, that of the positive.

A vector is cut into segments, each summed up by its mean and its deviation. The means of
two vectors give an estimate of their inner product, and the product of the deviations
bounds its error (Cauchy-Schwarz). Coarse segments are tried first, finer ones on what is
left, and only rows that may still be among the wanted ones are scored. Anchors and rows
are dealt to blocks, and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators.topn import rank_within
from tessera.sources.tables import read_parquet, write_parquet

# Numbers in a block: 8,192 vectors of 64.
BLOCK = 2**19
# Lengths of the segments, refined from left to right.
SEGMENTS = (32, 8, 2)
# Anchors searched together; bounds the size of a task's tables of scores.
CHUNK = 64


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``SEGMENTS``, every segment's mean (times the root of its length) and deviation."""
    found = []
    for length in SEGMENTS:
        short = -vectors.shape[1] % length
        parts = np.pad(vectors, ((0, 0), (0, short))).reshape(len(vectors), -1, length)
        mean = parts.mean(axis=2)
        found.append((mean * np.sqrt(length), np.sqrt(np.square(parts - mean[:, :, None]).sum(axis=2))))
    return found


def _worst_of_best(scores: np.ndarray, n: int) -> np.ndarray:
    """The n-th largest score of each line, or the smallest there is."""
    n = min(n, scores.shape[1])
    return np.partition(scores, -n, axis=1)[:, [-n]]


class Block:
    """Vectors of whole numbers with their summaries."""

    def __init__(self, vectors: list):
        self.exact = np.stack(vectors).astype(np.int64)
        self.real = self.exact.astype(np.float64)
        self.levels = summaries(self.real)
        self.length = np.sqrt(np.square(self.real).sum(axis=1).max())

    def scores(self, chunk: slice, other: Block, rows: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers; doubles hold them exactly up to 2**53."""
        if self.length * other.length < 2**52:
            return (self.real[chunk] @ other.real[rows].T).astype(np.int64)
        return self.exact[chunk] @ other.exact[rows].T

    def near(self, chunk: slice, other: Block, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, best: int) -> np.ndarray:
        """Which wanted pairs may score between ``low`` and ``high``, and be among the ``best`` of their anchor if that is given."""
        for (mean, spread), (means, spreads) in zip(self.levels, other.levels):
            rows = np.flatnonzero(wanted.any(axis=0))
            if not len(rows):
                break
            middle, error = mean[chunk] @ means[rows].T, spread[chunk] @ spreads[rows].T
            error += 1e-9 * self.length * other.length + 0.5
            if best:
                low = np.maximum(low, _worst_of_best(np.where(wanted[:, rows], middle - error, -np.inf), best))
            wanted[:, rows] &= (middle + error >= low) & (middle - error <= high)
        return wanted


def _percent(percent: int, values: np.ndarray) -> np.ndarray:
    """``percent * values / 100``, rounded down, without leaving 64 bits on the way."""
    return percent * (values // 100) + percent * (values % 100) // 100


def _first(line: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores of each line, equal scores by id."""
    order = np.lexsort((ids, -scores, line))
    line = line[order]
    return order[np.arange(len(line)) - np.searchsorted(line, line) < n]


def _searched(anchors: Block, rows: Block, wanted, low: np.ndarray, high: np.ndarray, best: int) -> Iterator[tuple]:
    """(anchors of a chunk, rows, their scores, which of them may count), chunk by chunk."""
    for start in range(0, len(anchors.real), CHUNK):
        chunk = slice(start, start + CHUNK)
        near = anchors.near(chunk, rows, wanted(chunk), low[chunk], high[chunk], best)
        left = np.flatnonzero(near.any(axis=0))
        if len(left):
            yield start, left, anchors.scores(chunk, rows, left), near[:, left]


def _positives(n: int):
    def search(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            free = np.full((len(own), 1), np.inf)
            blocks = Block(list(anchors["vector"])), Block(list(rows["vector"]))
            for start, left, scores, near in _searched(*blocks, lambda c: own[c, None] != ids, -free, free, n):
                scores = np.where(near, scores, np.iinfo(np.int64).min)
                line, place = np.nonzero(near & (scores >= _worst_of_best(scores, n)))
                score, other = scores[line, place], ids[left[place]]
                first = _first(line, other, score, n)
                found.append(pd.DataFrame({"anchor_id": own[start + line[first]], "positive_id": other[first], "positive_score": score[first]}))
        return pd.concat(found)

    return search


def _negatives(n: int, low_percent: int, high_percent: int):
    def search(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}, dtype="int64")]
        if len(anchors) and len(rows):
            own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            labels, label = anchors["label"].to_numpy(), rows["label"].to_numpy()
            width = max(map(len, anchors["positives"]))
            # Positives as columns; anchors with fewer repeat their first one, marked as absent.
            positives = [[*p, *[None] * (width - len(p))] for p in anchors["positives"]]
            there = np.array([[p is not None for p in line] for line in positives])
            score = np.array([[(p or line[0])["positive_score"] for p in line] for line in positives], dtype=np.int64)
            other = np.array([[(p or line[0])["positive_id"] for p in line] for line in positives], dtype=np.int64)
            # Whole-number limits: low_percent * p <= 100 * s <= high_percent * p.
            low, high = -_percent(low_percent, -score), _percent(high_percent, score)
            blocks = Block(list(anchors["vector"])), Block(list(rows["vector"]))
            limits = low.min(axis=1, keepdims=True), high.max(axis=1, keepdims=True)
            for start, left, scores, near in _searched(*blocks, lambda c: labels[c, None] != label, *limits, 0):
                lines = slice(start, start + len(near))
                for p in range(width):
                    fits = near & there[lines, [p]] & (scores >= low[lines, [p]]) & (scores <= high[lines, [p]])
                    kept = np.where(fits, scores, np.iinfo(np.int64).min)
                    line, place = np.nonzero(fits & (kept >= _worst_of_best(kept, n)))
                    negative, negative_score = ids[left[place]], scores[line, place]
                    first = _first(line, negative, negative_score, n)
                    at = start + line[first]
                    found.append(
                        pd.DataFrame(
                            {
                                "anchor_id": own[at],
                                "positive_id": other[at, p],
                                "positive_score": score[at, p],
                                "negative_id": negative[first],
                                "negative_score": negative_score[first],
                            }
                        )
                    )
        return pd.concat(found)

    return search


def _paired(anchors: DataFrame, rows: DataFrame, groups: list[str]):
    """Anchors and rows of equal ``groups``, every block of the one with every block of the other."""
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) * F.max("width") / BLOCK).cast("int").alias(name))

    sizes = blocks(anchors, "anchor_blocks").join(blocks(rows, "row_blocks"), groups)
    keys = [*groups, "anchor_block", "row_block"]

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        mine = F.pmod(F.xxhash64("id"), f"{own}s").cast("int").alias(own)
        return df.join(sizes, groups).select(*df.columns, mine, every)

    return dealt(anchors, "anchor_block", "row_block").groupBy(*keys).cogroup(dealt(rows, "row_block", "anchor_block").groupBy(*keys))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows of (vec_id, embedding, label).

    Components become ``floor(scale * x)`` and a score is the whole inner product of two
    rows. Every anchor has up to ``positives`` positives, the highest-scoring other rows of its
    label; each of these gets the first ``negatives`` rows of other labels that score between
    ``low_percent`` and ``high_percent`` of what the positive does. Equal scores go by id.

    Rows take no part if their id, label or vector is NULL, a component is NULL or not finite,
    or the squared length after scaling needs more than 62 bits. Vectors of different lengths
    aren't compared. Of rows with one id, the one with the smallest label and vector counts.
    """
    spark = vectors.sparkSession
    base = workspace.run_dir(spark, "hard_negatives")
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    rows = rows.select("vec_id", F.col("vec_id").cast("bigint").alias("id"), "label", scaled.alias("vector"), is_anchor.alias("anchor"))
    rows = rows.filter(length < 2.0**62).withColumn("vector", F.col("vector").cast("array<int>"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    write_parquet(rows.withColumn("width", F.size("vector")), f"{base}/rows")
    rows = read_parquet(spark, f"{base}/rows").drop("anchor")
    anchors = read_parquet(spark, f"{base}/rows").filter("anchor").drop("anchor")

    same = _paired(anchors, rows, ["width", "label"])
    found = same.applyInPandas(_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    found = rank_within(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    listed = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    write_parquet(anchors.join(listed, "id"), f"{base}/anchors")

    other = _paired(read_parquet(spark, f"{base}/anchors"), rows, ["width"])
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = other.applyInPandas(_negatives(negatives, low_percent, high_percent), schema)
    ranked = rank_within(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
