"""Text quality learned from preference pairs (a pairwise ranking).

Every pair of a good and a bad document is one comparison the good one wins. A document's
strength is linear in its features, and the weights are those with the least loss over all
pairs of labelled documents, the loss of a pair being exponential in the difference of its
strengths. A quantile of the strengths then splits the collection.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import bound_batches
from tessera.sources.tables import read_table
from tessera.workspace import ensure_checkpoint_dir

THRESHOLD = 0.7

_CLASSES = np.zeros((256, 6))
for _name, _chars in enumerate(
    (range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), b".,;:'\"-()?", b"!", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n")
):
    _CLASSES[list(_chars), _name] = 1.0


def text_features(text: str | None) -> np.ndarray:
    """Shares between 0 and 1 that describe how a text is written; NULL counts as empty."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    words = (text or "").split()
    n = len(words) + 1.0
    counts = Counter(words)
    top = counts.most_common(1)[0][1] if counts else 0
    repeats = sum(map(str.__eq__, words, words[1:]))
    marks = np.bincount(data, minlength=256) @ _CLASSES / (len(data) + 1.0)
    odd_marks = min(1.0, marks[4] * (len(data) + 1.0) / n)
    shouts = min(1.0, marks[3] * (len(data) + 1.0) / n)
    shape = (max(top - 1, 0) / n, repeats / n, (len(words) - len(counts)) / n, min(1.0, len(data) / n / 40), min(1.0, n / 100))
    return np.concatenate((marks, (odd_marks, shouts), shape))


@dataclass(frozen=True)
class Ranking:
    """Feature weights of a document's strength, and the strength at which a text is accepted."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Strengths on a scale from 0 to 1 on which ``cut`` lies at ``THRESHOLD``."""
        strength = features @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1.0 / (1.0 + np.exp(-np.clip(strength, -40, 40)))


def pair_sums(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What all pairs of a good and a bad text say about ``weights``, as two matrices that add up over texts.

    A pair's loss, exp(strength of the bad one - strength of the good one), is a product of one
    factor for each of them, so sums over texts give the sums over all their pairs. There is a
    matrix for the good and one for the bad: the products of (1, features), times the factor.
    """
    strength = np.clip(features @ weights, -40, 40)
    factor = np.exp(np.where(good, -strength, strength))
    wide = np.concatenate((np.ones((len(features), 1)), features), axis=1)
    return np.stack([(wide[kind] * factor[kind, None]).T @ wide[kind] for kind in (good, ~good)])


def fit_weights(sums: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, pairs: int = 20_000) -> tuple[np.ndarray, float] | None:
    """Weights with the least mean loss over all pairs, and the share of bad texts; None without texts of both kinds.

    ``sums(center, weights)`` gives the ``pair_sums`` of the features less ``center``. Pairs that
    share a text say less than separate ones: against the ridge all together count as ``pairs``.
    """
    weights = np.zeros(width)
    plain = sums(weights, weights)
    counts = plain[:, 0, 0]
    if not counts.all():
        return None
    moments = plain.sum(axis=0) / counts.sum()
    center = moments[0, 1:]
    scale = np.sqrt(np.maximum(np.diag(moments)[1:] - center**2, 0)) + 1e-6
    ridge = 20 / pairs
    for _ in range(30):  # Newton steps
        now = sums(center, weights / scale)
        total = now[:, 0, 0]
        loss = np.prod(total / counts)
        means = now[:, 0, 1:] / total[:, None] / scale
        spread = now[:, 1:, 1:] / total[:, None, None] / np.outer(scale, scale) - means[:, :, None] * means[:, None, :]
        slope = means[1] - means[0]
        curve = loss * (spread.sum(axis=0) + np.outer(slope, slope)) + ridge * np.eye(width)
        step = np.linalg.solve(curve, loss * slope + ridge * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights / scale, counts[1] / counts.sum()


def _around(share: float) -> list[float]:
    """Two quantiles around the share of bad texts; the cut lies half-way between them."""
    return [share * 0.98, min(1.0, share * 1.02)]


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = 20_000) -> Ranking:
    """Fit weights to all (good, bad) pairs of examples in memory, then cut at the quantile of the bad share.

    Without examples of both kinds there is nothing to compare: all texts are then accepted alike.
    """
    fitted = fit_weights(lambda center, weights: pair_sums(features - center, good, weights), features.shape[1], pairs)
    if fitted is None:
        return Ranking(np.zeros(features.shape[1]), 0.0)
    weights, share = fitted
    return Ranking(weights, float(np.quantile(features @ weights, _around(share)).mean()))


def labelled_features(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(good, x) for every labelled text, x being its features; stored, as each step of the fit reads them.

    Features are taken where the texts are read, so that no text is shuffled.
    """
    bound_batches(texts.sparkSession)
    ensure_checkpoint_dir(texts.sparkSession)
    shape = F.arrow_udf(_feature_column, "array<double>")
    known = labels.filter(F.col("quality").isNotNull()).select("id", (F.col("quality") == 1).alias("good"))
    return texts.select("id", shape("text").alias("x")).join(known, "id").select("good", "x").checkpoint()


def _feature_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([text_features(x.as_py()) for x in batch], type=pa.list_(pa.float64()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def train(texts: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all texts (id, text) with a label (id, quality), quality being 1 for good and 0 for bad.

    Each task adds up its own texts; only the sums reach the driver.
    """
    examples, width = labelled_features(texts, labels), len(text_features(""))

    def sums(center: np.ndarray, weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, width + 1, width + 1))
            for batch in batches:
                good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
                total += pair_sums(_matrix(batch.column("x"), width) - center, good, weights)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

        added = np.zeros(2 * (width + 1) ** 2)
        for row in examples.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            added[row.place] = row.value
        return added.reshape(2, width + 1, width + 1)

    fitted = fit_weights(sums, width)
    if fitted is None:
        return Ranking(np.zeros(width), 0.0)
    weights, share = fitted

    @F.arrow_udf("double")
    def strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(_matrix(batch, width) @ weights)

    ends = examples.select(strength("x").alias("s")).agg(F.percentile_approx("s", _around(float(share)), 100_000).alias("ends")).first().ends
    return Ranking(weights, sum(ends) / 2)


def score_column(ranking: Ranking, text: Column | str) -> Column:
    """The quality score of a whole text, 0 to 1; NULL counts as the empty text."""

    @F.arrow_udf("double")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(ranking.score(text_features(x.as_py()))) for x in batch], type=pa.float64())

    return column(text)


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """The ranking learned from labelled documents that are not held out (crc32 of the id, modulo 4, is 2)."""
    known = labels.filter(~_held_out("doc_id")).select(F.col("doc_id").alias("id"), "quality")
    return train(docs.filter(~_held_out("doc_id")).select(F.col("doc_id").alias("id"), "text"), known)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether it reaches the threshold."""
    docs = read_table(spark, tables_dir, "documents")
    ranking = document_ranking(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), score_column(ranking, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    scored = docs.withColumn("_quality_score", score_column(document_ranking(docs, labels), "text"))
    return scored.filter(F.col("_quality_score") >= THRESHOLD).drop("_quality_score")
