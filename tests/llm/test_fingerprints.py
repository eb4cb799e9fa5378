"""Fingerprints against exact weighted similarities, and edited texts against plain Python."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import fingerprints

TEXT = "id bigint, text string"


def _weights(text):
    return {w: n * min(len(w), 20) ** 2 for w, n in Counter((text or "").split()).items()}


def _jaccard(a, b):
    a, b = _weights(a), _weights(b)
    words = a.keys() | b.keys()
    return sum(min(a.get(w, 0), b.get(w, 0)) for w in words) / sum(max(a.get(w, 0), b.get(w, 0)) for w in words)


def test_estimates_follow_weighted_jaccard(spark):
    # Made-up texts over a small vocabulary, each further from the first one.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(300)]
    first = rng.choice(words, 200).tolist()
    texts = [" ".join(first[: 200 - 10 * k] + rng.choice(words, 10 * k).tolist()) for k in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    drawn = fingerprints.weighted_samples(fingerprints.word_weights(rows, ["id"]), ["id"], samples=512)
    samples = {r.id: np.array(r.samples) for r in drawn.collect()}
    errors = [(samples[0] == samples[k]).mean() - _jaccard(texts[0], texts[k]) for k in range(20)]
    assert errors[0] == 0 and max(map(abs, errors)) < 0.09 and abs(np.mean(errors)) < 0.03


def test_edited_texts_of_ids_over_the_whole_range(spark):
    # Made-up texts; one id far from all others, and both ends of the range.
    ids = [-(2**63), -5, *range(1, 300), 2**63 - 1]
    texts = {i: None if n % 50 == 7 else "" if n % 50 == 8 else f"word{n} été " * (n % 9 + 1) for n, i in enumerate(ids)}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, slice string")
    found = {r.doc_id: r for r in fingerprints.with_edited_text(rows.repartition(5)).collect()}
    assert found.keys() == texts.keys()
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        assert (found[i].next_id, found[i].n_chars) == (after, len(own))
        assert found[i].edited == own[: len(own) - half] + following[:half]


def test_an_id_far_away_is_the_only_one_to_follow_a_gap(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("n_chars"))
    ids = ids.union(spark.createDataFrame([(2**62, 1)], "doc_id bigint, n_chars int"))
    near = fingerprints.neighbours(ids)
    assert near.filter("doc_id < 19999 and next_id != doc_id + 1").count() == 0 and near.count() == 20_001


@pytest.mark.parametrize("texts", [["same words here", "same words here", "other", None, "", " \n"]])
def test_equal_texts_have_equal_fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    drawn = fingerprints.weighted_samples(fingerprints.word_weights(rows.fillna(""), ["id"]), ["id"])
    samples = {r.id: r.samples for r in drawn.collect()}
    assert samples[0] == samples[1] != samples[2] and len(samples[0]) == fingerprints.SAMPLES
    assert samples[3] is samples[4] is samples[5] is None


def test_empty_table(spark):
    assert fingerprints.with_edited_text(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
