"""Mined negatives against scoring every pair, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn
from tests.compare import spark_rows

SCHEMA = "vec_id long, embedding array<double>, label int, rank int"


def brute_force(rows, is_anchor, positives=5, negatives=3, low=50, high=95, scale=256):
    known = [
        (i, [math.floor(scale * x) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, v, label in known:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), b, other) for b, w, other in known if b != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= high * -s]
            out += [(a, p, r, b, -s, -t) for r, (t, b, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, every=3, **options):
    df = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    return sorted(spark_rows(hn.hard_negatives(df, F.col("vec_id") % every == 0, **options)))


def vectors(n, width, seed, labels=4):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(9, width))
    v = centres[draw.integers(9, size=n)] + 0.4 * draw.normal(size=(n, width))
    v /= np.linalg.norm(v, axis=1)[:, None]
    # Every tenth vector repeats an earlier one, so that scores tie.
    v[::10] = v[n // 2]
    return [(i, v[i].tolist(), int(draw.integers(labels))) for i in range(n)]


@pytest.mark.parametrize("width", [7, 64])
def test_equals_scoring_every_pair(spark, monkeypatch, width):
    # Small blocks, so that there are many of them.
    monkeypatch.setattr(hn, "BLOCK", 100 * width)
    rows = vectors(350, width, seed=width)
    expected = brute_force(rows, lambda i: i % 3 == 0)
    assert len(expected) > 500 and mined(spark, rows) == expected


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [
        (900, None, 1), (903, [1.0, None], 1), (906, [nan, 1.0], 1), (909, [inf, 1.0], 0), (912, [], 1), (915, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1), (918, [0.5], 0), (921, [0.0, 0.0], 2), (924, [1e6, -2e6], 3), (927, [9e5, -2e6], 3), (930, [9e5, -1e6], 2),
    ]
    rows = vectors(60, 2, seed=1) + odd
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 3 == 0)
    # Too large for whole scores of 64 bits: as if the row weren't there. A repeated row counts once.
    assert mined(spark, [*rows, (933, [1e300, 1.0], 1), rows[3]]) == mined(spark, rows)


def test_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0, 0.0], 1)]) == []
    # Negative scores fit no band; other options are kept.
    rows = [(0, [1.0, 0.0], 1), (1, [-1.0, 0.0], 1), (2, [-0.7, 0.1], 2), (3, [0.9, 0.1], 1), (4, [0.8, 0.3], 2), (5, [0.7, 0.3], 3)]
    options = {"positives": 1, "negatives": 2, "low_percent": 20, "high_percent": 99}
    names = {"positives": 1, "negatives": 2, "low": 20, "high": 99}
    assert mined(spark, rows, **options) == brute_force(rows, lambda i: i % 3 == 0, **names)


def test_summaries_bound_the_score():
    draw = random.Random(2)
    x, y = (np.array([[draw.gauss(0, 90) for _ in range(37)]]) for _ in range(2))
    for (mean, spread), (means, spreads) in zip(hn.summaries(x), hn.summaries(y)):
        assert abs((x @ y.T - mean @ means.T).item()) <= (spread @ spreads.T).item()
