"""Near-duplicates against comparing every pair of texts, made up for the tests."""

import random

import pytest

from tessera.llm import order_minhash
from tessera.llm.components import components
from tests.compare import spark_rows
from tests.conftest import tables_dir

RUNS = "id bigint, size int, class bigint, runs array<int>"


def shingle_set(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    runs = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))] if words else []
    return {(run, runs[:i].count(run)) for i, run in enumerate(runs)}


def test_rare_shingles_bring_all_similar_texts_together(spark):
    draw = random.Random(7)
    passage = list(range(60))
    texts = []
    for i in range(260):
        # Texts with a passage that all share, and their own or an earlier text's words around it.
        base = draw.choice(texts)[3] if texts and draw.random() < 0.6 else passage[: draw.choice([0, 60])] + draw.sample(range(100, 10**6), 50)
        runs = [x for x in base if draw.random() > 0.06] + draw.sample(range(100, 10**6), draw.randrange(8))
        texts.append((i, len(set(runs)), i, sorted(set(runs))))
    similar = {
        frozenset((a[0], b[0])) for a in texts for b in texts[: a[0]]
        if len(set(a[3]) & set(b[3])) >= 0.8 * len(set(a[3]) | set(b[3]))
    }
    found = {frozenset(p) for p in spark_rows(order_minhash.rare_pairs(spark.createDataFrame(texts, RUNS)))}
    assert len(similar) > 60 and similar <= found and len(found) < 3 * len(similar)


def test_a_common_passage_makes_no_pairs(spark):
    # 300 shingles in common and 120 own ones: half alike, and no pair is even looked at.
    texts = [(i, 420, i, [*range(300), *range(1000 * (i + 1), 1000 * (i + 1) + 120)]) for i in range(400)]
    assert order_minhash.rare_pairs(spark.createDataFrame(texts, RUNS)).count() == 0


def test_finds_the_similar_texts_of_a_table(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()
    sets = {d.doc_id: shingle_set(d.text) for d in docs}
    holders = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    met = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    similar = [(a, b) for a, b in met if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    classes = dict(spark_rows(order_minhash.document_duplicates(spark, tables_dir("sf0.01")).select("doc_id", "class_id")))
    caught = sum(classes[a] == classes[b] for a, b in similar)
    assert len(similar) > 50 and caught >= 0.98 * len(similar)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, ""), (None, "a b")]])
def test_tables_without_anything_to_compare(spark, rows):
    found = order_minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert all(i == c for i, c in spark_rows(found)) and found.count() == len(rows)


def test_very_long_texts(spark):
    words = " ".join(f"w{i * i % 99991}" for i in range(120_000))
    rows = [(1, words), (2, words + " and more"), (3, words[: len(words) // 2])]
    assert dict(spark_rows(order_minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")))) == {1: 1, 2: 1, 3: 3}


def test_links_the_texts_asked_for_only(spark):
    words = [f"w{i * i % 997}" for i in range(90)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(1, 6)]
    table = order_minhash.text_sketches(spark.createDataFrame(rows, "id bigint, text string"))
    among = spark.createDataFrame([(i,) for i in (2, 3, 5)], "id bigint")
    found = components(order_minhash.linked_texts(table, among), "a", "b")
    assert dict(spark_rows(found)) == {2: 2, 3: 2, 5: 2}
