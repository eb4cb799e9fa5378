"""The operators on small made-up rows: odd values, ties, repeats, and brute-force versions."""

import numpy as np
import pandas as pd
import pytest

from tessera.llm import language, order_minhash, packing, private_data, quality, sharding, vector_links
from tessera.llm.components import components
from tessera.llm.page_text import ContentModel, labelled_layouts, marginals

DOCS = "doc_id bigint, text string, lang string, source string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: word lists in two toy languages, a near copy, exact copies, and odd ones.
    one = " ".join(f"ana{i % 7}la mora{'aeiou'[i % 5]} tel" + "xyz"[i % 3] for i in range(40))
    two = " ".join(f"grük{'aeiou'[i % 5]} straff holz{'nmr'[i % 3]}" for i in range(40))
    rows = [(1, one, "aa", "s", 0), (2, one, "aa", "s", 0), (3, one + " end", "aa", None, 0), (4, two, "bb", "t", 0)]
    rows += [(5, None, None, None, None), (6, "", "aa", "s", 1), (7, "12 34 !!", "bb", "s", 1), (8, two.upper(), "bb", "s", 1)]
    return spark.createDataFrame(rows, DOCS)


def test_language_of_letterless_texts_is_undetermined(spark, docs):
    model = language.LanguageModel({"aa": [b"ana mora tel " * 30], "bb": ["grük straff holz ".encode() * 30]})
    found = docs.select("doc_id", language.identify(spark, model, "text").alias("x"))
    assert {r.doc_id: r.x.lang for r in found.collect()} == {1: "aa", 2: "aa", 3: "aa", 4: "bb", 5: "und", 6: "und", 7: "und", 8: "bb"}


def test_unknown_languages_are_filled_in(spark):
    # Made-up texts in two toy languages, one of them in long texts only.
    text = {"aa": "ana mora tel " * 20, "bb": "grük straff holz " * 2_000}
    rows = [(i, text[lang], None if i % 10 == 3 else lang, "x") for i, lang in enumerate(["aa", "bb"] * 40)] + [(100, "12", None, "x"), (None, None, "aa", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, doc string")
    found = language.known_language(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {i: ("aa", "bb")[i % 2] for i in range(80)}


def test_training_texts_are_the_first_by_hash(spark):
    docs = spark.range(30_000).selectExpr("id", "concat('text ', id) as text", "if(id % 100 = 0, 'rare', 'common') as lang")
    texts = language.training_texts(docs, per_language=20)
    assert {k: len(v) for k, v in texts.items()} == {"rare": 20, "common": 20}
    assert language.training_texts(docs.repartition(7), per_language=20) == texts


def test_code_length_does_not_depend_on_blocks(monkeypatch):
    model = language.LanguageModel({"aa": [b"ana mora tel " * 30], "bb": [b"holz straff " * 30]})
    texts = [b"ana holz, mora", b"", b"x", b"straff 12 tel ana"]
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])[:-1]
    whole = model.code_lengths(*language.symbols(data, starts))
    monkeypatch.setattr(language, "BLOCK_BYTES", 5)
    assert np.allclose(model.code_lengths(*language.symbols(data, starts)), whole, atol=1e-4)


def test_pairwise_ranking_parts_good_from_bad():
    good = [f"The {w} walked home, and then it slept." for w in ("cat", "old dog", "tall man")]
    bad = [f"$$$ {w} ### {w} ### {w} ###" for w in ("cat", "dog", "man")]
    x = np.array([quality.text_features(t) for t in good + bad])
    scores = quality.fit_ranking(x, np.array([True] * 3 + [False] * 3), pairs=200).score(x)
    assert scores[:3].min() >= quality.THRESHOLD > scores[3:].max()


def test_every_labelled_text_counts_in_the_ranking(spark):
    # Made-up texts, more than 6,000, and a few that differ from their label.
    texts = [f"The {i} men walked home{'.' * (i % 3)} and slept." if i % 4 else f"$$$ {i} ### {i % 7} ### {i}{'!' * (i % 5)}" for i in range(6_600)]
    good = np.array([i % 4 > 0 or i % 100 == 0 for i in range(len(texts))])
    rows = [(i, t, int(g)) for i, (t, g) in enumerate(zip(texts, good))]
    table = spark.createDataFrame(rows, "id bigint, text string, quality int")
    found = quality.train(table.select("id", "text"), table.select("id", "quality"))
    whole = quality.fit_ranking(np.array([quality.text_features(t) for t in texts]), good)
    assert quality.labelled_features(table, table.select("id", "quality")).count() == len(texts)
    assert np.allclose(found.weights, whole.weights, rtol=1e-6, atol=1e-6) and abs(found.cut - whole.cut) < 1e-2


def test_sums_over_texts_hold_the_loss_of_all_pairs():
    draw = np.random.default_rng(5)
    x, good, weights = draw.random((40, 3)), draw.random(40) < 0.4, np.array([1.0, -2.0, 0.5])
    pairs = [np.exp((b - g) @ weights) for g in x[good] for b in x[~good]]
    assert np.isclose(np.prod(quality.pair_sums(x, good, weights)[:, 0, 0]), sum(pairs))


def test_near_duplicates_share_a_class(docs):
    classes = {r.id: r.class_id for r in order_minhash.duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 4}


def test_documents_without_id_are_kept_and_redacted(spark):
    # Made-up address.
    rows = [(None, "Mail a.b@c.example.org now."), (1, "one two three four five six"), (2, "one two three four five six")]
    kept = order_minhash.without_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.doc_id, r.text) for r in private_data.redacted(kept).collect()} == {(None, "Mail [EMAIL] now."), rows[1]}


def test_chains_in_a_large_group_are_one_class(spark):
    # Made-up shingles, all texts sharing one sketch: 1, 50, 51 and 2 are a chain, each similar to the next only.
    chain = [[1000 * k + i if i < 8 * k and i >= 8 * (k - 1) else i for i in range(100)] for k in range(4)]
    for k in range(1, 4):
        chain[k][: 8 * (k - 1)] = chain[k - 1][: 8 * (k - 1)]
    runs = dict(zip((1, 50, 51, 2), chain)) | {i: list(range(10_000 * i, 10_000 * i + 100)) for i in range(3, 40)}
    rows = [(i, i, 100, [7], x) for i, x in runs.items()]
    table = spark.createDataFrame(rows, "id bigint, same bigint, size int, keys array<bigint>, runs array<int>")
    found = components(order_minhash.linked_texts(table), "a", "b").collect()
    assert {r.id: r.component_id for r in found} == dict.fromkeys((1, 2, 50, 51), 1)


def test_shards_are_even_and_gapless(spark, docs):
    rows = sharding.interleave(docs, "doc_id", "source", 3).collect()
    slots = sorted((r.shard, r.slot) for r in rows)
    assert len(rows) == 8 and sorted(s for s, _ in slots) == [0, 0, 0, 1, 1, 1, 2, 2]
    assert all(slot == [s for s in slots if s[0] == shard].index((shard, slot)) for shard, slot in slots)
    assert sharding.interleave(docs.limit(0), "doc_id", "source", 3).collect() == []


def test_packing_plan_uses_every_piece_once():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 65, 500), minlength=65)
    plan = packing.packing_plan(histogram, 64)
    used = np.zeros(65, dtype=int)
    for pattern, repeats in plan:
        assert sum(n * c for n, c in pattern.items()) <= 64
        for length, copies in pattern.items():
            used[length] += copies * repeats
    assert (used == histogram).all()
    # Plain best fit, one piece at a time from the longest on.
    rooms: list[int] = []
    for length in np.repeat(np.arange(65), histogram)[::-1].tolist():
        fits = [r for r in rooms if r >= length]
        rooms.append((min(fits) if fits else 64) - length)
        if fits:
            rooms.remove(min(fits))
    assert sum(r for _, r in plan) <= len(rooms)


def test_private_data_is_replaced(spark):
    # Made-up addresses and numbers.
    text = "Mail a.b@c.example.org or +1 (555) 010-9999; host 10.0.0.7, not 10.0.0.777; card 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (1, text, "x")], "doc_id bigint, text string, spans string")
    clean = [r.text for r in private_data.redacted(rows).orderBy("doc_id").collect()]
    assert clean == ["Mail [EMAIL] or [PHONE]; host [IP], not 10.0.0.777; card [CARD]."] * 2 + [None]


def test_phone_numbers_without_plus_are_found_by_context(spark):
    # Made-up numbers.
    texts = [f"Please call +1 (017) 555-{n} today." for n in range(7700, 7740)] + ["Please call (018) 555-1234 today.", "Size (018) 555-9999 mm."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = [r.text for r in private_data.redacted(rows).orderBy("doc_id").collect()]
    assert clean == ["Please call [PHONE] today."] * 41 + ["Size (018) 555-9999 mm."]


def test_other_forms_are_found_in_known_contexts_only(spark):
    # Made-up addresses and card numbers, each known form in a context of its kind.
    known = {"Write to %s for help.": "a{}@example.org", "Server %s is up.": "10.0.0.{}", "Paid with %s in full.": "4111 1111 1111 1111"}
    texts = [k % v.format(i) for k, v in known.items() for i in range(60)]
    texts += [f"Paid with {n} in full." for n in ("5500 0000 0000 0004", "3400 0000 0000 009", "3000 0000 0000 04", "6011 0000 0000 0004", "2223 0031 2200 3222")]
    texts += ["Paid with 378282246310005 in full.", "Paid with 5105105105105100 in full.", "Paid with 6011111111111117 in full.", "Paid with 3530111333300000 in full."]
    new = ["Write to joe at mail dot example dot org for help.", "Write to joe[at]mail.example.org for help.", "Server 10[.]0[.]7[.]9 is up.", "Paid with 4012.8888.8888.1881 in full."]
    plain = ["Write to people at work for help.", "She is good at maths.", "Version 10[.]0[.]7[.]8 of it.", "Paid with 4012.8888.8888.1882 in full."]
    rows = spark.createDataFrame(list(enumerate(texts + new + plain)), "doc_id bigint, text string")
    clean = [r.text for r in private_data.redacted(rows).orderBy("doc_id").collect()][len(texts) :]
    assert clean == ["Write to [EMAIL] for help."] * 2 + ["Server [IP] is up.", "Paid with [CARD] in full.", *plain]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((60, 8))
    x[20:40] = x[0] + 0.15 * rng.standard_normal((20, 8))
    rows = [(i, [float(c) for c in v], i % 2) for i, v in enumerate(x)]
    rows += [(60, rows[0][1], 0), (61, None, 0), (62, [0.0] * 8, 0), (63, [float("nan")] * 8, 1), (64, rows[0][1], None)]
    found = {r.vec_id: r for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == 65
    for i, v, label in rows:
        near = 0
        if label is not None and v is not None and 0 < np.linalg.norm(v) < np.inf:
            for j, w, other in rows:
                if j != i and other == label and w is not None and np.linalg.norm(w) > 0:
                    near += np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
        assert found[i].n_links == near, i


def test_vector_links_of_a_large_label_match_brute_force(spark):
    # Pairs close to the limit, and chains whose ends are linked only through later vectors.
    rng = np.random.default_rng(5)
    x = rng.standard_normal((12_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for step in (1, 2):
        x[step * 4_000 : (step + 1) * 4_000] = x[(step - 1) * 4_000 : step * 4_000] + 0.045 * rng.standard_normal((4_000, 64))
    x = x[rng.permutation(len(x))]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    group = np.arange(len(x))
    near = [np.flatnonzero(row >= 0.93) for low in range(0, len(x), 1_000) for row in x[low : low + 1_000] @ x.T]
    for _ in range(8):
        group = np.array([group[n].min() for n in near])
    links = np.array([len(n) - 1 for n in near])
    assert links.max() >= 2
    rows = pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": x.tolist(), "label": 0})
    found = vector_links.vector_links(spark.createDataFrame(rows)).toPandas().sort_values("vec_id")
    assert (found["n_links"].to_numpy() == links).all()
    assert (found["component_id"].to_numpy() == group).all()


def test_tree_marginals_match_enumeration():
    parents, unary, pair = [-1, 0, 0, 1], np.array([0.3, -1.0, 0.7, 0.2]), np.array([[0.5, -0.2], [-0.4, 0.9]])
    total, content = 0.0, np.zeros(4)
    for states in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(u for u, s in zip(unary, states) if s) + sum(pair[states[p], states[i]] for i, p in enumerate(parents) if i))
        total, content = total + weight, content + weight * np.array(states)
    assert np.allclose(marginals(parents, unary, pair)[0], content / total)


def test_page_text_of_an_unseen_layout():
    model = ContentModel(labelled_layouts(["Plain words of a story, told in order. And so on it goes. " * 8]))
    page = "<div class=menu><a>Home</a></div><div class=post><p>One &amp; two<br>three.</p><p>A long tale. " + "It went on. " * 20
    text = model.main_text(page + "</p></div><div class=footer>(c)</div><script>x<p>y</p></script>")
    assert text.startswith("One & two three.\n\nA long tale.") and "Home" not in text and "(c)" not in text
    assert model.main_text("") == ""


@pytest.mark.parametrize("start", ["<html><head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title>", "<svg/>", "<iframe src=x />", "<a id=top />"])
def test_page_text_after_elements_without_end_tag(start):
    model = ContentModel(labelled_layouts(["Plain words of a story, told in order. And so on it goes. " * 8]))
    story = "<div class=post><p>A long tale. " + "It went on. " * 20 + "</p></div>"
    assert model.main_text(start + story) == model.main_text(story) != ""
