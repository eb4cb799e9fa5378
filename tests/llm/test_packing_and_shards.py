"""Packing against the tokenizer itself and plain best fit; shards against the mixture. Texts are made up for the tests."""

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing, sharding


@pytest.fixture(scope="module")
def definition():
    return packing.word_tokenizer()


def test_ids_equal_the_tokenizers(definition):
    plain = Tokenizer.from_str(definition)
    encoder = packing.WordEncoder(definition)
    draw = random.Random(9)
    parts = ["The", "don't", " ", "\n", "\x1c", "\x1f", "\u2028", "\x85", "É", "Σ", "42", "!?", "𝔘", "<|endoftext|>", "a"]
    for _ in range(3_000):
        text = "".join(draw.choices(parts, k=draw.randrange(9)))
        ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_words_are_encoded_together(definition, monkeypatch):
    encoder = packing.WordEncoder(definition)
    calls, encode_words = [], encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: (calls.append(sorted(words)), encode_words(words)))
    texts = ["Tree, house.", "", "the house's trée", "<|endoftext|> tree", "Tree"]
    plain = Tokenizer.from_str(definition)
    for _ in range(2):
        made = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode_all(texts)]
        assert made == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert calls == [sorted([",", ".", "'s", "house", "the", "tree", "trée"]), []]


def test_rare_words_do_not_fill_the_memory(definition):
    encoder = packing.WordEncoder(definition)
    tracemalloc.start()
    try:
        held = []
        for low in range(0, 300_000, 100_000):
            for i in range(low, low + 100_000, 10_000):
                encoder.encode(" ".join(f"{n:x}" for n in range(i, i + 10_000)))
            held.append(tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    assert held[2] - held[0] < 10_000_000


def test_every_piece_has_its_place(spark, definition):
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["tree", "house", "walks"], k=draw.choice([3, 700, 5_000]))) for _ in range(60)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(90, None, 1), (91, "", 1), (3, texts[3], 3), (None, "no id", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    made = packing.pack_documents(docs, definition, with_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in made:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, list(r.ids)))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
    for runs in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(runs))])
        assert [o for o, _ in sorted(runs)] == ends[:-1].tolist() and ends[-1] <= 4096
    plain = Tokenizer.from_str(definition)
    for key, text in [(0, texts[0]), (90, ""), (91, ""), (None, "no id")]:
        assert sum((ids for _, _, ids in sorted(pieces[key])), []) == [*plain.encode(text, add_special_tokens=False).ids, 1]
    assert len(pieces[3]) == 2 * len({p for p, _, _ in pieces[3]})
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_small_sources_fall_into_all_shards(spark):
    rows = spark.range(12_000).select("id", F.when(F.col("id") % 2 == 0, "large").otherwise(F.col("id").cast("string")).alias("source"))
    made = sharding.interleave(rows, "id", "source", 12).collect()
    sizes = Counter(r.shard for r in made)
    large = Counter(r.shard for r in made if r.source == "large")
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(0.44 < large[s] / sizes[s] < 0.56 for s in range(12))
