"""Unigram pieces against the SentencePiece library, and exact round trips."""

import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm.unigram import Unigram, encode_texts, piece_model

# Made-up texts with runs of spaces, several scripts, and characters that have no piece.
TEXTS = [
    "",
    " ",
    "The cat sat.",
    "  two  spaces   here ",
    "line\nbreak\ttab",
    "été, Straße, niño",
    "\U0001f600 rare கா �",
    "x" * 300,
    "aaaa bbbb aaaa",
]


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift += 7
        at += 1
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes, at: int, end: int):
    """(field number, start, end) of the values in one message of a model file."""
    while at < end:
        key, at = _varint(data, at)
        if key & 7 == 0:
            stop = _varint(data, at)[1]
        elif key & 7 == 5:
            stop = at + 4
        else:
            size, at = _varint(data, at)
            stop = at + size
        yield key >> 3, at, stop
        at = stop


def _as_unigram(model: bytes, scores: list[float]) -> bytes:
    """The same model file with other scores and its type set to unigram.

    Pieces are field 1 of the file, with their score in field 2; the trainer's settings are
    field 2, with the type in field 3.
    """
    out, left = bytearray(model), iter(scores)
    for number, start, end in _fields(model, 0, len(model)):
        for inner, at, stop in _fields(model, start, end) if number in (1, 2) else ():
            if (number, inner) == (1, 2):
                out[at:stop] = struct.pack("<f", next(left))
            elif (number, inner) == (2, 3):
                out[at] = 1
    return bytes(out)


@pytest.fixture(scope="module")
def model():
    return piece_model()


def test_same_pieces_as_the_library(model):
    ours = Unigram(model)
    library = SentencePieceProcessor(model_proto=_as_unigram(model, ours.scores))
    for text, ids in zip(TEXTS, ours.encode_all(TEXTS)):
        own, other = np.frombuffer(ids, dtype=np.int32).tolist(), library.encode(text)
        # In a run of one letter the same pieces score the same in any order.
        assert own == other or (len(set(text)) == 1 and sorted(own) == sorted(other)), text


def test_best_of_all_cuts(model):
    ours = Unigram(model)
    ids = {p: i for i, p in enumerate(ours.pieces) if i not in ours.hidden and i not in ours.bytes_.values()}
    for word in ("▁the", "▁reading", "▁station", "▁Zebra", "ization"):
        cuts = [[]]
        for mask in range(1 << (len(word) - 1)):
            ends = [i + 1 for i in range(len(word) - 1) if mask >> i & 1] + [len(word)]
            pieces = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in ids for p in pieces):
                cuts.append([ids[p] for p in pieces])
        best = max(cuts[1:], key=lambda cut: sum(ours.scores[i] for i in cut))
        assert np.frombuffer(ours._best(word), dtype=np.int32).tolist() == best, word
    assert len(np.frombuffer(ours._best("▁the"), dtype=np.int32)) == 1


def test_words_together_as_one_by_one(model):
    ours = Unigram(model)
    words = sorted({w for t in TEXTS for w in ours.words.findall("▁" + t.replace(" ", "▁")) if len(w) < 60})
    assert ours._best_of_all([w.encode() for w in words]) == [ours._best(w) for w in words]


def test_round_trip_with_nulls_and_repeats(spark, model):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, "same", "same", "long " * 30_000])]
    docs = spark.createDataFrame([*rows, (99, None, "x")], "doc_id bigint, text string, ids string")
    out = {r["doc_id"]: r for r in encode_texts(docs, model).collect()}
    assert len(out) == len(rows) + 1
    assert out[99]["ids"] is None and out[99]["exact"] is None
    assert all(out[i]["exact"] and out[i]["n_ids"] == len(out[i]["ids"]) for i, _, _ in rows)


def test_empty_table(spark, model):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string"), model).collect() == []
