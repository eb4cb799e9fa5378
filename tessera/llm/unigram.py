"""Encode texts into the pieces of a SentencePiece vocabulary and back.

A text is cut into the pieces whose scores add up to the most (Viterbi over a unigram
model). The pieces lie in a double-array trie, walked byte by byte from every position.
White space is written as a marker that begins the next word; characters without a piece
fall back to one piece per UTF-8 byte, so decoding gives the text back exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.batches import bound_batches, text_slices
from tessera.sources.tables import read_table

MARK = "▁"
UNKNOWN_PENALTY = 10.0
SHORT_WORD = 64  # bytes; longer words are cut one by one
WORDS_AT_ONCE = 16_384
KNOWN_WORDS = 400_000


class DoubleArray:
    """A trie in two arrays: from ``node`` a byte leads to ``base[node] + byte`` if ``owner`` there is ``node``."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.owner, self.value = array("i", [0]), array("i", [-1]), array("i", [-1])
        ordered = sorted(keys)
        free = 1
        todo = [(0, 0, len(ordered), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            if len(ordered[low]) == depth:
                self.value[node] = keys[ordered[low]]
                low += 1
            groups: list[tuple[int, int, int]] = []
            while low < high:
                byte, first = ordered[low][depth], low
                while low < high and ordered[low][depth] == byte:
                    low += 1
                groups.append((byte, first, low))
            if not groups:
                continue
            while free < len(self.owner) and self.owner[free] != -1:
                free += 1
            base = first_try = max(1, free - groups[0][0])
            while any(base + b < len(self.owner) and self.owner[base + b] != -1 for b, _, _ in groups):
                base += 1
            free += (base - first_try) // 2  # leave gaps that few nodes fit behind
            self.base[node] = base
            missing = base + 257 - len(self.owner)
            if missing > 0:
                for column, fill in ((self.base, 0), (self.owner, -1), (self.value, -1)):
                    column.extend([fill] * missing)
            for byte, first, last in groups:
                self.owner[base + byte] = node
                todo.append((base + byte, first, last, depth + 1))


class Unigram:
    """A vocabulary with one score per piece, as read from a SentencePiece model file."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.bytes_ = {int(self.pieces[i][1:-1], 16): i for i in ids if source.is_byte(i)}
        self.unknown = source.unk_id()
        self.hidden = {i for i in ids if source.is_control(i) or source.is_unknown(i)}
        plain = [i for i in ids if not (source.is_byte(i) or source.is_unused(i)) and i not in self.hidden]
        self.scores = [source.get_score(i) for i in ids]
        if all(self.scores[i] <= 0 and self.scores[i].is_integer() for i in plain):
            # A file of merges scores its pieces 0, -1, -2 and so on, by rank. Piece frequencies
            # fall about as one over the rank, which gives the log scores.
            self.scores = [-math.log(2 - s) for s in self.scores]
        self.lowest = min(self.scores[i] for i in plain) - UNKNOWN_PENALTY
        self.trie = DoubleArray({self.pieces[i].encode(): i for i in plain})
        # Where no piece has the marker after other characters, words can be cut alone.
        inner = any(MARK in self.pieces[i].lstrip(MARK) for i in plain)
        self.words = re.compile(".+" if inner else f"{MARK}+[^{MARK}]*|[^{MARK}]+", re.DOTALL)
        self.seen: dict[str, bytes] = {}
        self.columns = [np.array(x, dtype=np.int64) for x in (self.trie.base, self.trie.owner, self.trie.value)]
        self.score_of = np.array(self.scores)
        self.byte_ids = np.array([self.bytes_.get(b, self.unknown) for b in range(256)], dtype=np.int32)
        surface = [b"" if i in self.hidden else p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)]
        for byte, i in self.bytes_.items():
            surface[i] = bytes([byte])
        self.surface = surface

    def _best(self, text: str) -> bytes:
        """Ids of the best cut, as 32-bit numbers; of equal cuts the one with the longest last piece."""
        data = text.encode()
        end = len(data)
        base, owner, value, scores = self.trie.base, self.trie.owner, self.trie.value, self.scores
        best = [float("-inf")] * (end + 1)
        last: list[tuple[int, int]] = [(0, -1)] * (end + 1)
        best[0] = 0.0
        for start in range(end):
            so_far = best[start]
            if so_far == float("-inf"):
                continue
            lead = data[start]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            node, single = 0, False
            for at in range(start, end):
                step = base[node] + data[at]
                if base[node] == 0 or owner[step] != node:
                    break
                node = step
                if value[node] >= 0:
                    single |= at + 1 == start + width
                    if so_far + scores[value[node]] > best[at + 1]:
                        best[at + 1] = so_far + scores[value[node]]
                        last[at + 1] = (start, value[node])
            if not single and so_far + self.lowest > best[start + width]:
                best[start + width] = so_far + self.lowest
                last[start + width] = (start, -1)
        ids: list[int] = []
        while end:
            start, piece = last[end]
            if piece >= 0:
                ids.append(piece)
            elif self.bytes_:
                ids.extend(self.bytes_[b] for b in reversed(data[start:end]))
            else:
                ids.append(self.unknown)
            end = start
        return array("i", reversed(ids)).tobytes()

    def _best_of_all(self, words: list[bytes]) -> list[bytes]:
        """What ``_best`` gives for each of many short words, all moved along together."""
        base, owner, value = self.columns
        size = np.array([len(w) for w in words])
        width = int(size.max())
        inside = np.arange(width) < size[:, None]
        data = np.zeros((len(words), width), dtype=np.uint8)
        data[inside] = np.frombuffer(b"".join(words), dtype=np.uint8)
        best = np.full((len(words), width + 1), -np.inf)
        best[:, 0] = 0.0
        begin, piece = np.zeros(best.shape, dtype=np.int32), np.full(best.shape, -1, dtype=np.int32)

        def offer(row: np.ndarray, start: int, end: np.ndarray | int, ids: np.ndarray | int, score: np.ndarray | float) -> None:
            total = best[row, start] + score
            better = total > best[row, end]
            row, end, ids = row[better], np.broadcast_to(end, row.shape)[better], np.broadcast_to(ids, row.shape)[better]
            best[row, end], begin[row, end], piece[row, end] = total[better], start, ids

        for start in range(width):
            live = np.flatnonzero(best[:, start] > -np.inf)
            live = live[size[live] > start]
            lead = data[live, start]
            after = start + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(live), dtype=bool)
            at, node, end = np.arange(len(live)), np.zeros(len(live), dtype=np.int64), start
            while len(at):
                step = base[node] + data[live[at], end]
                on = (base[node] != 0) & (owner[step] == node)
                at, node, end = at[on], step[on], end + 1
                found = value[node] >= 0
                single[at[found & (after[at] == end)]] = True
                offer(live[at[found]], start, end, value[node[found]], self.score_of[value[node[found]]])
                more = size[live[at]] > end
                at, node = at[more], node[more]
            offer(live[~single], start, after[~single], -1, self.lowest)

        # Each id is put where its piece starts, so reading the rows gives the ids in order.
        ids = np.full(data.shape, -1, dtype=np.int32)
        row, end = np.arange(len(words)), size
        while len(row):
            start, chosen = begin[row, end], piece[row, end]
            ids[row, start] = chosen
            for k in range(4 if self.bytes_ else 1):
                spelled = (chosen < 0) & (start + k < end)
                ids[row[spelled], start[spelled] + k] = self.byte_ids[data[row[spelled], start[spelled] + k]] if self.bytes_ else self.unknown
            row, end = row[start > 0], start[start > 0]
        flat, last = ids[ids >= 0].tobytes(), 4 * np.cumsum((ids >= 0).sum(axis=1))
        return [flat[low:high] for low, high in zip([0, *last[:-1].tolist()], last.tolist())]

    def _learn(self, words: set[str]) -> None:
        """Make sure that ``seen`` holds the ids of all these words but the long ones."""
        new = words - self.seen.keys()
        if len(self.seen) + len(new) > KNOWN_WORDS:
            self.seen.clear()
            new = words
        coded = sorted(((w.encode(), w) for w in new if len(w.encode()) < SHORT_WORD), key=lambda pair: len(pair[0]))
        for low in range(0, len(coded), WORDS_AT_ONCE):
            part = coded[low : low + WORDS_AT_ONCE]
            self.seen.update(zip([w for _, w in part], self._best_of_all([data for data, _ in part])))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as 32-bit numbers; the empty text has none."""
        split = [self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self._learn(set().union(*split))
        known = self.seen.get
        return [b"".join([known(w) or self._best(w) for w in words]) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that stands before the first word."""
        surface = self.surface
        return b"".join([surface[i] for i in ids.tolist()]).decode(errors="replace").removeprefix(" ")


_models: dict[bytes, Unigram] = {}


def _unigram(model: bytes) -> Unigram:
    """One model per worker process, kept between tasks with the words it has seen."""
    if model not in _models:
        _models.clear()
        _models[model] = Unigram(model)
    return _models[model]


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, n_ids, exact) for every whole text in columns (doc_id, text).

    ``exact`` tells whether decoding the ids gives the text back; it is false only for
    texts that hold the marker character itself, which decodes to a space. NULL text has
    NULL ids, no count and a NULL ``exact``; empty text has an empty list. ``model`` is
    the content of a SentencePiece model file.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram = _unigram(shared.value)
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(1)):
                texts = part.to_pylist()
                coded = unigram.encode_all([t or "" for t in texts])
                ids = [None if t is None else np.frombuffer(i, dtype=np.int32) for t, i in zip(texts, coded)]
                exact = [None if t is None else unigram.decode(i) == t for t, i in zip(texts, ids)]
                size = pa.array([None if i is None else len(i) for i in ids], pa.int64())
                columns = [batch.column(0).slice(done, len(part)), pa.array(ids, pa.list_(pa.int32())), size, pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_ids", "exact"])
                done += len(part)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encoded, "doc_id bigint, ids array<int>, n_ids bigint, exact boolean"
    )


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, checked by decoding them again."""
    return encode_texts(read_table(spark, tables_dir, "documents"), piece_model(tokenizer_dir))
