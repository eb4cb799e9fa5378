"""Pack tokenized documents into training sequences of a fixed capacity.

Documents longer than the capacity are cut; the pieces are then packed by length
alone. Patterns of a few lengths that nearly fill a sequence are enumerated, and
non-negative least squares fits how often to use each so that together they use up the
histogram of lengths. The counts are rounded down; what is left over is packed
best-fit, whole runs of equal sequences at a time. Only the histogram, one count per
length, and the plan made from it pass through the driver.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tessera import workspace
from tessera.llm.batches import bound_batches, text_slices
from tessera.llm.ranking import hash_bucket, rank_within, seeded_order
from tessera.sources.tables import read_parquet, read_table, write_parquet

CAPACITY = 4096
END_OF_DOCUMENT = 1
# How much of the fitted pattern counts is used.
SHARES = (1.0, 0.75, 0.5, 0.25)
# Python splits words at these control characters, the tokenizer doesn't.
SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]
# A worker process forgets encodings not used lately once it has so many new ones; rare words would otherwise fill its memory.
CACHED_STRINGS = 80_000
# Text whose new words are encoded together.
SLICE_BYTES = 1 << 18
PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordEncoder:
    """The ids of whole texts under a word-level BPE tokenizer file, frequent words encoded once.

    Such a tokenizer lower-cases, drops white space and encodes every word alone, so the
    ids of a text are those of its words in order. New words go through the tokenizer's model
    together; the last token of each is marked, which tells their ids apart. Texts that hold one
    of the file's special tokens, and files of another make, go through the tokenizer as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        steps = [s["type"] for s in (parts.get("normalizer") or {}).get("normalizers", [])]
        split = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
        suffix = parts["model"].get("end_of_word_suffix")
        self.by_word = (
            steps == ["NFC", "Replace", "Lowercase"]
            and [s["type"] for s in split] == ["Split", "ByteLevel"]
            and split[0]["behavior"] == "Removed"
            and bool(suffix)
        )
        self.unsplit = [t["content"] for t in parts["added_tokens"]] + SEPARATORS
        if self.by_word:
            self.pattern = regex.compile(split[0]["pattern"]["Regex"])
            letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
            others = [b for b in range(256) if b not in set(letters)]
            self.byte_names = {b: b for b in letters} | {b: 256 + i for i, b in enumerate(others)}
            self.words = Tokenizer(self.tokenizer.model)
            self.words.pre_tokenizer = CharDelimiterSplit(" ")
            vocabulary = parts["model"]["vocab"]
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            # Ids by word or chunk of text: those used lately, and those used before them.
            self.recent: dict[str, bytes] = {}
            self.before: dict[str, bytes] = {}

    def _unknown(self, strings: set[str]) -> set[str]:
        """The ``strings`` without ids yet; those of the others are in ``recent`` afterwards."""
        new = strings.difference(self.recent)
        known = {s: self.before[s] for s in new if s in self.before}
        self.recent.update(known)
        return new.difference(known)

    def _learn(self, chunks: set[str]) -> None:
        """Have the ids of all ``chunks`` of text in ``recent``."""
        if len(self.recent) >= CACHED_STRINGS:
            self.before, self.recent = self.recent, {}
        new = self._unknown(chunks)
        words = set(filter(str.isalpha, new))
        mixed = new - words
        parts = [(c[:-1], c[-1]) if c[-1] in ".," and c[:-1].isalpha() else self.pattern.findall(c) for c in mixed]
        words |= self._unknown(set(chain.from_iterable(parts)))
        self._encode_words(list(words))
        known = self.recent.__getitem__
        self.recent.update(zip(mixed, [b"".join(map(known, p)) for p in parts]))

    def _encode_words(self, words: list[str]) -> None:
        named = " ".join([w if w.isascii() else w.encode().decode("latin-1").translate(self.byte_names) for w in words])
        ids = np.array(self.words.encode_batch_fast([named], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        data = ids.tobytes()
        self.recent.update(zip(words, [data[low:high] for low, high in zip([0, *ends], ends)], strict=True))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit numbers."""
        chunks: list[list[str] | None] = []
        for text in texts:
            if not self.by_word or any(s in text for s in self.unsplit):
                chunks.append(None)
                continue
            # Lower-casing letter by letter, as the tokenizer does, has no final form of sigma.
            plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
            chunks.append(plain.lower().split())
        if self.by_word:
            self._learn(set().union(*filter(None, chunks)))
        return [self._encode_whole(t) if c is None else b"".join(map(self.recent.__getitem__, c)) for t, c in zip(texts, chunks)]

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks with the words it has seen."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every whole document in columns (doc_id, text).

    A document is its ids followed by ``END_OF_DOCUMENT``; NULL text counts as empty, so
    each document has a piece. ``tokenizer_json`` is the content of a tokenizer file.
    With ``with_ids`` the pieces carry their ids.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            slices = (encoder.encode_all([t or "" for t in part.to_pylist()]) for part in text_slices(batch.column(1), SLICE_BYTES))
            for doc_id, encoded in zip(batch.column(0), chain.from_iterable(slices)):
                data = encoded + end
                for piece, low in enumerate(range(0, len(data), step)):
                    ids = data[low : low + step]
                    values = (doc_id.as_py(), piece, low // 4, len(ids) // 4, zlib.crc32(ids))
                    for column, value in zip(columns.values(), values):
                        column.append(value)
                    if with_ids:
                        columns["ids"].append(np.frombuffer(ids, dtype="<i4"))
            arrays = [pa.array(columns[n], t) for n, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if with_ids:
                arrays.append(pa.array(columns["ids"], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, list(columns)[: len(arrays)])

    fields = PIECE_FIELDS + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, fields)


def length_patterns(lengths: np.ndarray, capacity: int, tries: int = 6) -> list[tuple[int, ...]]:
    """Combinations of two to four of the sorted ``lengths`` that leave little of ``capacity``."""
    def largest(room: int) -> int:
        at = int(np.searchsorted(lengths, room, side="right"))
        return int(lengths[at - 1]) if at else 0

    found = {(int(n),) for n in lengths if n == capacity}
    for first in lengths[::-1]:
        room = capacity - int(first)
        fits = lengths[: int(np.searchsorted(lengths, room, side="right"))]
        if not len(fits):
            continue
        found.add(tuple(sorted((int(first), largest(room)), reverse=True)))
        for second in fits[np.linspace(0, len(fits) - 1, tries).astype(int)]:
            pattern, rest = [int(first), int(second)], room - int(second)
            while len(pattern) < 4 and (more := largest(rest if len(pattern) == 3 else (rest + 1) // 2 or rest)):
                pattern.append(more)
                rest -= more
            found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(p for p in found if sum(p) >= capacity - capacity // 1024)


def repeat_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats of the patterns that fit the histogram of lengths in least squares.

    Projected gradient steps with momentum on the sparse system.
    """
    row = np.array([n for p in patterns for n in p], dtype=np.int64)
    col = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    use = np.bincount(row, minlength=len(histogram))
    rate = 1.0 / (use[row].max() * max(map(len, patterns)))
    counts, ahead, t = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(steps):
        gap = np.bincount(row, ahead[col], len(histogram)) - histogram
        new = np.maximum(ahead - rate * np.bincount(col, gap[row], len(patterns)), 0.0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        counts, ahead, t = new, new + (t - 1) / t_new * (new - counts), t_new
    return counts


def packing_plan(histogram: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Sequences to make from ``histogram[length]`` pieces: ({length: copies}, repeats) entries.

    Every piece is used exactly once. The number of entries depends on the distinct
    lengths, not on the number of pieces. The fitted counts are rounded down; as rounding can
    leave pieces that go badly together, several shares of them are tried.
    """
    patterns = length_patterns(np.flatnonzero(histogram), capacity)
    counts = repeat_counts(patterns, histogram.astype(float)) if patterns else np.zeros(0)
    plans = [_filled(histogram, capacity, patterns, np.floor(share * counts + 1e-6).astype(np.int64)) for share in SHARES]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _filled(
    histogram: np.ndarray, capacity: int, patterns: list[tuple[int, ...]], counts: np.ndarray
) -> list[tuple[dict[int, int], int]]:
    """A plan that uses ``patterns`` as often as ``counts`` say, then best fit for what is left."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[dict[int, int], int]] = []

    def take(pattern: dict[int, int], repeats: int) -> None:
        plan.append((pattern, repeats))
        for length, copies in pattern.items():
            left[length] -= copies * repeats

    for k in np.argsort(-counts, kind="stable"):
        pattern = {n: patterns[k].count(n) for n in dict.fromkeys(patterns[k])}
        repeats = min(counts[k], *(left[n] // c for n, c in pattern.items()))
        if repeats > 0:
            take(pattern, int(repeats))
    lengths = np.flatnonzero(left)
    while len(lengths):
        room, pattern = capacity, {}
        at = len(lengths)
        while room and (at := min(at, int(np.searchsorted(lengths, room, side="right")))):
            length = int(lengths[at - 1])
            copies = int(min(room // length, left[length]))
            # A first piece comes once: runs of equal sequences then spread the small ones over all.
            copies = 1 if not pattern else copies
            pattern[length] = pattern.get(length, 0) + copies
            room -= length * copies
            at -= 1
        take(pattern, int(min(left[n] // c for n, c in pattern.items())))
        lengths = lengths[left[lengths] > 0]
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length, by (length, first rank): where the run goes."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in pattern.items():
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, copies, offset))
            used[length] = rank + copies * repeats
            offset += length * copies
        sequence += repeats
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "copies", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any table with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Offsets count tokens from 0 without gaps in each sequence. ``pieces`` is read twice,
    so it should be a stored table. Columns already named so are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_plan(histogram, capacity)))
    order = seeded_order(29, *(c for c in kept if c in ("doc_id", "piece")))
    keyed = pieces.select(F.struct(*kept).alias("_row"), "length", order.alias("_order"))
    keyed = keyed.withColumn("_bucket", hash_bucket(F.col("_order")))
    ranked = rank_within(keyed, ["length"], "_bucket", ["_order"], "_rank", "_n")

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs = places.value
        n, r = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        # Lengths are small and ranks below 2**48, so one number orders both.
        at = np.searchsorted((runs["length"] << 48) + runs["rank"], (n << 48) + r, side="right") - 1
        turn, copy = np.divmod(r - runs["rank"][at], runs["copies"][at])
        return pa.StructArray.from_arrays(
            [pa.array(runs["sequence"][at] + turn), pa.array(runs["offset"][at] + copy * n)], ["sequence_id", "offset"]
        )

    placed = ranked.select("_row", place("length", "_rank").alias("_place"))
    return placed.select(*(F.col("_row").getField(c).alias(c) for c in kept), "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack whole documents; the pieces are stored once under the shared folder."""
    spark = docs.sparkSession
    path = f"{workspace.run_dir(spark, 'packing')}/pieces"
    write_parquet(token_pieces(docs, tokenizer_json, with_ids=with_ids), path)
    return pack(read_parquet(spark, path))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(tokenizer_dir))


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The word-level BPE definition in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
