"""Language identification by prediction by partial matching (PPM).

For each language a variable-order context tree over bytes is counted once and then
frozen. A byte costs -log2 of its probability in the longest context seen in training
that predicts it; each longer context that was seen but does not predict it adds the
cost of an escape (method C: one escape count per distinct follower). The language
whose tree gives the text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import bound_batches, joined_bytes, text_slices
from tessera.llm.ranking import seeded_order
from tessera.sources.tables import read_table

ORDER = 4
SPACE = 0x20
BLOCK_BYTES = 1 << 18

# Digits, punctuation and control bytes say nothing about the language: all become one space.
_SYMBOL = np.full(256, SPACE, dtype=np.uint8)
for _b in [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]:
    _SYMBOL[_b] = _b
for _b in range(ord("A"), ord("Z") + 1):
    _SYMBOL[_b] = _b + 32


@dataclass(frozen=True)
class ContextTree:
    """One language's counts: per order the seen contexts and (context, byte) pairs, as sorted keys."""

    contexts: tuple[np.ndarray, ...]
    escape: tuple[np.ndarray, ...]
    pairs: tuple[np.ndarray, ...]
    cost: tuple[np.ndarray, ...]

    def code_length(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each gram (``ORDER`` context bytes, then the byte)."""
        bits = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            keys = grams[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
            at, found = _find(self.pairs[order], keys)
            bits[open_[found]] += self.cost[order][at[found]]
            open_, keys = open_[~found], keys[~found]
            at, seen = _find(self.contexts[order], keys >> np.uint64(8))
            bits[open_[seen]] += self.escape[order][at[seen]]
        bits[open_] += 8.0
        return bits


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), dtype=bool)


def symbols(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of concatenated texts with each run of other bytes as one space, and the new text starts."""
    mapped = _SYMBOL[data]
    keep = np.ones(len(mapped), dtype=bool)
    keep[1:] = (mapped[1:] != SPACE) | (mapped[:-1] != SPACE)
    keep[starts[starts < len(mapped)]] = True
    before = np.concatenate(([0], np.cumsum(keep)))
    return mapped[keep], before[starts]


def grams_of(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with its ``ORDER`` predecessors; before a text's start stand spaces."""
    grams = text.astype(np.uint64)
    for back in range(1, ORDER + 1):
        earlier = np.full(len(text), SPACE, dtype=np.uint64)
        earlier[back:] = text[:-back] if len(text) > back else []
        for near in range(back):
            at = starts + near
            earlier[at[(at >= 0) & (at < len(text))]] = SPACE
        grams |= earlier << np.uint64(8 * back)
    return grams


def count_tree(texts: list[bytes]) -> ContextTree:
    """The frozen context tree of one language's training texts."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    grams = grams_of(*symbols(data, starts))
    contexts, escape, pairs, cost = [], [], [], []
    for order in range(ORDER + 1):
        pair, n = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True)
        context, first, followers = np.unique(pair >> np.uint64(8), return_index=True, return_counts=True)
        total = np.add.reduceat(n, first) + followers
        contexts.append(context)
        escape.append(np.log2(total / followers))
        pairs.append(pair)
        cost.append(np.log2(np.repeat(total, followers) / n))
    return ContextTree(tuple(contexts), tuple(escape), tuple(pairs), tuple(cost))


class LanguageModel:
    """Frozen trees of all languages, with the code lengths of every gram seen in training tabulated.

    The table is a hash table probed once per byte for all languages together; bytes
    whose gram is not in it are priced by the trees. Its size is bounded by the
    training sample.
    """

    def __init__(self, texts: dict[str, list[bytes]]):
        self.languages = sorted(texts)
        self.trees = [count_tree(texts[name]) for name in self.languages]
        if not self.trees:
            return
        grams = np.unique(np.concatenate([t.pairs[ORDER] for t in self.trees]))
        self.bits = max(10, int(4 * len(grams)).bit_length())
        # One gram per slot, the likelier one where two meet; the others are left to the trees.
        likely = np.min([t.code_length(grams) for t in self.trees], axis=0)
        grams = grams[np.argsort(-likely, kind="stable")]
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.keys[self._slot(grams)] = grams
        held = grams[self.keys[self._slot(grams)] == grams]
        self.table = np.zeros((1 << self.bits, len(self.trees)), dtype=np.float32)
        self.table[self._slot(held)] = np.stack([t.code_length(held) for t in self.trees], axis=1)

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        slot = self._slot(grams)
        bits = self.table[slot]
        unseen = np.flatnonzero(self.keys[slot] != grams)
        if len(unseen):
            kinds, where = np.unique(grams[unseen], return_inverse=True)
            bits[unseen] = np.stack([t.code_length(kinds) for t in self.trees], axis=1)[where]
        return bits

    def code_lengths(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits of each whole text in each language; ``text`` and ``starts`` come from ``symbols``.

        Priced in blocks of bytes, so a very long text needs little more memory than its own bytes.
        """
        totals = np.zeros((len(starts), len(self.trees)))
        ends = np.append(starts[1:], len(text))
        for low in range(0, len(text), BLOCK_BYTES):
            high, context = min(low + BLOCK_BYTES, len(text)), max(0, low - ORDER)
            grams = grams_of(text[context:high], starts - context)[low - context :]
            sums = np.zeros((len(grams) + 1, len(self.trees)))
            np.cumsum(self._bits(grams), axis=0, dtype=float, out=sums[1:])
            totals += sums[np.clip(ends, low, high) - low] - sums[np.clip(starts, low, high) - low]
        return totals


def training_texts(
    labelled: DataFrame, per_language: int = 300, max_bytes: int = 20_000, seed: int = 5
) -> dict[str, list[bytes]]:
    """A bounded sample of whole texts per language, from columns (id, text, lang).

    At most ``per_language`` texts, taken in a seeded order; those of more than ``max_bytes``
    bytes come last, and only an excerpt of one is learned. Rows with a NULL text or language
    are left out.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    long = F.octet_length("text") > max_bytes
    keyed = usable.select("id", "lang", long.alias("_long"), seeded_order(seed, "id").alias("_order"))
    # Only rows with a low hash can be chosen: over twice as many as needed, whatever a language's size.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    low = F.col("_order") / float(2**63) * F.col("_rows") <= 2 * per_language + 100
    order = Window.partitionBy("lang").orderBy("_long", "_order", "id")
    chosen = keyed.join(sizes, "lang").filter(low).withColumn("_place", F.row_number().over(order))
    chosen = chosen.filter(F.col("_place") <= per_language).select("id", "lang")
    excerpt = F.when(long, F.left("text", F.lit(max_bytes // 4))).otherwise(F.col("text"))
    texts: dict[str, list[bytes]] = {}
    for row in usable.select("id", excerpt.alias("text")).join(F.broadcast(chosen), "id").orderBy("id").collect():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return texts


def identify(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """A struct (lang, score) for a text column.

    ``score`` is the language's probability given the code lengths, all languages being
    equally likely before. Texts that are NULL or have no letter, and every text when
    there was nothing to learn from, get ``und`` with score 0.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    names = pa.array([*model.languages, "und"])

    def best(texts: pa.Array) -> pa.Array:
        lower = pc.utf8_lower(pc.fill_null(texts, ""))
        bits = shared.value.code_lengths(*symbols(*joined_bytes(lower)))
        score = 1.0 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        known = pc.match_substring_regex(lower, r"\pL").to_numpy(zero_copy_only=False)
        lang = names.take(pa.array(np.where(known, bits.argmin(axis=1), len(names) - 1)))
        return pa.StructArray.from_arrays([lang, pa.array(np.where(known, score, 0.0))], ["lang", "score"])

    @F.arrow_udf("struct<lang: string, score: double>")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([best(part) for part in text_slices(batch)])

    if not model.languages:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    # Otherwise Spark would price every text twice where a query filters by the result and returns it.
    return column.asNondeterministic()(text)


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def language_model(docs: DataFrame) -> LanguageModel:
    """The model learned from the documents that are not held out (crc32 of the id, modulo 3, is 1)."""
    rows = docs.filter(~_held_out("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang")
    return LanguageModel(training_texts(rows))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from its text alone."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        identify(spark, language_model(docs), "text").alias("_found"),
    )
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


def known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language could be told; those without a letter (``und``) go.

    A NULL ``lang`` becomes the predicted one; other values stay.
    """
    found = identify(docs.sparkSession, language_model(docs), "text")
    told = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).filter("found.lang != 'und'")
    whole = {c: F.col("doc").getField(c) for c in docs.columns}
    return told.select(*(x.alias(c) for c, x in (whole | {"lang": F.coalesce(whole["lang"], F.col("found.lang"))}).items()))
