"""Near-duplicate documents by Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with its occurrence
number. A sketch samples the three smallest shingles under one hash function and keeps
them in text order, so texts share it when they are close in edit distance, not only in
vocabulary. Texts that share a sketch are candidates; where a common passage brings many of
them together, those that don't share a rare shingle as well are ruled out. Candidates are
linked when an alignment of their shingle sequences, kept to a band around the diagonal,
matches at least 0.8 of all their shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.llm.batches import bound_batches, joined_bytes, text_slices
from tessera.llm.components import components
from tessera.llm.picking import part_by_keys
from tessera.sources.tables import read_parquet, read_table, write_parquet

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
SAMPLED = 3
# Texts compared with the same text in one task.
COMPARED = 1_000

# White space, punctuation and symbols in ASCII separate words; all other bytes belong to them.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)

_SEEDS = np.arange(1, SKETCHES + 1, dtype=np.uint64) * _MIX


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every lower-cased word of the texts in order, and the number of words in each."""
    data, starts = joined_bytes(pc.utf8_lower(texts))
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = starts[starts < len(data)]
    first[cut] = inside[cut]
    begin = np.flatnonzero(first)
    counts = np.diff(np.append(np.searchsorted(begin, starts), len(begin)))
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), counts
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data)))) if begin[0] == 0 else None
    if place is None:
        data, inside, begin = data[begin[0] :], inside[begin[0] :], begin - begin[0]
        place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    power = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    return _mixed(np.add.reduceat(np.where(inside, (data + np.uint64(1)) * power[place], np.uint64(0)), begin)), counts


def shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled hashes of all five-word runs, and how many each text has.

    A text of one to four words is one shorter shingle; one without words has none.
    """
    padded = np.where(counts > 0, np.maximum(counts, WORDS), 0)
    line = np.zeros(int(padded.sum()) + WORDS, dtype=np.uint64)
    shift = np.repeat(np.cumsum(padded) - padded - (np.cumsum(counts) - counts), counts)
    line[np.arange(len(words)) + shift] = words
    runs = line[: len(line) - WORDS].copy()
    for k in range(1, WORDS):
        runs = runs * _STEP + line[k : len(line) - WORDS + k]
    n = np.where(padded > 0, padded - WORDS + 1, 0)
    owner = np.repeat(np.arange(len(counts)), padded)
    inside = np.arange(len(runs)) - np.repeat(np.cumsum(padded) - padded, padded) < n[owner]
    runs, owner = _mixed(runs[inside]), owner[inside]
    order = np.lexsort((runs, owner))
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (runs[order[1:]] == runs[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    at = np.arange(len(runs))
    label = np.zeros(len(runs), dtype=np.uint64)
    label[order] = at - np.maximum.accumulate(np.where(again, 0, at))
    return _mixed(runs + label * _MIX), n


def sketches(labelled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` ordered samples per text that has shingles, one row each."""
    begin = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros((len(counts), SKETCHES), dtype=np.uint64)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(SKETCHES):
        ranks = (labelled ^ _SEEDS[k]) * np.uint64(0xFF51AFD7ED558CCD)
        ranks ^= ranks >> np.uint64(33)
        places = np.empty((SAMPLED, len(counts)), dtype=np.int64)
        for s in range(SAMPLED):
            hits = np.flatnonzero(ranks == np.minimum.reduceat(ranks, begin)[owner])
            places[s] = hits[np.searchsorted(owner[hits], np.arange(len(counts)))]
            ranks[places[s]] = top
        places.sort(axis=0)
        for row in places:
            out[:, k] = _mixed(out[:, k] * _STEP + labelled[row] + np.uint64(k))
    return out


def text_sketches(docs: DataFrame) -> DataFrame:
    """(id, same, size, keys, runs) for each row of (id, text).

    ``same`` is equal for texts with the same words in the same order; ``runs`` holds the
    labelled shingles as 32-bit hashes in text order. Texts without a word, NULL included,
    have an empty ``runs``.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(1)):
                ids = batch.column(0).slice(done, len(part))
                done += len(part)
                labelled, n = shingles(*word_hashes(pc.fill_null(part, "")))
                some = np.flatnonzero(n)
                keys = np.zeros((len(part), SKETCHES), dtype=np.uint64)
                same = np.zeros(len(part), dtype=np.uint64)
                if len(some):
                    keys[some] = sketches(labelled, n[some])
                    place = np.arange(len(labelled)) - np.repeat(np.cumsum(n) - n, n)
                    same[some] = np.add.reduceat(_mixed(labelled + place.astype(np.uint64) * _STEP), (np.cumsum(n) - n)[some])
                runs = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array((labelled >> np.uint64(32)).astype(np.uint32).view(np.int32))
                )
                flat = pa.array(keys.ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * SKETCHES, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(same.view(np.int64)), pa.array(n, pa.int32()), lists, runs], ["id", "same", "size", "keys", "runs"]
                )

    bound_batches(docs.sparkSession)
    fields = "id bigint, same bigint, size int, keys array<bigint>, runs array<int>"
    return docs.select(F.col("id").cast("bigint"), "text").mapInArrow(sketch, fields)


def alignment(a: np.ndarray, b: np.ndarray) -> float:
    """Matched shingles over all shingles of both texts, for the best alignment within the band.

    Labelled shingles occur once in a text, so the longest common subsequence is the
    longest run of matches that ascends in both. Texts as close as ``SIMILARITY`` never
    stray further from the diagonal than the band is wide.
    """
    _, i, j = np.intersect1d(a, b, return_indices=True)
    band = (1 - SIMILARITY) / (1 + SIMILARITY) * (len(a) + len(b)) + 1
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    tails: list[int] = []
    if len(j) and not (np.diff(j) > 0).all():
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
    matched = len(tails) or len(j)
    return matched / (len(a) + len(b) - matched)


def similarities(a: pa.Array, b: pa.Array) -> pa.Array:
    """``alignment`` of two columns of shingle hashes."""
    return pa.array([alignment(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)], pa.float64())


def _shingles_of(sketched: DataFrame, wanted: DataFrame, id_col: str) -> DataFrame:
    """(id, runs) of the texts whose ids are ``wanted``, and few others, so that a join shuffles no more lists than it needs."""
    return part_by_keys(sketched.select("id", "runs"), [F.col("id")], wanted, [F.col(id_col)])[0]


def _linked(pairs: DataFrame, sketched: DataFrame, path: str) -> DataFrame:
    """Those of the ``pairs`` (a, b) of ids whose texts are similar enough."""
    write_parquet(pairs.distinct(), path)
    pairs = read_parquet(pairs.sparkSession, path)
    # A text that very many are compared with is copied to several tasks.
    tasks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED).cast("int").alias("tasks"))
    copies = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")
    one = _shingles_of(sketched, pairs, "a").toDF("a", "runs_a").join(tasks, "a").select("a", "runs_a", copies)
    dealt = pairs.join(tasks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").cast("int").alias("task"))
    found = dealt.join(one, ["a", "task"]).join(_shingles_of(sketched, pairs, "b").toDF("b", "runs_b"), "b")
    return found.filter(F.arrow_udf(similarities, "double")("runs_a", "runs_b") >= SIMILARITY).select("a", "b").checkpoint()


def rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes that can be similar, from rows (id, size, class, runs).

    Put the shingles of all texts in one order, the rarest first. Two texts with so many in
    common that they reach ``SIMILARITY`` meet in it early: the first common shingle leaves both
    with at least as many as they must share. So a text needs to be looked up by its first
    shingles only, and a passage that many texts hold comes after what is their own. No similar
    pair is lost. Shingles that only one text holds are counted, but not stored.
    """
    must_share = SIMILARITY / (1 + SIMILARITY)
    # Only ids and shingles travel; sizes and classes join the few shingles that matter.
    held = texts.select("id", F.explode("runs").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    text = Window.partitionBy("id")
    left = F.count(F.lit(1)).over(text) - F.row_number().over(text.orderBy("texts", "shingle")) + 1
    early = held.join(shared, "shingle").select("shingle", "id", left.alias("left")).join(texts.select("id", "size", "class"), "id")
    early = early.filter(F.col("left") >= SIMILARITY * F.col("size") - 1e-3).checkpoint()
    # The smaller text of a pair has even more left.
    small = early.filter(F.col("left") >= 2 * must_share * F.col("size") - 1e-3)
    small = small.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("id", "size", "class", "left")))
    enough = F.least("left_a", "left") >= must_share * (F.col("size_a") + F.col("size")) - 1e-3
    pairs = small.join(early, "shingle").filter(F.expr("(size_a, id_a) < (size, id)") & (F.col("class_a") != F.col("class")) & enough)
    return pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b"))


def linked_texts(sketched: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Links (a, b) between texts of a stored sketch table that join all similar texts sharing a sketch.

    First the texts of every sketch are compared with the one there that shares sketches with
    most others, which joins the many copies of a text. Where a sketch still has texts of
    several classes, those that share a rare shingle are compared too. ``among`` holds the ids
    of the texts to link, if not all; the long lists of shingles stay in the stored table until
    a small table of ids picks some of them.
    """
    spark = sketched.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    base = workspace.run_dir(spark, "near_duplicate_pairs")
    keyed = sketched.filter("size > 0").select("id", "size", "keys")
    keyed = keyed if among is None else keyed.join(among, "id", "left_semi")
    keyed = keyed.select("id", "size", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keyed = keyed.join(shared, "key")
    met = keyed.groupBy("id").agg(F.sum("n").alias("met"))
    keyed = keyed.select("key", "id", "size").join(met, "id").checkpoint()
    first = keyed.groupBy("key").agg(F.min(F.struct(-F.col("met"), "id", "size")).alias("first"))
    keyed = keyed.select("key", "id", "size").join(first, "key")
    close = lambda a, b: F.least(a, b) >= SIMILARITY * F.greatest(a, b)
    met = keyed.filter((F.col("id") != F.col("first.id")) & close("size", "first.size"))
    links = _linked(met.select(F.col("first.id").alias("a"), F.col("id").alias("b")), sketched, f"{base}/first")
    classes = components(links, "a", "b").toDF("id", "class")
    classed = keyed.select("key", "id", "size").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    mixed = classed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    texts = classed.join(mixed, "key", "left_semi").select("id", "size", "class").distinct()
    write_parquet(texts, f"{base}/texts")
    texts = read_parquet(spark, f"{base}/texts")
    pairs = rare_pairs(texts.join(_shingles_of(sketched, texts, "id"), "id"))
    return links.union(_linked(pairs, sketched, f"{base}/rare"))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id) for every row: near-duplicates share the smallest id among them.

    Texts with the same words count as one text, whatever their number. Rows whose text is
    NULL or has no word are a class each. The sketches are stored once under the shared folder.
    """
    spark = docs.sparkSession
    path = f"{workspace.run_dir(spark, 'near_duplicates')}/sketches"
    write_parquet(text_sketches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), path)
    stored = read_parquet(spark, path)
    same = ["same", "size"]
    first = stored.filter("size > 0").groupBy(*same).agg(F.min("id").alias("first"))
    groups = components(linked_texts(stored, first.select(F.col("first").alias("id"))), "a", "b").toDF("first", "group")
    classed = first.join(groups, "first", "left").select(*same, F.coalesce("group", "first").alias("class_id"))
    known = stored.select("id", *same).join(classed, same, "left")
    return known.select("id", F.coalesce("class_id", "id").alias("class_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    classes = duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id.

    Rows with a NULL ``doc_id`` are all kept, as nothing tells them apart.
    """
    classes = duplicate_classes(docs).groupBy("id").agg(F.max(F.col("id") == F.col("class_id")).alias("kept"))
    path = f"{workspace.run_dir(docs.sparkSession, 'near_duplicates')}/removed"
    write_parquet(classes.filter("not kept").select(F.col("id").alias("doc_id")), path)
    removed = read_parquet(docs.sparkSession, path)
    # Most texts are no copies; they need no join and are not shuffled.
    some, others = part_by_keys(docs, [F.col("doc_id").cast("bigint")], removed, [F.col("doc_id")])
    return some.join(removed, "doc_id", "left_anti").unionByName(others)
