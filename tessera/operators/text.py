"""Term statistics of a corpus: tokens, word counts, term frequency, top terms and sketches.

Tokens are produced inside the JVM (``regexp_extract_all`` over the lower-cased
line) and counted with a grouped count, which combines within each task before
the shuffle, so a very common word costs one partial row per task.

Term frequency divides by the corpus's kept-token total, taken as a scalar
subquery over the same counts; Spark computes that total once and reuses the
counting shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import WORD_PATTERN, kept_tokens, tokens
from tessera.operators.topn import rank_within, top_n

# Words whose number of documents is sent to every task.
COMMON_WORDS = 100_000


def corpus_tokens(
    lines: DataFrame,
    min_word_length: int = 4,
    id_col: str = "line_id",
    text_col: str = "text",
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """One row per kept token: the line's id, its position among the line's kept tokens, the word."""
    exploded = lines.select(
        F.col(id_col),
        F.posexplode(kept_tokens(text_col, min_word_length, pattern)).alias("pos", "word"),
    )
    return exploded.select(
        F.col(id_col), (F.col("pos") + 1).cast("int").alias("position"), F.col("word")
    )


def kept_words(
    lines: DataFrame, min_word_length: int = 4, text_col: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """One row per kept token occurrence, in a single column ``word``.

    Every token is exploded and the length test is an ordinary row filter,
    which stays inside whole-stage code generation (an array ``filter`` with a
    lambda does not).
    """
    words = lines.select(F.explode(tokens(text_col, pattern)).alias("word"))
    return words.filter(F.length("word") >= F.lit(min_word_length))


def word_counts(lines: DataFrame, min_word_length: int = 4, text_col: str = "text") -> DataFrame:
    """Occurrences of each kept word over all lines."""
    return (
        kept_words(lines, min_word_length, text_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def with_term_frequency(counts: DataFrame) -> DataFrame:
    """Add ``tf = count / total``, the word's share of all kept tokens; no inverse document frequency."""
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("tf", F.col("count") / total)


def term_frequency(lines: DataFrame, min_word_length: int = 4, text_col: str = "text") -> DataFrame:
    """word, count and tf for every kept word."""
    return with_term_frequency(word_counts(lines, min_word_length, text_col))


def top_terms(
    lines: DataFrame, n: int = 10, min_word_length: int = 4, text_col: str = "text"
) -> DataFrame:
    """The ``n`` words with the highest tf, ties by word; no rows when ``n`` is 0 or less."""
    tf = term_frequency(lines, min_word_length, text_col)
    return top_n(tf, [F.desc("tf"), F.asc("word")], n)


def approx_vocabulary_size(
    lines: DataFrame, min_word_length: int = 4, text_col: str = "text", lg_config_k: int = 16
) -> DataFrame:
    """Estimated distinct kept words (HyperLogLog sketch) and the exact number of kept tokens.

    With ``lg_config_k = 16`` the sketch holds 64 KiB per task and its relative
    standard error is about 0.4%.
    """
    words = kept_words(lines, min_word_length, text_col)
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_top_terms(
    lines: DataFrame,
    n: int = 10,
    min_word_length: int = 4,
    text_col: str = "text",
    capacity: int = 10_000,
) -> DataFrame:
    """The ``n`` most frequent words estimated in one pass with bounded memory per task.

    Spark's frequent-items sketch tracks about ``capacity`` words. With N kept tokens in all,
    which are counted exactly, a count is off by at most ``3.5 * N / capacity``. ``tf = count / N``.
    """
    top = F.expr(f"approx_top_k(word, {max(int(n), 1)}, {int(capacity)})")
    found = kept_words(lines, min_word_length, text_col).select("word").agg(top.alias("top"), F.count(F.lit(1)).alias("_tokens"))
    rows = found.select("_tokens", F.inline("top").alias("word", "count"))
    return top_n(rows.select("word", "count", (F.col("count") / F.col("_tokens")).alias("tf")), [F.desc("count"), F.asc("word")], n)


def document_keywords(
    docs: DataFrame, n: int = 10, min_word_length: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``n`` words that set each document apart: (id, rank, word, count, tf, score).

    ``tf`` is the word's share of the document's kept tokens and ``score`` is
    ``tf * ln(N / df)``, with N the documents that hold a kept token and df those that hold
    the word. Ties go to the word first in order. Documents without a kept token have no row.

    All words of a document are brought to one task first, and stay there. Most of them are
    among the ``COMMON_WORDS``, whose ``df`` every task gets. Of those only a document's best
    ``n`` can matter; they and its rarer words alone travel to be scored.
    """
    # Words take many times more room as rows, so these partitions are not to be merged.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = docs.select(id_col, kept_tokens(text_col, min_word_length).alias("_words")).repartition(parts, id_col)
    words = words.select(id_col, F.size("_words").alias("_tokens"), F.explode("_words").alias("word"))
    counts = words.groupBy(id_col, "_tokens", "word").agg(F.count(F.lit(1)).alias("count"))
    known = counts.filter(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    total = words.agg(F.count_distinct(id_col)).scalar()
    common = top_n(known, [F.desc("_df"), F.asc("word")], COMMON_WORDS).withColumnRenamed("_df", "_common_df")
    tf = F.col("count") / F.col("_tokens")

    def score(df: str) -> Column:
        return tf * F.ln(total / F.col(df))

    place = F.row_number().over(Window.partitionBy(id_col, F.isnull("_common_df")).orderBy(F.desc(score("_common_df")), "word"))
    best = counts.join(F.broadcast(common), "word", "left").withColumn("_place", place)
    best = best.filter(F.isnull("_common_df") | (F.col("_place") <= n)).select(id_col, "_tokens", "word", "count")
    scored = best.join(known, "word").select(id_col, "word", "count", tf.alias("tf"), score("_df").alias("score"))
    ranked = rank_within(scored, [id_col], [F.desc("score"), F.asc("word")], n)
    return ranked.select(id_col, "rank", "word", "count", "tf", "score")
