"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count and length. For every sample number
a word draws two gamma variates and one uniform one from its hash; they turn its weight
into a rank, and the word of lowest rank is the sample. Two texts draw the same sample
with a probability equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.sources.tables import read_parquet, read_table, write_parquet

SAMPLES = 32
AT_ONCE = 4


def _uniform(draw: Column, shift: int) -> Column:
    """A number between 0 and 1, ends excluded, from 16 bits of a hash."""
    return (F.shiftrightunsigned(draw, shift).bitwiseAND(F.lit(0xFFFF)) + 0.5) / 65536.0


def weighted_samples(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """(``keys``, samples) from rows (``keys``, term bigint, weight double), weights above 0.

    Each sample is a number that names the drawn term and the step its weight reached.
    Keys whose only term is NULL get NULL samples.
    """
    # A row draws a few samples at a time, which keeps the generated code small enough to be compiled.
    numbered = terms.withColumn("log_weight", F.ln("weight")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(samples // AT_ONCE - 1))).alias("part")
    )
    lowest = []
    for k in range(AT_ONCE):
        draw, more = F.xxhash64("term", "part", F.lit(k)), F.xxhash64("term", "part", F.lit(~k))
        # Minus the logarithm of a product of two uniform variates follows Gamma(2, 1).
        numbered = numbered.withColumns({
            f"r{k}": -F.ln(_uniform(draw, 0) * _uniform(draw, 16)),
            f"c{k}": F.ln(-F.ln(_uniform(draw, 32) * _uniform(draw, 48))),
            f"more{k}": more,
        })
        step = F.floor(F.col("log_weight") / F.col(f"r{k}") + _uniform(F.col(f"more{k}"), 0))
        numbered = numbered.withColumn(f"step{k}", step)
        rank = F.col(f"c{k}") - F.col(f"r{k}") * (F.col(f"step{k}") - _uniform(F.col(f"more{k}"), 0) + 1)
        name = (F.shiftrightunsigned(f"more{k}", 40) + F.col(f"step{k}") * 7919).bitwiseAND(F.lit(0xFFFFFF))
        # The rank in the upper bits decides; the name of the sample rides along below it.
        lowest.append(F.min(F.when(F.col("term").isNotNull(), F.shiftleft(((rank + 2048) * (1 << 20)).cast("bigint"), 24) + name)))
    drawn = numbered.groupBy(*keys, "part").agg(*(m.alias(f"_{k}") for k, m in enumerate(lowest)))
    names = F.array(*(F.col(f"_{k}").bitwiseAND(F.lit(0xFFFFFF)).cast("int") for k in range(AT_ONCE)))
    parts = drawn.select(*keys, F.when(F.col("_0").isNotNull(), F.struct("part", names.alias("names"))).alias("drawn"))
    whole = parts.groupBy(*keys).agg(F.sort_array(F.collect_list("drawn")).alias("drawn"))
    return whole.select(*keys, F.when(F.size("drawn") > 0, F.flatten(F.col("drawn.names"))).alias("samples"))


def word_weights(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(``keys``, term, weight) per distinct word; a word weighs its count times its squared length, 20 at most.

    The words of a text are sorted within its row, so equal ones form a run and counting
    needs no grouping. A text without a word has one row with a NULL term.
    """
    line = F.array_join(F.sort_array(F.split(text_col, r"\s+")), " ")
    runs = F.regexp_extract_all(line, F.lit(r"([^ ]++)(?: \1(?= |$))*+"), F.lit(0))
    counted = texts.select(*keys, F.explode_outer(runs).alias("run"))
    word = F.substring_index("run", " ", 1)
    n = (F.length("run") + 1) / (F.length(word) + 1)
    return counted.select(*keys, F.when(F.col("run").isNotNull(), F.xxhash64(word)).alias("term"), (n * F.pow(F.least(F.length(word), F.lit(20)), F.lit(2))).alias("weight"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprints; two texts without a word are alike, one without is unlike any other."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(F.col(a).isNull() & F.col(b).isNull(), 1.0).otherwise(F.coalesce(equal / F.size(a), F.lit(0.0)))


def as_text(samples: str) -> Column:
    """A fingerprint as hexadecimal text, empty for a text without a word."""
    return F.coalesce(F.concat_ws("", F.transform(samples, lambda s: F.lpad(F.hex(s), 6, "0"))), F.lit(""))


def neighbours(ids: DataFrame) -> DataFrame:
    """``ids`` (doc_id, n_chars) with the next id and the previous row's ``n_chars``, in a ring by ascending id.

    Ids are ordered within slices; the slices' ends are then joined up. Spark cuts the slices
    by a sample of the ids, so they are of like size however the ids are spread. They are stored
    once under the shared folder. Ids must be unique; rows without one are left out.
    """
    path = f"{workspace.run_dir(ids.sparkSession, 'neighbours')}/ids"
    write_parquet(ids.filter("doc_id is not null").repartitionByRange("doc_id").withColumn("slice", F.spark_partition_id()), path)
    cut = read_parquet(ids.sparkSession, path)
    order = Window.partitionBy("slice").orderBy("doc_id")
    ring = Window.partitionBy(F.lit(0)).orderBy("slice")
    whole = Window.partitionBy(F.lit(0))
    ends = cut.groupBy("slice").agg(F.min("doc_id").alias("first"), F.max_by("n_chars", "doc_id").alias("last_chars"))
    ends = ends.select(
        "slice",
        F.coalesce(F.lead("first").over(ring), F.min("first").over(whole)).alias("after"),
        F.coalesce(F.lag("last_chars").over(ring), F.max_by("last_chars", "slice").over(whole)).alias("before"),
    )
    near = cut.withColumns({"next_id": F.lead("doc_id").over(order), "chars_before": F.lag("n_chars").over(order)})
    return near.join(ends, "slice").select(
        "doc_id", F.coalesce("next_id", "after").alias("next_id"), F.coalesce("chars_before", "before").alias("chars_before")
    )


def with_edited_text(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, n_chars, text, edited) for columns (doc_id, text), NULL text as empty.

    The edited text has the last half of the characters replaced by the first as many of
    the next document by id; the last document is followed by the first.
    """
    filled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = neighbours(filled.select("doc_id", F.length("text").cast("bigint").alias("n_chars")))
    placed = filled.join(near, "doc_id")
    opening = F.expr("left(text, cast(chars_before div 2 as int))")
    openings = placed.select("next_id", "doc_id", opening.alias("opening"))
    sent = openings.join(near.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to")), "doc_id")
    n = F.length("text")
    return placed.join(sent.select(F.col("to").alias("doc_id"), "opening"), "doc_id").select(
        "doc_id",
        "next_id",
        n.cast("bigint").alias("n_chars"),
        "text",
        F.concat(F.expr("left(text, length(text) - length(text) div 2)"), "opening").alias("edited"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document's are.

    The fingerprints are stored once under the shared folder, as each is compared with the one before it.
    """
    rows = with_edited_text(read_table(spark, tables_dir, "documents"))
    facts = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    texts = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *facts, F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    path = f"{workspace.run_dir(spark, 'fingerprints')}/samples"
    write_parquet(weighted_samples(word_weights(texts, [*facts, "version"]), [*facts, "version"]), path)
    drawn = read_parquet(spark, path)
    own = drawn.filter("version = 0").withColumnRenamed("samples", "own")
    changed = drawn.filter("version = 1").select("doc_id", F.col("samples").alias("changed"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return own.join(changed, "doc_id").join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
