"""Personal data found by form and by context.

E-mail addresses, IP addresses, payment cards and phone numbers of the strict forms are
found first and always kept. They seed a bootstrap: the words next to them become
lexical patterns, a pattern is trusted as far as the strings it surrounds are trusted,
and a string as far as its patterns are. Loosely formed strings (a phone number without
its plus sign, an address with its signs spelled out or in brackets, a card number with
other separators) that trusted patterns surround are added.
All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.llm.picking import part_by_keys
from tessera.sources.tables import read_parquet, read_table, write_parquet

KINDS = ("email", "ip", "card", "phone")

# A run that can't start a match can't do so further on either, so each is tried once:
# at its first character, or where the match before ended (\G). Possessive quantifiers
# keep long runs linear.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| at | ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| dot | ?[(\[](?:dot|\.)[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:(?: dot | ?[(\[](?:dot|\.)[)\]] ?)[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:(?:[./_]| [-.] |  )[0-9]{4}){2}(?:[./_]| [-.] |  )[0-9]{2,7}(?![0-9])",
    "phone": r"(?<![0-9+(])\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{3,5}(?![0-9])",
}
# Cheap tests that a text can hold a match at all.
HINTS = {"email": "@", "phone": r"\+[0-9]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}"}
LOOSE_HINTS = {
    "email": r"(?:@| at |[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:\.| dot | ?[(\[])[A-Za-z0-9.]",
    "ip": r"[0-9](?: dot | ?[(\[](?:dot|\.)[)\]] ?)[0-9]",
    "card": r"[0-9]{4}(?:[./_]| [-.] |  )[0-9]{4}",
    "phone": r"[0-9]\)?[ .-][0-9]{2,4}[ .-][0-9]{3}",
}

ROUNDS = 3
SUPPORT = 5
CONFIDENCE = 0.9


def _valid(kind: str, value: Column) -> Column:
    """Whether a string of the strict form passes its kind's test."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def occurrences(texts: DataFrame, patterns: dict[str, str], hints: dict[str, str]) -> DataFrame:
    """(id, version, kind, start, end, value, left, right) for all leftmost matches in columns (id, version, text).

    Offsets count code points, ``end`` excluded; ``left`` and ``right`` are the nearest
    words within 40 characters. A match starts after all earlier matches and gaps.
    """
    found = []
    for kind, pattern in patterns.items():
        some = texts.filter(F.col("text").rlike(hints[kind]))
        gaps, values = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        # Only the ends of the gaps are looked at for words.
        gap = F.transform(gaps, lambda g: F.struct(F.length(g).alias("size"), F.right(g, F.lit(40)).alias("ending"), F.left(g, F.lit(40)).alias("opening")))
        rows = some.select("id", "version", gap.alias("gaps"), values.alias("values")).select(
            "id", "version", F.posexplode(F.arrays_zip("gaps", "values", F.slice("gaps", F.lit(2), F.size("gaps")).alias("after"))).alias("i", "x")
        ).filter("x.values is not null").distinct()
        before = Window.partitionBy("id", "version").orderBy("i")
        end = F.sum(F.col("x.gaps.size") + F.length("x.values")).over(before)
        found.append(
            rows.select("id", "version", F.lit(kind).alias("kind"), end.cast("bigint").alias("end"), F.col("x.values").alias("value"),
                        F.lower(F.regexp_extract("x.gaps.ending", r"(\p{L}+)[^\p{L}]*$", 1)).alias("left"),
                        F.lower(F.regexp_extract("x.after.opening", r"^[^\p{L}]*(\p{L}+)", 1)).alias("right"))
            .withColumn("start", F.col("end") - F.length("value"))
        )
    return reduce(DataFrame.union, found)


def trusted_values(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(kind, value) of loose strings that the contexts of strict ones vouch for.

    ``found`` has (kind, value, left, right, seed). A pattern is the word before a string of one
    kind, the word after it, or both together; its trust is the mean trust of the distinct strings it surrounds,
    seeds counting 1, with one doubtful string added. Patterns with fewer than ``SUPPORT``
    seeds aren't used. A string's trust is the mean of its patterns'.
    """
    before, after = (F.when(F.col(c) != "", F.concat(F.lit(sign), c)) for c, sign in (("left", "<"), ("right", ">")))
    sides = F.explode(F.array(before, after, F.concat(before, after)))
    edges = found.select("kind", "value", "seed", sides.alias("word")).filter("word is not null")
    edges = edges.groupBy("kind", "word", "value").agg(F.max("seed").alias("seed"))
    trust = edges.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = trust.groupBy("kind", "word").agg(
            (F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("pattern"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        patterns = patterns.filter(F.col("seeds") >= SUPPORT).select("kind", "word", "pattern")
        values = edges.join(patterns, ["kind", "word"]).groupBy("kind", "value").agg(F.avg("pattern").alias("mean"))
        trust = edges.join(values, ["kind", "value"], "left").select(
            "kind", "word", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("mean", F.lit(0.0))).alias("trust")
        )
    return trust.filter(~F.col("seed") & (F.col("trust") >= CONFIDENCE)).select("kind", "value").distinct()


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, kind, start, end, base) for every span found in the whole texts.

    ``version`` is a hash of the text, so rows that repeat an id with another text stay
    apart. NULL and empty texts have no spans. The matches are stored once under the
    shared folder, as the bootstrap reads them again and again.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    strict = occurrences(texts, STRICT, HINTS)
    passed = reduce(lambda a, b: a | b, ((F.col("kind") == k) & _valid(k, F.col("value")) for k in KINDS))
    loose = occurrences(texts, LOOSE, LOOSE_HINTS).withColumn("seed", F.lit(False))
    loose = loose.filter((F.col("kind") != "card") | _valid("card", F.col("value")))
    matches = strict.filter(passed).withColumn("seed", F.lit(True)).unionByName(loose)
    # A loose match that touches a strict one is a part of it, not another string in its
    # context: look at the nearest strict ones on either side.
    line = Window.partitionBy("id", "version").orderBy("start", F.desc("seed"))
    matches = matches.withColumns({
        "before": F.max(F.when(F.col("seed"), F.col("end"))).over(line.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.min(F.when(F.col("seed"), F.col("start"))).over(line.rowsBetween(1, Window.unboundedFollowing)),
    })
    free = (F.coalesce("before", "start") <= F.col("start")) & (F.coalesce("after", "end") >= F.col("end"))
    path = f"{workspace.run_dir(spark, 'private_data')}/matches"
    write_parquet(matches.filter(F.col("seed") | free).drop("before", "after"), path)
    found = read_parquet(spark, path)
    base = found.filter("seed").select("id", "version", "kind", "start", "end", F.lit(True).alias("base"))
    added = found.filter("not seed").join(trusted_values(found), ["kind", "value"], "left_semi")
    return base.union(added.select("id", "version", "kind", "start", "end", F.lit(False).alias("base")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", element(s), s["start"], s["end"])), ",")


def _count(spans: Column, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == rank))


def element(span: Column) -> Column:
    """The name of a span's kind, from its place in ``KINDS``."""
    return F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)


def spans_by_text(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans): the texts that hold spans, each with an array sorted by start, then kind."""
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct("start", place.alias("rank"), "end", "base")
    grouped = private_spans(docs).groupBy(F.col("id").alias("doc_id"), "version")
    return grouped.agg(F.sort_array(F.collect_list(span)).alias("spans"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds, their checksum, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", F.xxhash64("text").alias("version")).join(spans_by_text(docs), ["doc_id", "version"], "left")
    base = F.filter(F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:int,end:bigint,base:boolean>>")), lambda s: s["base"])
    rows = found.withColumn("strict", base)
    return rows.select(
        "doc_id",
        *(_count(F.col("strict"), i).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"),
    )


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans become one."""
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        text = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit("["), F.upper(element(span)), F.lit("]")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.otherwise(done["out"]).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    keyed = docs.withColumn("_version", F.xxhash64("text"))
    path = f"{workspace.run_dir(docs.sparkSession, 'private_data')}/spans"
    write_parquet(spans_by_text(docs).toDF("_doc_id", "_version_found", "_spans"), path)
    spans = read_parquet(docs.sparkSession, path)
    # Texts without spans stay as they are; they need no join and are not shuffled.
    some, others = part_by_keys(keyed, [F.col("doc_id"), F.col("_version")], spans, [F.col("_doc_id"), F.col("_version_found")])
    same = some["doc_id"].eqNullSafe(spans["_doc_id"]) & (some["_version"] == spans["_version_found"])
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", empty, replace, rest))
    return some.join(spans, same, "left").withColumn("text", clean).select(*docs.columns).union(others.select(*docs.columns))
