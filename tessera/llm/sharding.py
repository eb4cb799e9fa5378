"""Split a collection into shards that all have the mixture of the whole.

Rows are shuffled within their source by a seeded hash; a row's fractional rank is
its place there, plus a random part of one that all rows of the source have, divided by
the source's size. Sorted by fractional rank the sources interleave in proportion, so any
contiguous cut holds each source in the share it has overall, and small sources fall
anywhere instead of meeting in the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.ranking import BUCKET_BITS, hash_bucket, rank_within, seeded_order
from tessera.sources.tables import read_table


def interleave(df: DataFrame, id_col: str, source_col: str, shards: int, seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: shard sizes differ by one row at most.

    ``slot`` counts from 0 without gaps in each shard. Rows with a NULL source form a
    source of their own; repeated ids get a place each; an empty table gives no rows.
    Columns of ``df`` that are already named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(
        F.struct(*kept).alias("_row"), F.col(id_col).alias("_id"), F.struct(source_col).alias("_source")
    ).withColumn("_order", seeded_order(seed, "_id"))
    rows = rows.withColumn("_bucket", hash_bucket(F.col("_order")))
    ranked = rank_within(rows, ["_source"], "_bucket", ["_order", "_id"], "_rank", "_size")
    start = F.shiftrightunsigned(seeded_order(seed, "_source"), 31) / float(2**32)
    mixed = ranked.select("_row", "_id", "_order", ((F.col("_rank") + start) / F.col("_size")).alias("_fraction"))
    mixed = mixed.withColumn("_slice", F.floor(F.col("_fraction") * (1 << BUCKET_BITS)))
    placed = rank_within(mixed, [], "_slice", ["_fraction", "_order", "_id"], "_position", "_rows")
    placed = placed.withColumn("shard", F.expr(f"(_position * {int(shards)}L) div _rows"))
    first = F.expr(f"(shard * _rows + {int(shards) - 1}L) div {int(shards)}L")
    return placed.select(
        *(F.col("_row").getField(c).alias(c) for c in kept),
        F.col("shard").cast("int"),
        (F.col("_position") - first).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    ``size`` is the text's UTF-8 bytes plus 8 (NULL text: 8). The law is ``rows``:
    shard counts are at most one apart, so ``grown_shard`` is NULL.
    """
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleave(facts, "doc_id", "source", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
