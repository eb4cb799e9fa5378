"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir), works on all documents the stage before kept
and returns a DataFrame. ``run`` stores every stage's result before the next one reads it,
so a stage that fails can be run again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace
from tessera.llm.language import known_language
from tessera.llm.order_minhash import without_duplicates
from tessera.llm.packing import pack_documents, word_tokenizer
from tessera.llm.private_data import redacted
from tessera.llm.quality import good_documents
from tessera.sources.tables import read_parquet, read_table, write_parquet


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` keeps its value where it has one."""
    return known_language(docs)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that reach the quality threshold learned from the table ``labels``."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return without_duplicates(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 4096."""
    return pack_documents(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("quality ranking", keep_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("private data", redact_private_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs, base = read_table(spark, tables_dir, "documents"), workspace.run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        write_parquet(stage(spark, docs, tables_dir), f"{base}/{place}")
        docs = read_parquet(spark, f"{base}/{place}")
    return docs
