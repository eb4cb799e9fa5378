"""The text job: read a corpus, compute the top terms, save them as CSV or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace
from tessera.operators import text
from tessera.sources import csv as csv_source
from tessera.sources.tables import read_table, write_parquet
from tessera.sources.text import read_corpus

CORPUS = "corpus_lines"


def run_term_report(
    spark: SparkSession,
    input_path: str,
    *,
    top: int = 10,
    min_length: int = 4,
    output: str | None = None,
    fmt: str = "csv",
    input_format: str = "text",
) -> DataFrame:
    """Top terms of the corpus at ``input_path``; written to the new folder ``output`` in one file if any exist.

    ``fmt`` is ``csv`` (with a header line) or ``parquet``. The small result is
    checkpointed to the shared folder, so the corpus is scanned once even though
    the result is both tested for rows and written.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unknown output format {fmt!r}; use 'csv' or 'parquet'")
    lines = read_corpus(spark, input_path, input_format)
    result = text.top_terms(lines, top, min_length)
    if output:
        workspace.ensure_checkpoint_dir(spark)
        result = result.checkpoint()
        if not result.isEmpty():
            if fmt == "csv":
                csv_source.write_csv(result, output, single_file=True)
            else:
                write_parquet(result, output, single_file=True)
    return result


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CORPUS)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept token with its line and position."""
    return text.corpus_tokens(_lines(spark, tables_dir), 4)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each kept word."""
    return text.word_counts(_lines(spark, tables_dir), 4)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of all kept tokens per word."""
    return text.term_frequency(_lines(spark, tables_dir), 4)


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words with the highest term frequency."""
    return text.top_terms(_lines(spark, tables_dir), 10, 4)


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words from bounded-memory summaries."""
    return text.approx_top_terms(_lines(spark, tables_dir), 10, 4)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words and exact token total."""
    return text.approx_vocabulary_size(_lines(spark, tables_dir), 4)


def term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text job over the corpus table, saved as one CSV file."""
    out = f"{workspace.run_dir(spark, 'term_report')}/top_terms"
    return run_term_report(
        spark, f"{tables_dir.rstrip('/')}/{CORPUS}.parquet", output=out, input_format="parquet"
    )


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best set each document apart from the others."""
    return text.document_keywords(read_table(spark, tables_dir, "documents"), 10, 4)
