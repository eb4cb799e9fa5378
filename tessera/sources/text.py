"""Text corpora: one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, one row per line, in a single column ``text``.

    Lines keep no identity of their own; files split across tasks by size.
    """
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_corpus(spark: SparkSession, path: str, fmt: str = "text", column: str = "text") -> DataFrame:
    """Read a corpus as a one-column ``text`` DataFrame from text or Parquet input."""
    if fmt == "text":
        return read_lines(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path).select(column).withColumnRenamed(column, "text")
    raise ValueError(f"unknown corpus format {fmt!r}; use 'text' or 'parquet'")
