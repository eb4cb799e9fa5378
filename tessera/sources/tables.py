"""Named Parquet tables in one folder, and Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; a partitioned table gets its partition columns last."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` as a new Parquet table at ``path``.

    The write fails if ``path`` already holds data: jobs never delete what they
    did not create, so each run writes to a new folder (see
    ``tessera.workspace.run_dir``) and readers move to it. ``single_file``
    funnels the rows through one task; use it only for small results such as
    a top-N report.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str
) -> None:
    """Write ``df`` as a new Parquet table with one folder per value of ``partition_col``.

    Like ``write_parquet`` it never replaces existing data. The rows are first gathered by
    ``partition_col``, so a task writes into few folders; a value with many rows is split
    over several tasks.
    """
    df = df.hint("rebalance", partition_col)
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
