"""Streaming jobs: clean sales, monthly sales totals, word counts and salary upserts."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.dates import calendar_parts
from tessera.operators import retail, salary
from tessera.operators.text import kept_words
from tessera.operators.versioned import VersionedTable
from tessera.plans.salary import salary_table
from tessera.sources.csv import SALES_SCHEMA
from tessera.sources.tables import read_parquet
from tessera.streaming import running_totals
from tessera.streaming.sources import run_available, stream_parquet


def run_sales_ingest_stream(raw_stream: DataFrame, output_path: str, checkpoint: str) -> None:
    """Append each micro-batch's clean lines to the Parquet table at ``output_path``.

    The file sink records every committed micro-batch in its own log, so a
    restart neither loses nor repeats rows and readers see only committed files.
    """
    writer = retail.clean_sales(raw_stream).writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint, output_path)


def monthly_totals(raw_stream: DataFrame) -> DataFrame:
    """Running revenue and line count per calendar month of the cleaned stream."""
    clean = retail.clean_sales(raw_stream)
    parts = calendar_parts("InvoiceDate")
    return clean.groupBy(parts["Year"].alias("Year"), parts["Month"].alias("Month")).agg(
        F.sum("TotalPrice").alias("Revenue"), F.count(F.lit(1)).alias("Orders")
    )


def run_monthly_sales_stream(raw_stream: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Keep monthly totals current; returns them as they stand after all available input."""
    totals = monthly_totals(raw_stream)
    running_totals.publish(totals, output_path, checkpoint)
    out = running_totals.current_totals(
        raw_stream.sparkSession, output_path, running_totals.output_schema(totals), ["Year", "Month"]
    )
    return out.orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))


def run_word_count_stream(
    lines_stream: DataFrame, output_path: str, checkpoint: str, min_word_length: int = 4
) -> DataFrame:
    """Keep word counts current as lines arrive; returns the counts after all available input."""
    counts = kept_words(lines_stream, min_word_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    running_totals.publish(counts, output_path, checkpoint)
    return running_totals.current_totals(
        lines_stream.sparkSession, output_path, running_totals.output_schema(counts), ["word"]
    )


def run_salary_upsert_stream(workbook_stream: DataFrame, table: VersionedTable, checkpoint: str) -> VersionedTable:
    """Apply each micro-batch's whole (workbook, season) batches to the versioned table.

    Batches whose label is already committed are skipped, so a micro-batch
    delivered again after a failure changes nothing.
    """
    accepted = salary.conform(workbook_stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bound = dataclasses.replace(table, spark=batch.sparkSession)
        batch.persist()
        try:
            bound.apply_batches(batch)
        finally:
            batch.unpersist()

    run_available(accepted.writeStream.foreachBatch(apply), checkpoint)
    return table


# Table-level entry points ---------------------------------------------------


def _stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a stored table, whether it is one file or a folder of part files.

    A file source takes folders and patterns only, so the last letter is written as one.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return stream_parquet(spark, f"{path[:-1]}[t]", spark.read.parquet(path).schema)


def streaming_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = workspace.run_dir(spark, "stream_sales")
    raw = _stream_table(spark, tables_dir, "invoice_lines").select(*SALES_SCHEMA.fieldNames())
    run_sales_ingest_stream(raw, f"{base}/clean_sales", f"{base}/checkpoint")
    return read_parquet(spark, f"{base}/clean_sales")


def streaming_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = workspace.run_dir(spark, "stream_monthly")
    raw = _stream_table(spark, tables_dir, "invoice_lines")
    return run_monthly_sales_stream(raw, f"{base}/totals", f"{base}/checkpoint")


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = workspace.run_dir(spark, "stream_words")
    lines = _stream_table(spark, tables_dir, "corpus_lines")
    return run_word_count_stream(lines, f"{base}/counts", f"{base}/checkpoint")


def streaming_salary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = workspace.run_dir(spark, "stream_salary")
    rows = _stream_table(spark, tables_dir, "salary_workbook")
    table = run_salary_upsert_stream(rows, salary_table(spark, f"{base}/table"), f"{base}/checkpoint")
    return table.read()
