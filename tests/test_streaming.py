"""Streaming jobs fed in several arrivals, stopped and restarted, against the batch results."""

import os
import time

import pyarrow.parquet as pq

from tessera.operators import retail, salary
from tessera.operators import text as text_ops
from tessera.plans import salary as salary_plans

from tessera.streaming import jobs
from tessera.streaming.sources import stream_parquet
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir
from tests.salary_model import load


def _land(table, folder, pieces, start, stop):
    """Write pieces[start:stop] of ``table`` as separate files in ``folder``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    for i in range(start, stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.05)


def _shuffled(name, sf="sf0.01"):
    t = pq.read_table(f"{tables_dir(sf)}/{name}.parquet")
    # Reverse the row order so late rows (old dates) arrive first and the rest later.
    return t.take(list(range(t.num_rows - 1, -1, -1)))


def test_sales_ingest_stream_restarts_without_loss_or_repeat(spark, scratch):
    table = _shuffled("invoice_lines")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    _land(table, land, 5, 0, 3)
    schema = spark.read.parquet(f"{tables_dir('sf0.01')}/invoice_lines.parquet").schema
    stream = stream_parquet(spark, land, schema, max_files_per_trigger=1)
    jobs.run_sales_ingest_stream(stream, out, ck)
    _land(table, land, 5, 3, 5)
    jobs.run_sales_ingest_stream(stream, out, ck)
    expected = retail.clean_sales(spark.read.parquet(f"{tables_dir('sf0.01')}/invoice_lines.parquet"))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(expected))


def test_monthly_stream_equals_batch_totals(spark, scratch):
    table = _shuffled("invoice_lines")
    schema = spark.read.parquet(f"{tables_dir('sf0.01')}/invoice_lines.parquet").schema
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    _land(table, land, 4, 0, 2)
    stream = stream_parquet(spark, land, schema, max_files_per_trigger=1)
    jobs.run_monthly_sales_stream(stream, out, ck)
    _land(table, land, 4, 2, 4)
    result = jobs.run_monthly_sales_stream(stream, out, ck)
    expected = retail.monthly_sales(retail.clean_sales(spark.read.parquet(f"{tables_dir('sf0.01')}/invoice_lines.parquet")))
    assert_same_rows(spark_rows(result), spark_rows(expected), ordered=True, rel=1e-9)


def test_word_count_stream_equals_batch_counts(spark, scratch):
    table = _shuffled("corpus_lines")
    schema = spark.read.parquet(f"{tables_dir('sf0.01')}/corpus_lines.parquet").schema
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    _land(table, land, 4, 0, 1)
    stream = stream_parquet(spark, land, schema, max_files_per_trigger=1)
    jobs.run_word_count_stream(stream, out, ck)
    _land(table, land, 4, 1, 3)
    jobs.run_word_count_stream(stream, out, ck)
    _land(table, land, 4, 3, 4)
    result = jobs.run_word_count_stream(stream, out, ck)
    expected = text_ops.word_counts(spark.read.parquet(f"{tables_dir('sf0.01')}/corpus_lines.parquet"))
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_salary_stream_applies_each_batch_once(spark, scratch):
    src = pq.read_table(f"{tables_dir('sf0.01')}/salary_workbook.parquet")
    rows = src.to_pylist()
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["workbook"], rows[i]["season_end"] is None, rows[i]["season_end"] or 0))
    ordered = src.take(order)
    # Cut only between whole (workbook, season) batches.
    labels = [(r["workbook"], r["season_end"]) for r in ordered.to_pylist()]
    cuts = [0] + [i for i in range(1, len(labels)) if labels[i] != labels[i - 1]][::9] + [len(labels)]
    cuts = sorted(set(cuts))
    land = f"{scratch}/land"
    os.makedirs(land)
    for j, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(ordered.slice(a, b - a), f"{land}/part-{j:03d}.parquet")
        time.sleep(0.05)
    schema = spark.read.parquet(f"{tables_dir('sf0.01')}/salary_workbook.parquet").schema
    stream = stream_parquet(spark, land, schema, max_files_per_trigger=1)
    table = salary_plans.salary_table(spark, f"{scratch}/table")
    jobs.run_salary_upsert_stream(stream, table, f"{scratch}/ck")
    accepted = [
        (r["player_name"], r["salary_in_usd"], r["season_start"], r["season_end"], r["team"], r["full_team_name"], r["workbook"])
        for r in rows
        if None not in (r["player_name"], r["salary_in_usd"], r["season_start"], r["season_end"])
    ]
    states, _ = load(accepted)
    assert_same_rows(spark_rows(table.read()), states[-1])
    # The same rows delivered again are not applied twice.
    table.apply_batches(salary.conform(spark.read.parquet(land)))
    assert_same_rows(spark_rows(table.read()), states[-1])
    assert table.history().count() == len(states)


def test_a_table_of_several_files_is_streamed_whole(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir('sf0.001')}/corpus_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/corpus_lines.parquet")
    streamed = jobs.streaming_word_counts(spark, scratch)
    assert_same_rows(spark_rows(streamed), spark_rows(text_ops.word_counts(lines, 4)))
