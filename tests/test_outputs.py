"""Outputs that a later run replaces, and the sales export's descriptions with line breaks."""

import pytest

from tessera.__main__ import main
from tessera.plans import retail
from tessera.sources import csv as csv_source
from tessera.sources.outputs import current_output, replace_output
from tessera.sources.tables import read_parquet, write_parquet
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir


def test_readers_get_the_latest_finished_run(spark, scratch):
    path = f"{scratch}/numbers"
    with pytest.raises(FileNotFoundError):
        current_output(spark, path)
    for n in (3, 2, 5):
        replace_output(spark, f"{path}/", lambda folder: write_parquet(spark.range(n), folder))
        assert read_parquet(spark, current_output(spark, path)).count() == n

    def stops(folder):
        write_parquet(spark.range(9), folder)
        raise OSError("stopped before the run was recorded")

    with pytest.raises(OSError):
        replace_output(spark, path, stops)
    assert read_parquet(spark, current_output(spark, path)).count() == 5


def test_a_corrected_export_replaces_the_clean_table(spark, scratch):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/invoice_lines.parquet")
    corrected = raw.filter("StockCode <> '22423'")
    for export in (raw, corrected, corrected):
        assert_same_rows(spark_rows(retail.reload_sales(export, f"{scratch}/clean")), spark_rows(retail.retail.clean_sales(export)))
    assert_same_rows(spark_rows(retail.current_sales(spark, f"{scratch}/clean")), spark_rows(retail.retail.clean_sales(corrected)))


def test_the_launcher_replaces_on_request(spark, scratch, capsys):
    words = ["text", "--input", f"{tables_dir('sf0.001')}/corpus_lines.parquet", "--output", f"{scratch}/top", "--replace"]
    main([*words, "--top", "3"])
    main([*words, "--top", "2"])
    assert "top_terms" in capsys.readouterr().out
    assert csv_source.read_csv(spark, current_output(spark, f"{scratch}/top")).count() == 2


def test_a_description_with_line_breaks_stays_one_row(spark, scratch):
    rows = [("1", "a", 'Lamp, "red"\nand tall', 2, "5/6/2011 7:08", 1.5, "k", "Peru"), ("2", "b", "Caf\u00e9 cup", 1, "5/6/2011 7:09", 2.0, None, "Peru")]
    csv_source.write_csv(spark.createDataFrame(rows, csv_source.SALES_SCHEMA), f"{scratch}/export", encoding=csv_source.SALES_ENCODING)
    assert_same_rows(spark_rows(csv_source.read_sales_csv(spark, f"{scratch}/export")), rows)
