"""Inputs where one key holds a third of all rows: results stay exact, and the plans
combine rows inside each task before any shuffle."""

from collections import defaultdict

from pyspark.sql import functions as F

from tessera.operators import retail
from tessera.plans import salary as salary_plans
from tests.compare import assert_same_rows, spark_rows
from tests.test_plans import plan
from tests.salary_model import load

N = 30_000


def _lines(spark):
    # Made-up sales lines: customer "HOT" owns every third line, country "Big" most of them.
    df = spark.range(N).select(
        F.concat(F.lit("9"), (F.col("id") % 5000).cast("string")).alias("InvoiceNo"),
        (F.col("id") % 97).cast("string").alias("StockCode"),
        F.lit("thing").alias("Description"),
        ((F.col("id") % 7) + 1).cast("int").alias("Quantity"),
        F.lit("12/1/2010 8:26").alias("InvoiceDate"),
        ((F.col("id") % 11) + 0.5).alias("UnitPrice"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise((F.col("id") % 400).cast("string")).alias("CustomerID"),
        F.when(F.col("id") % 10 < 8, F.lit("Big")).otherwise(F.lit("Small")).alias("Country"),
    )
    return retail.clean_sales(df.repartition(8))


def test_hot_customer_statistics_are_exact(spark):
    clean = _lines(spark)
    rows = [r.asDict() for r in clean.collect()]
    invoices, spent = defaultdict(set), defaultdict(float)
    for r in rows:
        invoices[r["CustomerID"]].add(r["InvoiceNo"])
        spent[r["CustomerID"]] += r["TotalPrice"]
    expected = [(c, len(invoices[c]), spent[c], spent[c] / len(invoices[c])) for c in invoices]
    assert_same_rows(spark_rows(retail.customer_statistics(clean)), expected)
    p = plan(retail.customer_statistics(clean))
    # Map-side combining: partial sums per (customer, invoice) and per customer.
    assert "Functions [1]: [partial_sum(TotalPrice" in p
    assert "partial_count(1)" in p


def test_hot_country_top_customers(spark):
    clean = _lines(spark)
    got = spark_rows(retail.top_customers_per_country(clean, 2))
    assert [(r[0], r[1], r[2]) for r in got][:1] == [("Big", 1, "HOT")]
    assert len(got) == 4


def test_hot_salary_key_folds_exactly(spark, scratch):
    # Made-up salary rows: one (name, season, team) key holds a third of a batch.
    hot = [("Hot", 5, 1990, 1991, "T", "Team", "w1.xlsx")] * 300
    rest = [(f"P{i}", i, 1990, 1991, "T", "Team", "w1.xlsx") for i in range(600)]
    later = [("Hot", 9, 1990, 1991, "T", "New", "w2.xlsx"), ("P1", 7, 1990, 1991, "T", "X", "w2.xlsx")]
    rows = hot + rest + later
    df = spark.createDataFrame(
        rows,
        "player_name string, salary long, season_start int, season_end int, team string, team_full_name string, workbook string",
    )
    table = salary_plans.run_incremental_load(df, f"{scratch}/hot")
    states, _ = load(rows)
    assert_same_rows(spark_rows(table.read()), states[-1])
    assert spark_rows(table.snapshots().select("rows_updated"))[-1] == (301,)
