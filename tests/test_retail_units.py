"""Retail operators on small hand-built rows, including the odd cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import parse_invoice_date
from tessera.operators import profile, retail
from tessera.plans import retail as retail_plans
from tessera.plans.labelled import as_labelled_rows
from tessera.sources import csv as csv_source
from tests.compare import assert_same_rows, spark_rows

NAN = float("nan")
MAY, JUNE = dt.datetime(2011, 5, 30, 9, 15), dt.datetime(2011, 6, 2, 17, 0)
# Made-up clean lines: one repeated, one priced NaN, and a country, a description and a date missing.
LINES = [
    ("71", "a", "Lamp", 4, MAY, 2.5, "k1", "Peru", 10.0),
    ("71", "a", "Lamp", 4, MAY, 2.5, "k1", "Peru", 10.0),
    ("72", "b", None, 8, JUNE, 2.0, "k2", "Peru", 16.0),
    ("73", "c", "Mat", 3, JUNE, 12.0, "k2", None, 36.0),
    ("74", "d", "Jug", 1, JUNE, NAN, "k3", "Chad", NAN),
    ("75", "e", "Cup", 6, None, 6.0, "k1", "Togo", 36.0),
]
LINE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID string, Country string, TotalPrice double"
)
RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
    "UnitPrice double, CustomerID string, Country string"
)


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_products_by_units_with_a_tie(lines):
    assert spark_rows(retail.top_products(lines, 3)) == [("a", "Lamp", 8), ("b", None, 8), ("e", "Cup", 6)]
    assert_same_rows(
        spark_rows(retail.product_sales(lines, 4)),
        [("a", "Lamp", 8, 20.0, 2), ("b", None, 8, 16.0, 1), ("e", "Cup", 6, 36.0, 1), ("c", "Mat", 3, 36.0, 1)],
        ordered=True,
    )


def test_invoice_totals_and_customer_means(lines):
    totals = [("k1", "71", 20.0), ("k1", "75", 36.0), ("k2", "72", 16.0), ("k2", "73", 36.0), ("k3", "74", NAN)]
    assert_same_rows(spark_rows(retail.order_totals(lines)), totals)
    known = lines.filter("CustomerID != 'k3'")
    assert spark_rows(retail.customer_statistics(known)) == [("k1", 2, 56.0, 28.0), ("k2", 2, 52.0, 26.0)]
    assert spark_rows(retail.customer_statistics_overall(retail.customer_statistics(known))) == [(2.0, 54.0, 27.0)]
    # Per line, the repeated one counted twice: 56 over 3 lines.
    assert_same_rows(spark_rows(retail.customer_behavior(known, 1)), [("k1", 2, 56.0, 56 / 3, 14)])


def test_countries_put_nan_first_and_null_last_among_equals(lines):
    rows = [("Chad", 1, 1, NAN), ("Peru", 3, 2, 36.0), ("Togo", 1, 1, 36.0), (None, 1, 1, 36.0)]
    assert_same_rows(spark_rows(retail.country_sales(lines)), rows, ordered=True)
    monthly = [
        ("Peru", 2011, 5, 20.0, 2, 1), ("Peru", 2011, 6, 16.0, 1, 1), (None, 2011, 6, 36.0, 1, 1),
        ("Chad", 2011, 6, NAN, 1, 1), ("Togo", None, None, 36.0, 1, 1),
    ]
    assert_same_rows(spark_rows(retail.country_monthly_sales(lines)), monthly)


def test_counts_of_nulls_and_distinct_values(lines):
    assert spark_rows(profile.null_counts(lines)) == [(0, 0, 1, 0, 1, 0, 0, 1, 0)]
    assert spark_rows(retail.distinct_counts(lines)) == [(5, 5, 3, 3)]


def test_shares_leave_nan_out_and_keep_a_missing_country(lines):
    rows = [("Peru", "k1", 20.0, 20 / 36), ("Peru", "k2", 16.0, 16 / 36), (None, "k2", 36.0, 1.0), ("Togo", "k1", 36.0, 1.0)]
    assert_same_rows(spark_rows(retail.country_customer_share(lines)), rows)


def test_retention_counts_customers_once_a_month(lines):
    may, june = dt.date(2011, 5, 1), dt.date(2011, 6, 1)
    back = lines.union(lines.filter("StockCode = 'c'").withColumn("CustomerID", F.lit("k1")))
    assert_same_rows(
        spark_rows(retail.customer_retention(back)), [(may, 0, 1, 1, 1.0), (may, 1, 1, 1, 1.0), (june, 0, 2, 2, 1.0)]
    )


def test_labelled_rows_keep_missing_values(spark):
    table = spark.createDataFrame([(None, 1)], "Country string, n int")
    assert spark_rows(as_labelled_rows({"t": table})) == [("t", '{"Country":null,"n":1}')]


def test_a_date_with_a_line_break_after_it_is_not_a_date(spark):
    df = spark.createDataFrame([("5/6/2011 7:08\n",), ("5/6/2011 7:08",)], "d string")
    assert spark_rows(df.select(parse_invoice_date("d"))) == [(None,), (dt.datetime(2011, 5, 6, 7, 8),)]


def test_cleaning_rules(spark):
    rows = [
        ("C1", "A", "d", 1, "12/1/2010 8:26", 1.0, "K", "X"),  # cancellation
        (None, "A", "d", 1, "12/1/2010 8:26", 1.0, "K", "X"),
        ("1", "A", "d", 0, "12/1/2010 8:26", 1.0, "K", "X"),
        ("2", "A", "d", -1, "12/1/2010 8:26", 1.0, "K", "X"),
        ("3", "A", "d", None, "12/1/2010 8:26", 1.0, "K", "X"),
        ("4", "A", "d", 1, "12/1/2010 8:26", 0.0, "K", "X"),
        ("5", "A", "d", 1, "12/1/2010 8:26", None, "K", "X"),
        ("6", "A", "d", 1, "12/1/2010 8:26", 1.0, None, "X"),
        ("c7", "A", "d", 1, "12/1/2010 8:26", 1.0, "K", "X"),  # lower-case c is kept
        ("8", "A", None, 1, "junk", float("nan"), "K", "X"),
        ("9", "A", "d", 2, "12/1/10 8:26", 1.5, "K", "X"),
        ("9", "A", "d", 2, "12/1/10 8:26", 1.5, "K", "X"),
    ]
    clean = retail.clean_sales(spark.createDataFrame(rows, RAW_SCHEMA))
    got = spark_rows(clean.select("InvoiceNo", "InvoiceDate", "TotalPrice"))
    assert len(got) == 4
    assert sorted(r[0] for r in got) == ["8", "9", "9", "c7"]
    by_id = {r[0]: r for r in got}
    assert by_id["c7"][1] == dt.datetime(2010, 12, 1, 8, 26)
    assert by_id["8"][1] is None and math.isnan(by_id["8"][2])
    assert by_id["9"][1] is None and by_id["9"][2] == 3.0


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12/1/2010 8:26", dt.datetime(2010, 12, 1, 8, 26)),
        ("12/01/2010 08:26", dt.datetime(2010, 12, 1, 8, 26)),
        ("1/31/2011 23:59", dt.datetime(2011, 1, 31, 23, 59)),
        ("junk", None),
        ("", None),
        ("12/1/10 8:26", None),
        ("2011-03-04 10:15", None),
        ("13/45/2011 25:61", None),
        ("2/29/2011 8:26", None),
        (" 12/1/2010 8:26", None),
        (None, None),
    ],
)
def test_strict_invoice_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_invoice_date("s")).first()[0] == expected


def test_dates_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("3/13/2011 2:30",)], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(F.hour(parse_invoice_date("s"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_sunday_is_day_one(spark):
    df = spark.createDataFrame([("1", "A", "d", 1, "12/5/2010 10:00", 1.0, "K", "X")], RAW_SCHEMA)
    (row,) = spark_rows(retail.weekday_sales(retail.clean_sales(df)))
    assert row[0] == 1


def test_revenue_breakdowns_sum_to_the_total(spark):
    from tests.conftest import tables_dir

    clean = retail_plans.clean_lines(spark, tables_dir("sf0.01")).filter(~F.isnan("TotalPrice"))
    total = clean.agg(F.sum("TotalPrice")).first()[0]
    for report in (retail.monthly_sales, retail.weekday_sales, retail.hourly_sales):
        assert math.isclose(report(clean).agg(F.sum("Revenue")).first()[0], total, rel_tol=1e-9)
    orders = clean.count()
    assert retail.monthly_sales(clean).agg(F.sum("Orders")).first()[0] == orders


def test_repartitioning_changes_no_result(spark):
    from tests.conftest import tables_dir

    clean = retail_plans.clean_lines(spark, tables_dir("sf0.01"))
    a = spark_rows(retail.customer_statistics(clean))
    b = spark_rows(retail.customer_statistics(clean.repartition(13, "Country")))
    assert_same_rows(a, b, ordered=True)


def test_profiles_on_an_empty_table(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    assert spark_rows(profile.null_counts(empty)) == [(0,) * len(empty.columns)]
    overview = spark_rows(profile.dataset_overview(empty))
    assert [r[1] for r in overview] == empty.columns and all(r[3] == 0 for r in overview)
    summary = spark_rows(profile.numeric_summary(empty, ["Quantity"]))
    assert [r[0] for r in summary] == ["count", "mean", "stddev", "min", "max"]
    assert summary[0][1] == 0.0 and all(r[1] is None for r in summary[1:])


def test_numeric_summary_nan_rules(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),)], "x double")
    rows = dict((r[0], r[1]) for r in spark_rows(profile.numeric_summary(df, ["x"])))
    assert rows["count"] == 3.0 and rows["min"] == 1.0
    assert math.isnan(rows["max"]) and math.isnan(rows["mean"]) and math.isnan(rows["stddev"])


def test_sales_csv_reads_latin1_and_bad_fields(spark, scratch):
    # Made-up export: a Latin-1 accent, a doubled quote with a comma, a bad number.
    path = f"{scratch}/sales.csv"
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '1,A,caf\xe9,2,12/1/2010 8:26,1.5,K,X\n'
        '2,B,"say ""hi"", then",x,12/1/2010 8:26,NaN,K,X\n'
    )
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = spark_rows(csv_source.read_sales_csv(spark, path))
    assert rows[0][2] == "café" and rows[0][3] == 2
    assert rows[1][2] == 'say "hi", then' and rows[1][3] is None and math.isnan(rows[1][5])


def test_customer_report_round_trips(spark, scratch):
    # Made-up customer ids holding a comma, quotes and surrounding spaces.
    rows = [
        ("1", "A", "d", 1, "12/1/2010 8:26", 2.5, 'x,"y"', "X"),
        ("2", "A", "d", 1, "12/1/2010 8:26", float("nan"), " pad ", "X"),
        ("3", "A", "d", 3, "12/1/2010 8:26", 0.1, "plain", "X"),
    ]
    clean = retail.clean_sales(spark.createDataFrame(rows, RAW_SCHEMA))
    back = retail_plans.write_customer_report(clean, f"{scratch}/report")
    assert_same_rows(spark_rows(back), spark_rows(retail.customer_statistics(clean)), rel=0)
    header = [p for p in (__import__("pathlib").Path(scratch) / "report").glob("part-*.csv")][0].read_text().splitlines()[0]
    assert header == "CustomerID,TotalOrders,TotalSpent,AverageOrderValue"


def test_labelled_profile_holds_every_report(spark):
    import json

    from tests.conftest import tables_dir

    clean = retail_plans.clean_lines(spark, tables_dir("sf0.01"))
    tables = retail_plans.sales_profile_tables(clean)
    labelled = retail_plans.as_labelled_rows(tables)
    by_table = {}
    for name, row in spark_rows(labelled):
        by_table.setdefault(name, []).append(json.loads(row))
    for name, df in tables.items():
        if name == "sample_rows":
            assert len(by_table[name]) == 10
            continue
        expected = [r.asDict() for r in df.collect()]
        assert len(by_table[name]) == len(expected), name


def test_analytics_reports_saved_in_both_formats(spark, scratch):
    from tests.conftest import tables_dir

    clean = retail_plans.clean_lines(spark, tables_dir("sf0.01"))
    saved = retail_plans.run_sales_analytics(clean, f"{scratch}/results")
    stats = spark_rows(retail.customer_statistics(clean))
    assert_same_rows(spark_rows(saved["customer_statistics"]), stats, ordered=True)
    back = csv_source.read_csv(spark, f"{scratch}/results/customer_statistics_csv", schema=retail.customer_statistics(clean).schema)
    assert_same_rows(spark_rows(back), stats, ordered=True, rel=0)
    top = csv_source.read_csv(spark, f"{scratch}/results/top_products_csv")
    assert [str(r[0]) for r in top.collect()] == [r[0] for r in spark_rows(retail.top_products(clean, 5))]
