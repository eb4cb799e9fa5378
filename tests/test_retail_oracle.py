"""Retail reports against their DuckDB reference SQL, on the sf0.01 and odd tables."""

import pytest

from tessera.plans import retail, retail_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import tables_dir

CASES = [
    (retail.sales_ingest, retail_sql.SALES_INGEST_SQL, False),
    (retail.invoice_date_parse, retail_sql.INVOICE_DATE_PARSE_SQL, False),
    (retail.order_totals, retail_sql.ORDER_TOTALS_SQL, False),
    (retail.customer_statistics, retail_sql.CUSTOMER_STATISTICS_SQL, True),
    (retail.customer_statistics_overall, retail_sql.CUSTOMER_STATISTICS_OVERALL_SQL, False),
    (retail.top_products, retail_sql.TOP_PRODUCTS_SQL, True),
    (retail.dataset_overview, retail_sql.DATASET_OVERVIEW_SQL, False),
    (retail.numeric_summary, retail_sql.NUMERIC_SUMMARY_SQL, False),
    (retail.null_counts, retail_sql.NULL_COUNTS_SQL, False),
    (retail.distinct_counts, retail_sql.DISTINCT_COUNTS_SQL, False),
    (retail.country_sales, retail_sql.COUNTRY_SALES_SQL, True),
    (retail.product_sales, retail_sql.PRODUCT_SALES_SQL, True),
    (retail.customer_behavior, retail_sql.CUSTOMER_BEHAVIOR_SQL, True),
    (retail.customer_behavior_overall, retail_sql.CUSTOMER_BEHAVIOR_OVERALL_SQL, False),
    (retail.calendar_parts, retail_sql.CALENDAR_PARTS_SQL, False),
    (retail.monthly_sales, retail_sql.MONTHLY_SALES_SQL, True),
    (retail.weekday_sales, retail_sql.WEEKDAY_SALES_SQL, True),
    (retail.hourly_sales, retail_sql.HOURLY_SALES_SQL, True),
    (retail.country_monthly_sales, retail_sql.COUNTRY_MONTHLY_SALES_SQL, False),
    (retail.top_products_per_country, retail_sql.TOP_PRODUCTS_PER_COUNTRY_SQL, False),
    (retail.top_customers_per_country, retail_sql.TOP_CUSTOMERS_PER_COUNTRY_SQL, False),
    (retail.customer_report_csv, retail_sql.CUSTOMER_STATISTICS_SQL, True),
    (retail.return_matching, retail_sql.RETURN_MATCHING_SQL, False),
    (retail.bought_together, retail_sql.BOUGHT_TOGETHER_SQL, False),
    (retail.customer_rfm, retail_sql.CUSTOMER_RFM_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, query, sql, ordered):
    d = tables_dir(sf)
    actual = spark_rows(query(spark, d))
    expected = duckdb_rows(d, sql, ["invoice_lines"])
    assert_same_rows(actual, expected, ordered=ordered)
