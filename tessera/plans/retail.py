"""Retail jobs: ingest raw invoice lines, profile them, and build the analytics reports.

``sales_ingest`` turns raw lines into the clean table. The profile and the
analytics reports read clean lines; the table-level functions below derive
them lazily from ``invoice_lines`` so Spark can prune columns and push the
cleaning filter into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import baskets, profile, retail, returns
from tessera.plans.labelled import as_labelled_rows
from tessera.sources import csv as csv_source
from tessera.sources.outputs import current_output, replace_output
from tessera.sources.tables import read_parquet, read_table, write_parquet

RAW_TABLE = "invoice_lines"
NUMERIC_COLUMNS = ["Quantity", "UnitPrice", "TotalPrice"]


def _report_order(name: str):
    """Reading order of a saved analytics report."""
    if name == "top_products":
        return [F.desc("TotalQuantitySold"), F.asc("StockCode"), F.asc_nulls_last("Description")]
    return [F.desc("TotalSpent"), F.asc("CustomerID")]


# Jobs ---------------------------------------------------------------------


def run_sales_ingest(raw: DataFrame, output_path: str) -> DataFrame:
    """Clean raw lines, write them as a new Parquet table at ``output_path``, and read it back."""
    write_parquet(retail.clean_sales(raw), output_path)
    return read_parquet(raw.sparkSession, output_path)


def reload_sales(raw: DataFrame, output_path: str) -> DataFrame:
    """Clean raw lines into a table that takes the place of any earlier one at ``output_path``.

    Nothing is deleted; ``current_sales`` reads the latest run's table.
    """
    return replace_output(raw.sparkSession, output_path, lambda folder: run_sales_ingest(raw, folder))


def current_sales(spark: SparkSession, output_path: str) -> DataFrame:
    """The clean table that the latest ``reload_sales`` left at ``output_path``."""
    return read_parquet(spark, current_output(spark, output_path))


def sales_profile_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The full exploratory profile of the clean table, as named DataFrames."""
    return {
        "dataset_overview": profile.dataset_overview(clean),
        "sample_rows": profile.sample_rows(clean, 10),
        "distinct_counts": retail.distinct_counts(clean),
        "numeric_summary": profile.numeric_summary(clean, NUMERIC_COLUMNS),
        "null_counts": profile.null_counts(clean),
        "country_sales": retail.country_sales(clean),
        "product_sales": retail.product_sales(clean),
        "customer_behavior": retail.customer_behavior(clean),
        "customer_behavior_overall": retail.customer_behavior_overall(clean),
        "monthly_sales": retail.monthly_sales(clean),
        "weekday_sales": retail.weekday_sales(clean),
        "hourly_sales": retail.hourly_sales(clean),
    }


def run_sales_analytics(
    clean: DataFrame, output_dir: str | None = None, top_n: int = 5
) -> dict[str, DataFrame]:
    """Top products and customer statistics; saved as Parquet and CSV under ``output_dir`` if given.

    Each report is computed once: it is written as Parquet, and the CSV copy
    is made from the written table rather than from the sales lines again. The
    top-products report is small and goes to one file; customer statistics are
    written by every task in parallel.
    """
    tables = {
        "top_products": retail.top_products(clean, top_n),
        "customer_statistics": retail.customer_statistics(clean),
    }
    if not output_dir:
        return tables
    base = output_dir.rstrip("/")
    spark = clean.sparkSession
    saved = {}
    for name, df in tables.items():
        single = name == "top_products"
        write_parquet(df, f"{base}/{name}_parquet", single_file=single)
        # Reading files back does not keep row order; re-sort the small stored report.
        stored = read_parquet(spark, f"{base}/{name}_parquet").orderBy(*_report_order(name))
        csv_source.write_csv(stored, f"{base}/{name}_csv", single_file=single)
        saved[name] = stored
    return saved


def write_customer_report(clean: DataFrame, path: str) -> DataFrame:
    """Write customer statistics as a CSV report with a header into the new folder ``path``; read it back."""
    stats = retail.customer_statistics(clean)
    # A NULL has a mark of its own, so that empty text stays empty text.
    csv_source.write_csv(stats, path, null_value=r"\N")
    return csv_source.read_csv(clean.sparkSession, path, schema=stats.schema, null_value=r"\N", multi_line=True)


def run_retail_tasks(
    raw: DataFrame, work_dir: str, tasks: tuple[str, ...] = ("ingest", "eda", "analytics")
) -> dict[str, DataFrame]:
    """Run the retail tasks in order: ingest, then the profile, then the analytics reports."""
    base = work_dir.rstrip("/")
    spark = raw.sparkSession
    out: dict[str, DataFrame] = {}
    clean_path = f"{base}/clean_sales"
    if "ingest" in tasks:
        out["clean_sales"] = run_sales_ingest(raw, clean_path)
    clean = read_parquet(spark, clean_path)
    if "eda" in tasks:
        out.update(sales_profile_tables(clean))
    if "analytics" in tasks:
        out.update(run_sales_analytics(clean, f"{base}/results"))
    return out


# Table-level entry points ---------------------------------------------------


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines table."""
    return read_table(spark, tables_dir, RAW_TABLE)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales lines derived lazily from the raw table."""
    return retail.clean_sales(raw_lines(spark, tables_dir))


def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines written as a new Parquet table and read back."""
    return run_sales_ingest(
        raw_lines(spark, tables_dir), f"{workspace.run_dir(spark, 'sales_ingest')}/clean_sales"
    )


def invoice_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text with its parsed time and line count."""
    return retail.invoice_date_audit(raw_lines(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice total per (customer, invoice)."""
    return retail.order_totals(clean_lines(spark, tables_dir))


def customer_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer invoices, spend and mean invoice total, biggest spenders first."""
    return retail.customer_statistics(clean_lines(spark, tables_dir))


def customer_statistics_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted means of the customer statistics."""
    return retail.customer_statistics_overall(customer_statistics(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (code, description) pairs with most units sold."""
    return retail.top_products(clean_lines(spark, tables_dir), 5)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and row count of the clean table."""
    return profile.dataset_overview(clean_lines(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoices, products, customers and countries."""
    return retail.distinct_counts(clean_lines(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of quantity, price and line total."""
    return profile.numeric_summary(clean_lines(spark, tables_dir), NUMERIC_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the clean table."""
    return profile.null_counts(clean_lines(spark, tables_dir))


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with most revenue."""
    return retail.country_sales(clean_lines(spark, tables_dir), 10)


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-selling products by units."""
    return retail.product_sales(clean_lines(spark, tables_dir), 20)


def customer_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten biggest spenders with per-line averages."""
    return retail.customer_behavior(clean_lines(spark, tables_dir), 10)


def customer_behavior_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of the behaviour measures over all customers."""
    return retail.customer_behavior_overall(clean_lines(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines with Year, Month, DayOfWeek and Hour added."""
    return retail.with_calendar_parts(clean_lines(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per calendar month."""
    return retail.monthly_sales(clean_lines(spark, tables_dir))


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per day of the week."""
    return retail.weekday_sales(clean_lines(spark, tables_dir))


def hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per hour of the day."""
    return retail.hourly_sales(clean_lines(spark, tables_dir))


def country_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, lines and customers per country and month."""
    return retail.country_monthly_sales(clean_lines(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling products in each country."""
    return retail.top_products_per_country(clean_lines(spark, tables_dir), 3)


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five biggest-spending customers in each country."""
    return retail.top_customers_per_country(clean_lines(spark, tables_dir), 5)


def sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile as labelled rows."""
    return as_labelled_rows(sales_profile_tables(clean_lines(spark, tables_dir)))


def sales_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics job (reports saved as Parquet and CSV) as labelled rows."""
    out_dir = f"{workspace.run_dir(spark, 'sales_analytics')}/results"
    return as_labelled_rows(run_sales_analytics(clean_lines(spark, tables_dir), out_dir))


def customer_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer statistics written as a CSV report and read back."""
    path = f"{workspace.run_dir(spark, 'customer_report')}/customer_stats_csv"
    return write_customer_report(clean_lines(spark, tables_dir), path)


def retail_task_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, profile and analytics in one run, as labelled rows."""
    tables = run_retail_tasks(raw_lines(spark, tables_dir), workspace.run_dir(spark, "retail"))
    tables.pop("clean_sales")
    return as_labelled_rows(tables)


def country_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's share of their country's revenue."""
    return retail.country_customer_share(clean_lines(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly customer cohorts and how many of each buy again."""
    return retail.customer_retention(clean_lines(spark, tables_dir))


def return_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units matched to the same customer's earlier purchases of the product."""
    return returns.match_returns(clean_lines(spark, tables_dir), retail.cancelled_sales(raw_lines(spark, tables_dir)))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five companions most often bought on the same invoice, for every product."""
    return baskets.bought_together(clean_lines(spark, tables_dir), 5)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's recency, frequency and spend, each scored from 1 to 5."""
    return retail.customer_rfm(clean_lines(spark, tables_dir))
