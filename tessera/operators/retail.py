"""Retail sales: cleaning, order and customer aggregates, product and calendar reports.

All aggregates are algebraic (sum, count, distinct count), so Spark combines
rows inside each map task before the shuffle. A customer or country holding a
large share of the lines therefore sends one partial row per task, not all of
its lines. Distinct invoice counts first group by (key, invoice), which spreads
a hot customer over many tasks by invoice number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_parts, parse_invoice_date
from tessera.operators.ranks import rows_below
from tessera.operators.topn import rank_within, top_n
from tessera.workspace import ensure_checkpoint_dir

RAW_SALES_TYPES = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "int",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "string",
    "Country": "string",
}

CLEAN_COLUMNS = list(RAW_SALES_TYPES) + ["TotalPrice"]


def conform_raw_sales(raw: DataFrame) -> DataFrame:
    """Select the eight raw sales columns by name with their fixed types.

    A value that cannot be converted becomes NULL; the row is kept.
    """
    return raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in RAW_SALES_TYPES.items()])


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed, filtered sales lines with ``TotalPrice = Quantity * UnitPrice``.

    ``InvoiceDate`` becomes a wall-clock timestamp (NULL when the text does not
    parse; the row stays). A line is kept when its invoice does not start with
    upper-case ``C`` (a cancellation), quantity and unit price are present and
    above 0 (NaN counts as above 0) and the customer is known. Repeated rows
    stay.
    """
    typed = conform_raw_sales(raw)
    return (
        typed.filter(
            ~F.col("InvoiceNo").startswith("C")
            & (F.col("Quantity") > 0)
            & (F.col("UnitPrice") > 0)
            & F.col("CustomerID").isNotNull()
        )
        .withColumn("InvoiceDate", parse_invoice_date("InvoiceDate"))
        .withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice"))
    )


def cancelled_sales(raw: DataFrame) -> DataFrame:
    """Typed lines that return goods: the invoice starts with upper-case ``C``, quantity is below 0, the customer is known.

    Their price doesn't matter. Dates are parsed as in ``clean_sales``.
    """
    returned = F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull()
    return conform_raw_sales(raw).filter(returned).withColumn("InvoiceDate", parse_invoice_date("InvoiceDate"))


def invoice_date_audit(raw: DataFrame) -> DataFrame:
    """Each distinct raw date text with its parsed time (NULL if it fails) and line count."""
    return (
        raw.groupBy("InvoiceDate")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("InvoiceDate", parse_invoice_date("InvoiceDate").alias("parsed"), "lines")
    )


def distinct_counts(clean: DataFrame) -> DataFrame:
    """Exact numbers of distinct invoices, products (stock codes), customers and countries.

    Spark expands each row once per distinct column and de-duplicates per
    (column, value) in the shuffle, so no single task ever holds a whole column.
    """
    return clean.agg(
        F.count_distinct("InvoiceNo").alias("Unique_Invoices"),
        F.count_distinct("StockCode").alias("Unique_Products"),
        F.count_distinct("CustomerID").alias("Unique_Customers"),
        F.count_distinct("Country").alias("Unique_Countries"),
    )


def order_totals(clean: DataFrame) -> DataFrame:
    """Per (CustomerID, InvoiceNo): ``OrderTotal``, the sum of its line totals."""
    return clean.groupBy("CustomerID", "InvoiceNo").agg(F.sum("TotalPrice").alias("OrderTotal"))


def customer_statistics(clean: DataFrame) -> DataFrame:
    """Per customer: invoice count, total spend and mean invoice total, biggest spenders first.

    ``AverageOrderValue`` is per invoice, not per line. The second aggregation
    runs over invoice totals, which are far fewer than lines.
    """
    stats = order_totals(clean).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("TotalOrders"),
        F.sum("OrderTotal").alias("TotalSpent"),
        F.avg("OrderTotal").alias("AverageOrderValue"),
    )
    return stats.orderBy(F.desc("TotalSpent"), F.asc("CustomerID"))


def customer_statistics_overall(stats: DataFrame) -> DataFrame:
    """Unweighted means over customers of order count, spend and invoice value."""
    return stats.agg(
        F.avg("TotalOrders").alias("Avg_Orders_Per_Customer"),
        F.avg("TotalSpent").alias("Avg_Total_Spent"),
        F.avg("AverageOrderValue").alias("Avg_Order_Value"),
    )


def _product_order():
    return [F.asc("StockCode"), F.asc_nulls_last("Description")]


def top_products(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (StockCode, Description) pairs with the most units sold."""
    totals = clean.groupBy("StockCode", "Description").agg(
        F.sum("Quantity").alias("TotalQuantitySold")
    )
    return top_n(totals, [F.desc("TotalQuantitySold"), *_product_order()], n)


def country_sales(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most revenue, with line and distinct customer counts.

    ``Total_Orders`` counts lines, not invoices.
    """
    totals = clean.groupBy("Country").agg(
        F.count(F.lit(1)).alias("Total_Orders"),
        F.count_distinct("CustomerID").alias("Unique_Customers"),
        F.sum("TotalPrice").alias("Total_Revenue"),
    )
    return top_n(totals, [F.desc("Total_Revenue"), F.asc_nulls_last("Country")], n)


def product_sales(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-selling products by units, with revenue and line count."""
    totals = clean.groupBy("StockCode", "Description").agg(
        F.sum("Quantity").alias("Total_Quantity"),
        F.sum("TotalPrice").alias("Total_Revenue"),
        F.count(F.lit(1)).alias("Order_Count"),
    )
    return top_n(totals, [F.desc("Total_Quantity"), *_product_order()], n)


def customer_behavior_groups(clean: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, spend, mean line value and items bought."""
    return clean.groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("Total_Orders"),
        F.sum("TotalPrice").alias("Total_Spent"),
        F.avg("TotalPrice").alias("Avg_Order_Value"),
        F.sum("Quantity").alias("Total_Items"),
    )


def customer_behavior(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who spent most; ``Avg_Order_Value`` is the mean per line."""
    return top_n(
        customer_behavior_groups(clean), [F.desc("Total_Spent"), F.asc("CustomerID")], n
    )


def customer_behavior_overall(clean: DataFrame) -> DataFrame:
    """Unweighted means over all customers (not only the top ones) of the behaviour measures."""
    return customer_behavior_groups(clean).agg(
        F.avg("Total_Orders").alias("Avg_Orders_Per_Customer"),
        F.avg("Total_Spent").alias("Avg_Spent_Per_Customer"),
        F.avg("Avg_Order_Value").alias("Overall_Avg_Order_Value"),
    )


def with_calendar_parts(clean: DataFrame, ts_col: str = "InvoiceDate") -> DataFrame:
    """Add Year, Month, DayOfWeek (1 = Sunday) and Hour of the invoice time."""
    return clean.withColumns(calendar_parts(ts_col))


def sales_by(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue and line count per calendar key(s), ascending with NULL first.

    ``keys`` are calendar parts (Year, Month, DayOfWeek, Hour); periods with no
    sales are absent and NULL dates form their own row. ``Orders`` counts lines.
    """
    parts = calendar_parts("InvoiceDate")
    grouped = clean.groupBy(*[parts[k].alias(k) for k in keys]).agg(
        F.sum("TotalPrice").alias("Revenue"),
        F.count(F.lit(1)).alias("Orders"),
    )
    return grouped.orderBy(*[F.asc_nulls_first(k) for k in keys])


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Revenue and lines per calendar month."""
    return sales_by(clean, ["Year", "Month"])


def weekday_sales(clean: DataFrame) -> DataFrame:
    """Revenue and lines per day of the week, 1 = Sunday."""
    return sales_by(clean, ["DayOfWeek"])


def hourly_sales(clean: DataFrame) -> DataFrame:
    """Revenue and lines per hour of the day."""
    return sales_by(clean, ["Hour"])


def country_monthly_sales(clean: DataFrame) -> DataFrame:
    """Revenue, lines and distinct customers per country and calendar month."""
    parts = calendar_parts("InvoiceDate")
    return clean.groupBy("Country", parts["Year"].alias("Year"), parts["Month"].alias("Month")).agg(
        F.sum("TotalPrice").alias("Revenue"),
        F.count(F.lit(1)).alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"),
    )


def top_products_per_country(clean: DataFrame, n: int = 3) -> DataFrame:
    """In each country, the ``n`` products with most units sold, ranked from 1."""
    totals = clean.groupBy("Country", "StockCode", "Description").agg(
        F.sum("Quantity").alias("TotalQuantitySold")
    )
    ranked = rank_within(
        totals, ["Country"], [F.desc("TotalQuantitySold"), *_product_order()], n
    )
    return ranked.select(
        "Country", "rank", "StockCode", "Description", "TotalQuantitySold"
    ).orderBy(F.asc_nulls_last("Country"), "rank")


def top_customers_per_country(clean: DataFrame, n: int = 5) -> DataFrame:
    """In each country, the ``n`` biggest-spending customers with their invoice counts."""
    totals = clean.groupBy("Country", "CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("TotalOrders"),
        F.sum("TotalPrice").alias("TotalSpent"),
    )
    ranked = rank_within(totals, ["Country"], [F.desc("TotalSpent"), F.asc("CustomerID")], n)
    return ranked.select("Country", "rank", "CustomerID", "TotalOrders", "TotalSpent").orderBy(
        F.asc_nulls_last("Country"), "rank"
    )


def _finite(name: str):
    return ~F.isnan(name) & (F.abs(name) < float("inf"))


def country_customer_share(clean: DataFrame) -> DataFrame:
    """Each customer's revenue and share of the revenue of their country.

    Lines with a NaN or infinite total are left out, since one would void its whole country.
    A missing country is a country of its own.
    """
    spent = clean.filter(_finite("TotalPrice")).groupBy("Country", "CustomerID").agg(F.sum("TotalPrice").alias("Revenue"))
    whole = spent.groupBy(F.col("Country").alias("_country")).agg(F.sum("Revenue").alias("_total"))
    shared = spent.join(whole, F.col("Country").eqNullSafe(F.col("_country")))
    return shared.select("Country", "CustomerID", "Revenue", (F.col("Revenue") / F.col("_total")).alias("share"))


def customer_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each monthly cohort buy again in each later month.

    A customer's cohort is the first month with a dated line; months in which none of a
    cohort buys are absent.
    """
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month")
    active = clean.filter(F.col("InvoiceDate").isNotNull()).select("CustomerID", month.alias("month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(first, "CustomerID").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.filter("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency and money spent per customer, each scored from 1 (worst) to 5 (best).

    A score is 1 plus five times the share of customers that do strictly worse, rounded down,
    so equal values score the same. Lines without a date or with a total that isn't finite are
    left out. Days are counted to the latest date of all customers; money is rounded to cents.
    """
    dated = clean.filter(F.col("InvoiceDate").isNotNull() & _finite("TotalPrice"))
    latest = dated.agg(F.max("InvoiceDate")).scalar()
    customers = dated.groupBy("CustomerID").agg(
        F.datediff(latest, F.max("InvoiceDate")).alias("recency_days"),
        F.count_distinct("InvoiceNo").alias("frequency"),
        F.round(F.sum("TotalPrice"), 2).alias("monetary"),
    )
    # One row per customer is kept in the shared folder, as each of the three scores reads it again.
    ensure_checkpoint_dir(clean.sparkSession)
    customers = customers.withColumn("_days", -F.col("recency_days")).checkpoint()
    total = customers.agg(F.count(F.lit(1))).scalar()
    ranked = customers
    for measure, below in (("_days", "_r"), ("frequency", "_f"), ("monetary", "_m")):
        ranked = ranked.join(rows_below(customers, measure, below), measure)
    scores = [(1 + F.floor(5 * F.col(below) / total)).cast("int").alias(name) for below, name in (("_r", "r_score"), ("_f", "f_score"), ("_m", "m_score"))]
    return ranked.select("CustomerID", "recency_days", "frequency", "monetary", *scores)
