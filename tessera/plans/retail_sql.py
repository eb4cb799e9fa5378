"""Reference SQL for the retail reports, written for DuckDB over the raw table ``invoice_lines``.

Each constant states in plain SQL what the matching report in ``tessera.plans.retail``
returns; the test suite runs both and compares them.
"""

# Clean lines: strict M/d/yyyy H:mm dates, cancellations and bad lines removed.
CLEAN_LINES_SQL = r"""
SELECT InvoiceNo, StockCode, Description, Quantity,
       CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
       UnitPrice, CustomerID, Country,
       CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice
FROM invoice_lines
WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0
  AND CustomerID IS NOT NULL
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_LINES_SQL})\n"

SALES_INGEST_SQL = _WITH_CLEAN + "SELECT * FROM clean"

INVOICE_DATE_PARSE_SQL = r"""
SELECT InvoiceDate,
       CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS parsed,
       COUNT(*) AS lines
FROM invoice_lines GROUP BY InvoiceDate
"""

ORDER_TOTALS_SQL = _WITH_CLEAN + """
SELECT CustomerID, InvoiceNo, SUM(TotalPrice) AS OrderTotal FROM clean GROUP BY 1, 2
"""

CUSTOMER_STATISTICS_SQL = _WITH_CLEAN + """
, orders AS (SELECT CustomerID, InvoiceNo, SUM(TotalPrice) AS OrderTotal FROM clean GROUP BY 1, 2)
SELECT CustomerID, COUNT(*) AS TotalOrders, SUM(OrderTotal) AS TotalSpent,
       AVG(OrderTotal) AS AverageOrderValue
FROM orders GROUP BY CustomerID
ORDER BY TotalSpent DESC, CustomerID ASC
"""

CUSTOMER_STATISTICS_OVERALL_SQL = f"""
WITH stats AS ({CUSTOMER_STATISTICS_SQL})
SELECT AVG(TotalOrders) AS Avg_Orders_Per_Customer, AVG(TotalSpent) AS Avg_Total_Spent,
       AVG(AverageOrderValue) AS Avg_Order_Value
FROM stats
"""

TOP_PRODUCTS_SQL = _WITH_CLEAN + """
SELECT StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS TotalQuantitySold
FROM clean GROUP BY 1, 2
ORDER BY TotalQuantitySold DESC, StockCode ASC, Description ASC NULLS LAST LIMIT 5
"""

NULL_COUNTS_SQL = _WITH_CLEAN + """
SELECT COUNT(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo,
       COUNT(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
       COUNT(*) FILTER (WHERE Description IS NULL) AS Description,
       COUNT(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
       COUNT(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate,
       COUNT(*) FILTER (WHERE UnitPrice IS NULL) AS UnitPrice,
       COUNT(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID,
       COUNT(*) FILTER (WHERE Country IS NULL) AS Country,
       COUNT(*) FILTER (WHERE TotalPrice IS NULL) AS TotalPrice
FROM clean
"""

NUMERIC_SUMMARY_SQL = _WITH_CLEAN + """
, s AS (
  SELECT CAST(COUNT(Quantity) AS DOUBLE) AS qc, AVG(Quantity) AS qm, STDDEV_SAMP(Quantity) AS qs,
         CAST(MIN(Quantity) AS DOUBLE) AS qn, CAST(MAX(Quantity) AS DOUBLE) AS qx,
         CAST(COUNT(UnitPrice) AS DOUBLE) AS uc, AVG(UnitPrice) AS um, STDDEV_SAMP(UnitPrice) AS us,
         MIN(UnitPrice) AS un, MAX(UnitPrice) AS ux,
         CAST(COUNT(TotalPrice) AS DOUBLE) AS tc, AVG(TotalPrice) AS tm, STDDEV_SAMP(TotalPrice) AS ts,
         MIN(TotalPrice) AS tn, MAX(TotalPrice) AS tx
  FROM clean)
SELECT 'count' AS summary, qc AS Quantity, uc AS UnitPrice, tc AS TotalPrice FROM s
UNION ALL SELECT 'mean', qm, um, tm FROM s
UNION ALL SELECT 'stddev', qs, us, ts FROM s
UNION ALL SELECT 'min', qn, un, tn FROM s
UNION ALL SELECT 'max', qx, ux, tx FROM s
"""

DATASET_OVERVIEW_SQL = _WITH_CLEAN + """
, n AS (SELECT COUNT(*) AS row_count FROM clean)
SELECT c.position, c.column_name, c.data_type, n.row_count
FROM (VALUES (1, 'InvoiceNo', 'string'), (2, 'StockCode', 'string'), (3, 'Description', 'string'),
             (4, 'Quantity', 'int'), (5, 'InvoiceDate', 'timestamp'), (6, 'UnitPrice', 'double'),
             (7, 'CustomerID', 'string'), (8, 'Country', 'string'), (9, 'TotalPrice', 'double'))
     AS c(position, column_name, data_type), n
"""

COUNTRY_SALES_SQL = _WITH_CLEAN + """
SELECT Country, COUNT(*) AS Total_Orders, COUNT(DISTINCT CustomerID) AS Unique_Customers,
       SUM(TotalPrice) AS Total_Revenue
FROM clean GROUP BY Country
ORDER BY Total_Revenue DESC, Country ASC NULLS LAST LIMIT 10
"""

PRODUCT_SALES_SQL = _WITH_CLEAN + """
SELECT StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS Total_Quantity,
       SUM(TotalPrice) AS Total_Revenue, COUNT(*) AS Order_Count
FROM clean GROUP BY 1, 2
ORDER BY Total_Quantity DESC, StockCode ASC, Description ASC NULLS LAST LIMIT 20
"""

_CUSTOMER_BEHAVIOR_GROUPS = _WITH_CLEAN + """
, g AS (
  SELECT CustomerID, COUNT(DISTINCT InvoiceNo) AS Total_Orders, SUM(TotalPrice) AS Total_Spent,
         AVG(TotalPrice) AS Avg_Order_Value, CAST(SUM(Quantity) AS BIGINT) AS Total_Items
  FROM clean GROUP BY CustomerID)
"""

CUSTOMER_BEHAVIOR_SQL = _CUSTOMER_BEHAVIOR_GROUPS + """
SELECT * FROM g ORDER BY Total_Spent DESC, CustomerID ASC LIMIT 10
"""

CUSTOMER_BEHAVIOR_OVERALL_SQL = _CUSTOMER_BEHAVIOR_GROUPS + """
SELECT AVG(Total_Orders) AS Avg_Orders_Per_Customer, AVG(Total_Spent) AS Avg_Spent_Per_Customer,
       AVG(Avg_Order_Value) AS Overall_Avg_Order_Value
FROM g
"""

CALENDAR_PARTS_SQL = _WITH_CLEAN + """
SELECT *, CAST(year(InvoiceDate) AS INT) AS Year, CAST(month(InvoiceDate) AS INT) AS Month,
       CAST(dayofweek(InvoiceDate) + 1 AS INT) AS DayOfWeek, CAST(hour(InvoiceDate) AS INT) AS Hour
FROM clean
"""

MONTHLY_SALES_SQL = _WITH_CLEAN + """
SELECT CAST(year(InvoiceDate) AS INT) AS Year, CAST(month(InvoiceDate) AS INT) AS Month,
       SUM(TotalPrice) AS Revenue, COUNT(*) AS Orders
FROM clean GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

WEEKDAY_SALES_SQL = _WITH_CLEAN + """
SELECT CAST(dayofweek(InvoiceDate) + 1 AS INT) AS DayOfWeek, SUM(TotalPrice) AS Revenue,
       COUNT(*) AS Orders
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

HOURLY_SALES_SQL = _WITH_CLEAN + """
SELECT CAST(hour(InvoiceDate) AS INT) AS Hour, SUM(TotalPrice) AS Revenue, COUNT(*) AS Orders
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

COUNTRY_MONTHLY_SALES_SQL = _WITH_CLEAN + """
SELECT Country, CAST(year(InvoiceDate) AS INT) AS Year, CAST(month(InvoiceDate) AS INT) AS Month,
       SUM(TotalPrice) AS Revenue, COUNT(*) AS Orders, COUNT(DISTINCT CustomerID) AS Customers
FROM clean GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = _WITH_CLEAN + """
, g AS (SELECT Country, StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS TotalQuantitySold
        FROM clean GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY TotalQuantitySold DESC,
             StockCode ASC, Description ASC NULLS LAST) AS INT) AS rank FROM g)
SELECT Country, rank, StockCode, Description, TotalQuantitySold FROM r WHERE rank <= 3
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = _WITH_CLEAN + """
, g AS (SELECT Country, CustomerID, COUNT(DISTINCT InvoiceNo) AS TotalOrders,
               SUM(TotalPrice) AS TotalSpent FROM clean GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY TotalSpent DESC,
             CustomerID ASC) AS INT) AS rank FROM g)
SELECT Country, rank, CustomerID, TotalOrders, TotalSpent FROM r WHERE rank <= 5
"""

DISTINCT_COUNTS_SQL = _WITH_CLEAN + """
SELECT COUNT(DISTINCT InvoiceNo) AS Unique_Invoices, COUNT(DISTINCT StockCode) AS Unique_Products,
       COUNT(DISTINCT CustomerID) AS Unique_Customers, COUNT(DISTINCT Country) AS Unique_Countries
FROM clean
"""

# Every purchase and return one row, in order of time; purchases of the same minute first.
RETURN_MATCHING_SQL = _WITH_CLEAN + r"""
, moves AS (
  SELECT CustomerID, StockCode, InvoiceDate AS moment, Quantity AS bought, 0 AS returned FROM clean
  UNION ALL
  SELECT CustomerID, StockCode,
         CASE WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS moment, 0, -Quantity
  FROM invoice_lines WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0 AND CustomerID IS NOT NULL),
running AS (
  SELECT *, SUM(returned - bought) OVER (PARTITION BY CustomerID, StockCode ORDER BY moment, returned ROWS UNBOUNDED PRECEDING) AS excess
  FROM moves WHERE moment IS NOT NULL),
pairs AS (
  SELECT CustomerID, StockCode, SUM(bought) AS bought, SUM(returned) AS returned, GREATEST(MAX(excess), 0) AS unmatched
  FROM running GROUP BY 1, 2)
SELECT CustomerID, StockCode, CAST(bought AS BIGINT) AS bought_units, CAST(returned AS BIGINT) AS returned_units,
       CAST(returned - unmatched AS BIGINT) AS matched_units, CAST(unmatched AS BIGINT) AS unmatched_units,
       CAST(bought - returned + unmatched AS BIGINT) AS net_units
FROM pairs WHERE returned > 0
"""

BOUGHT_TOGETHER_SQL = _WITH_CLEAN + """
, items AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean),
held AS (SELECT StockCode, COUNT(*) AS baskets FROM items GROUP BY 1),
pairs AS (
  SELECT a.StockCode, b.StockCode AS companion, COUNT(*) AS baskets_together
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY baskets_together DESC, companion) AS INT) AS rank FROM pairs)
SELECT r.StockCode, rank, companion, baskets_together, baskets_together / a.baskets AS confidence,
       (baskets_together / a.baskets) / (b.baskets / (SELECT COUNT(DISTINCT InvoiceNo) FROM items)) AS lift
FROM ranked r JOIN held a ON r.StockCode = a.StockCode JOIN held b ON r.companion = b.StockCode WHERE rank <= 5
"""

CUSTOMER_RFM_SQL = _WITH_CLEAN + """
, dated AS (SELECT * FROM clean WHERE InvoiceDate IS NOT NULL AND isfinite(TotalPrice)),
customers AS (
  SELECT CustomerID, CAST(date_diff('day', MAX(InvoiceDate), (SELECT MAX(InvoiceDate) FROM dated)) AS INT) AS recency_days,
         COUNT(DISTINCT InvoiceNo) AS frequency, ROUND(SUM(TotalPrice), 2) AS monetary
  FROM dated GROUP BY 1)
SELECT *, CAST(1 + (5 * (RANK() OVER (ORDER BY recency_days DESC) - 1)) // COUNT(*) OVER () AS INT) AS r_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY frequency) - 1)) // COUNT(*) OVER () AS INT) AS f_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY monetary) - 1)) // COUNT(*) OVER () AS INT) AS m_score
FROM customers
"""
