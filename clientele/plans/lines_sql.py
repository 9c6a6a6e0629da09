"""Reference SQL (DuckDB dialect) for the line-level and sales results."""

from clientele.plans.rfm_sql import PREPARED_LINES_CTE

CANONICAL = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

SHEET_LINES_SQL = f"SELECT {CANONICAL} FROM invoice_lines WHERE sheet = '2010-2011'"

LOAD_SHEET_LINES_SQL = SHEET_LINES_SQL

COMPLETE = """invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL"""

DROP_NULL_LINES_SQL = f"SELECT * FROM ({SHEET_LINES_SQL}) WHERE {COMPLETE}"

DROP_CANCELLED_LINES_SQL = (f"SELECT * FROM ({SHEET_LINES_SQL}) "
                            "WHERE invoice IS NULL OR NOT contains(invoice, 'C')")

REPEATED_LINE_GROUPS_SQL = f"""
SELECT invoice, stock_code, quantity * price AS line_total, count(*) AS n_rows,
       max(quantity) AS max_quantity, sum(price) AS sum_price
FROM ({SHEET_LINES_SQL}) WHERE {COMPLETE}
GROUP BY invoice, stock_code, quantity * price
"""

SHEET_OVERLAP_LINES_SQL = f"""
SELECT {CANONICAL},
       count(*) FILTER (WHERE sheet = '2009-2010') AS n_first,
       count(*) FILTER (WHERE sheet = '2010-2011') AS n_second
FROM invoice_lines WHERE sheet IN ('2009-2010', '2010-2011')
GROUP BY {CANONICAL}
HAVING count(*) FILTER (WHERE sheet = '2009-2010') > 0
   AND count(*) FILTER (WHERE sheet = '2010-2011') > 0
"""

# A line as often as the sheet with most copies of it has it.
COMBINED_LINE_HISTORY_SQL = f"""
WITH per_sheet AS (SELECT {CANONICAL}, sheet, count(*) AS n FROM invoice_lines GROUP BY ALL),
most AS (SELECT {CANONICAL}, max(n) AS copies FROM per_sheet GROUP BY {CANONICAL})
SELECT {CANONICAL} FROM most, unnest(range(copies))
"""

PRODUCT_NAMES_SQL = f"""
SELECT stock_code, description FROM (
  SELECT stock_code, description,
         row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date, description) AS rn
  FROM ({SHEET_LINES_SQL}) WHERE stock_code IS NOT NULL AND description IS NOT NULL)
WHERE rn = 1
"""

COUNTRY_LINE_COUNTS_SQL = f"""
SELECT country, count(*) AS n_lines,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INT) AS rank
FROM ({SHEET_LINES_SQL}) WHERE country IS NOT NULL GROUP BY country
"""

CONFORM_LEGACY_LINES_SQL = """
SELECT invoiceno AS invoice, stockcode AS stock_code, description,
       CAST(quantity AS DOUBLE) AS quantity,
       strptime(invoicedate, '%m/%d/%Y %H:%M') AS invoice_date,
       unitprice AS price, CAST(customerid AS BIGINT) AS customer_id, country
FROM legacy_lines
WHERE try_strptime(invoicedate, '%m/%d/%Y %H:%M') IS NOT NULL
  AND (customerid IS NULL OR regexp_full_match(customerid, '[0-9]+'))
"""

OUTLIER_FENCE_ROWS_CTE = f"""
kept_rows AS (
  SELECT * FROM ({SHEET_LINES_SQL})
  WHERE {COMPLETE} AND NOT contains(invoice, 'C') AND quantity > 0
)"""

PREPARED = "WITH " + PREPARED_LINES_CTE

ENTITY_COUNTS_SQL = PREPARED + """
SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_invoices,
       count(DISTINCT stock_code) AS n_products, count(DISTINCT CAST(invoice_date AS DATE)) AS n_days,
       count(*) AS n_lines
FROM prepared
"""

DESCRIBE_MEASURES_SQL = PREPARED + """,
long AS (
  SELECT 'quantity' AS column_name, quantity AS v FROM prepared
  UNION ALL SELECT 'price', price FROM prepared
  UNION ALL SELECT 'total_price', total_price FROM prepared
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY column_name
"""

CUSTOMER_ACTIVITY_SQL = PREPARED + """
SELECT customer_id, count(DISTINCT invoice) AS n_invoices, count(DISTINCT stock_code) AS n_products,
       sum(quantity) AS n_units, count(*) AS n_lines
FROM prepared GROUP BY customer_id
"""

PRODUCT_SALES_SQL = PREPARED + """
SELECT stock_code, count(*) AS line_count, sum(quantity) AS quantity, sum(total_price) AS revenue
FROM prepared GROUP BY stock_code
"""

COUNTRY_SUMMARY_SQL = PREPARED + """
SELECT country, count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_invoices,
       count(DISTINCT stock_code) AS n_products, count(*) AS line_count,
       sum(total_price) AS revenue, sum(total_price) / count(*) AS mean_line_revenue
FROM prepared GROUP BY country
"""

DAILY_SALES_SQL = PREPARED + """
SELECT CAST(invoice_date AS DATE) AS sale_date, count(DISTINCT invoice) AS n_invoices,
       count(DISTINCT stock_code) AS n_products, sum(quantity) AS units, sum(total_price) AS revenue
FROM prepared GROUP BY 1
"""

MONTHLY_SALES_SQL = PREPARED + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
       strftime(date_trunc('month', invoice_date), '%Y-%m') AS month_label,
       count(DISTINCT invoice) AS n_invoices, count(DISTINCT stock_code) AS n_products,
       sum(quantity) AS units, sum(total_price) AS revenue
FROM prepared GROUP BY 1, 2
"""

COUNTRY_CUSTOMERS_SQL = PREPARED + """
SELECT DISTINCT customer_id FROM prepared WHERE country = 'Germany'
"""

# Cancellations that reverse no purchase: the largest excess over the purchases up to any moment.
NET_CUSTOMER_REVENUE_SQL = f"""
WITH moves AS (
  SELECT customer_id, stock_code, price, abs(quantity) AS units, invoice_date, contains(invoice, 'C') AS cancels
  FROM ({SHEET_LINES_SQL}) WHERE {COMPLETE}
    AND ((quantity > 0 AND NOT contains(invoice, 'C')) OR (quantity < 0 AND contains(invoice, 'C')))),
running AS (
  SELECT *, sum(CASE WHEN cancels THEN 1 ELSE -1 END) OVER (
    PARTITION BY customer_id, stock_code, price, units ORDER BY invoice_date, cancels
    ROWS UNBOUNDED PRECEDING) AS excess
  FROM moves),
groups AS (
  SELECT customer_id, units * price AS amount, count(*) FILTER (WHERE NOT cancels) AS bought,
         count(*) FILTER (WHERE cancels) AS cancelled,
         count(*) FILTER (WHERE cancels) - greatest(0, max(excess)) AS n_reversed
  FROM running GROUP BY customer_id, stock_code, price, units)
SELECT customer_id, sum(amount * bought) AS gross_revenue, sum(amount * (bought - n_reversed)) AS net_revenue,
       CAST(sum(cancelled) AS BIGINT) AS n_cancellations, CAST(sum(n_reversed) AS BIGINT) AS n_reversed
FROM groups GROUP BY customer_id HAVING sum(bought) > 0
"""

# Streamed daily sales: kept lines, no capping.
STREAM_DAILY_SALES_SQL = f"""
WITH {OUTLIER_FENCE_ROWS_CTE}
SELECT CAST(invoice_date AS DATE) AS sale_date, count(DISTINCT invoice) AS n_invoices,
       count(DISTINCT stock_code) AS n_products, sum(quantity) AS units,
       sum(quantity * price) AS revenue
FROM kept_rows GROUP BY 1
"""

STREAM_CUSTOMER_UPSERT_SQL = f"""
WITH {OUTLIER_FENCE_ROWS_CTE}
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice) AS n_invoices, count(*) AS n_lines,
       sum(quantity * price) AS revenue
FROM kept_rows GROUP BY customer_id
"""

# Profile of every invoice_lines column; Spark's type names are stated per column.
_PROFILE_TYPES = [("invoice", "string"), ("stock_code", "string"), ("description", "string"),
                  ("quantity", "double"), ("invoice_date", "timestamp_ntz"), ("price", "double"),
                  ("customer_id", "bigint"), ("country", "string"), ("sheet", "string")]
_NUMERIC = {"quantity", "price", "customer_id"}


def _profile_row(column: str, type_name: str) -> str:
    if column in _NUMERIC:
        qs = ", ".join(f"quantile_cont(CAST({column} AS DOUBLE), {p})"
                       for p in ("0.0", "0.05", "0.5", "0.95", "0.99", "1.0"))
    else:
        qs = ", ".join(["CAST(NULL AS DOUBLE)"] * 6)
    return (f"SELECT '{column}' AS column_name, '{type_name}' AS data_type, count(*) AS n_rows, "
            f"count(*) - count({column}) AS n_nulls, {qs} FROM invoice_lines")


PROFILE_LINES_SQL = (
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(_profile_row(c, t) for c, t in _PROFILE_TYPES)
    + "\n) t(column_name, data_type, n_rows, n_nulls, q00, q05, q50, q95, q99, q100)")
