"""Reference SQL (DuckDB dialect) for cohorts and retention."""

from clientele.plans.rfm_sql import PREPARED_LINES_CTE

COHORT_LINES_CTE = """
base AS (
  SELECT invoice, stock_code, invoice_date, customer_id,
         CAST(date_trunc('month', invoice_date) AS DATE) AS order_month
  FROM invoice_lines WHERE sheet = '2010-2011' AND customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(order_month) AS cohort FROM base GROUP BY customer_id),
tagged AS (SELECT b.*, f.cohort FROM base b JOIN firsts f USING (customer_id))"""

RETENTION_TAIL = """,
activity AS (
  SELECT cohort, order_month,
         CAST(12 * (year(order_month) - year(cohort)) + month(order_month) - month(cohort) AS INT)
           AS period_number,
         count(DISTINCT customer_id) AS n_customers
  FROM tagged GROUP BY cohort, order_month
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM tagged GROUP BY cohort),
retention AS (
  SELECT a.cohort, a.order_month, a.period_number, a.n_customers, s.cohort_size,
         a.n_customers / s.cohort_size AS retention
  FROM activity a JOIN sizes s USING (cohort)
)"""

ASSIGN_COHORTS_SQL = "WITH " + COHORT_LINES_CTE + """
SELECT invoice, stock_code, invoice_date, customer_id, order_month, cohort FROM tagged
"""

COHORT_SIZES_SQL = "WITH " + COHORT_LINES_CTE + """
SELECT cohort, count(DISTINCT customer_id) AS n_customers FROM tagged GROUP BY cohort
"""

COHORT_ACTIVITY_SQL = "WITH " + COHORT_LINES_CTE + RETENTION_TAIL + """
SELECT cohort, order_month, period_number, n_customers FROM activity
"""

COHORT_RETENTION_SQL = "WITH " + COHORT_LINES_CTE + RETENTION_TAIL + "\nSELECT * FROM retention"

COHORT_RETENTION_WIDE_SQL = "WITH " + COHORT_LINES_CTE + RETENTION_TAIL + "\nSELECT cohort, cohort_size, " + ", ".join(
    f"max(CASE WHEN period_number = {p} THEN retention END) AS p{p}" for p in range(13)
) + "\nFROM retention GROUP BY cohort, cohort_size"

LEGACY_LINES_CTE = """
conformed AS (
  SELECT invoiceno AS invoice, stockcode AS stock_code,
         strptime(invoicedate, '%m/%d/%Y %H:%M') AS invoice_date,
         CAST(customerid AS BIGINT) AS customer_id
  FROM legacy_lines
  WHERE try_strptime(invoicedate, '%m/%d/%Y %H:%M') IS NOT NULL
    AND customerid IS NOT NULL AND regexp_full_match(customerid, '[0-9]+')
),
base AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS order_month FROM conformed),
firsts AS (SELECT customer_id, min(order_month) AS cohort FROM base GROUP BY customer_id),
tagged AS (SELECT b.*, f.cohort FROM base b JOIN firsts f USING (customer_id))"""

COHORT_RETENTION_REPORT_SQL = "WITH " + LEGACY_LINES_CTE + RETENTION_TAIL + \
    "\nSELECT * FROM retention"

STREAM_COHORT_ACTIVITY_SQL = COHORT_RETENTION_SQL

COHORT_REVENUE_RETENTION_SQL = "WITH " + PREPARED_LINES_CTE + """,
per_month AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS order_month,
         sum(total_price) AS rev
  FROM prepared GROUP BY 1, 2
),
firsts AS (SELECT customer_id, min(order_month) AS cohort FROM per_month GROUP BY 1),
cells AS (
  SELECT cohort, order_month,
         CAST(12 * (year(order_month) - year(cohort)) + month(order_month) - month(cohort) AS INT)
           AS period_number,
         count(*) AS n_customers, sum(rev) AS revenue
  FROM per_month JOIN firsts USING (customer_id) GROUP BY cohort, order_month
)
SELECT cohort, order_month, period_number, n_customers, revenue,
       revenue / max(CASE WHEN period_number = 0 THEN revenue END) OVER (PARTITION BY cohort)
         AS revenue_ratio
FROM cells
"""
