"""Reference SQL (DuckDB dialect) for the lifetime-model inputs and closed-form scores."""

from clientele.plans.rfm_sql import PREPARED_LINES_CTE

LIFETIME_SUMMARY_CTE = PREPARED_LINES_CTE + """,
as_of AS (SELECT max(invoice_date) + INTERVAL 2 DAY AS as_of FROM prepared),
cust AS (
  SELECT customer_id, count(DISTINCT invoice) AS x,
         CAST(floor(date_diff('second', min(invoice_date), max(invoice_date)) / 86400.0) AS BIGINT)
           AS t_x_days,
         CAST(floor(date_diff('second', min(invoice_date), any_value(as_of)) / 86400.0) AS BIGINT)
           AS T_days,
         sum(total_price) / count(DISTINCT invoice) AS m
  FROM prepared, as_of GROUP BY customer_id
),
summary AS (
  SELECT customer_id, x, t_x_days, T_days, t_x_days / 7.0 AS t_x, T_days / 7.0 AS T, m
  FROM cust WHERE x > 1 AND m > 0
)"""

LIFETIME_SUMMARY_SQL = "WITH " + LIFETIME_SUMMARY_CTE + "\nSELECT * FROM summary"

EXPECTED_ORDER_VALUE_FIXED_SQL = "WITH " + LIFETIME_SUMMARY_CTE + """
SELECT customer_id, m, 6.25 * (15.44 + x * m) / (6.25 * x + 3.74 - 1) AS expected_average_profit
FROM summary
"""
