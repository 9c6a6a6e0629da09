"""Reference SQL (DuckDB dialect) for the timing of purchases."""

from clientele.plans.lines_sql import COMPLETE
from clientele.plans.rfm_sql import PREPARED_LINES_CTE

PURCHASES_CTE = f"""
purchases_kept AS (
  SELECT customer_id, stock_code, CAST(invoice_date AS DATE) AS day FROM invoice_lines
  WHERE {COMPLETE} AND NOT contains(invoice, 'C') AND quantity > 0)"""

CUSTOMER_BASE_FLOW_SQL = f"""
WITH {PURCHASES_CTE},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS m FROM purchases_kept),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM active),
firsts AS (SELECT customer_id, min(m) AS first_month FROM active GROUP BY 1),
grid AS (
  SELECT months.m, f.first_month, a.m IS NOT NULL AS now, b.m IS NOT NULL AS before
  FROM months CROSS JOIN firsts f
  LEFT JOIN active a ON a.customer_id = f.customer_id AND a.m = months.m
  LEFT JOIN active b ON b.customer_id = f.customer_id AND b.m = months.m - INTERVAL 1 MONTH)
SELECT m AS month_start, count(*) FILTER (WHERE now) AS n_active,
       count(*) FILTER (WHERE now AND first_month = m) AS n_new,
       count(*) FILTER (WHERE now AND before) AS n_retained,
       count(*) FILTER (WHERE now AND NOT before AND first_month < m) AS n_returned,
       count(*) FILTER (WHERE before AND NOT now) AS n_lapsed
FROM grid GROUP BY m
"""

REORDER_REMINDERS_SQL = f"""
WITH {PURCHASES_CTE},
days AS (SELECT DISTINCT customer_id, stock_code, day FROM purchases_kept
         WHERE regexp_matches(stock_code, '^[0-9]')),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS gap FROM days),
regular AS (
  SELECT customer_id, stock_code, count(*) AS n_days, max(day) AS last_date, median(gap) AS gap_median
  FROM gaps GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT *, CAST((SELECT max(day) FROM days) - last_date AS INT) AS days_since,
       (SELECT max(day) FROM days) - last_date >= gap_median AS is_due
FROM regular
"""

FOLLOW_UP_PRODUCTS_SQL = f"""
WITH {PREPARED_LINES_CTE},
starts AS (SELECT customer_id, stock_code, min(CAST(invoice_date AS DATE)) AS start FROM prepared
           WHERE regexp_matches(stock_code, '^[0-9]') GROUP BY 1, 2),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM starts),
buyers AS (SELECT stock_code, count(*) AS n FROM starts GROUP BY 1),
pairs AS (
  SELECT a.stock_code AS first_code, b.stock_code AS next_code, count(*) AS n_customers,
         median(b.start - a.start) AS days_median
  FROM starts a JOIN starts b ON a.customer_id = b.customer_id AND a.start < b.start GROUP BY 1, 2)
SELECT first_code, next_code, n_customers, n_customers / a.n AS confidence,
       (n_customers / a.n) / (b.n / everyone.n) AS lift, days_median
FROM pairs JOIN buyers a ON a.stock_code = first_code JOIN buyers b ON b.stock_code = next_code, everyone
WHERE 100 * n_customers >= everyone.n
"""
