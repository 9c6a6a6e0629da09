"""Reference SQL (DuckDB dialect) for historical lifetime value."""

from clientele.plans.rfm_sql import PREPARED_LINES_CTE, RFM_METRICS_CTE

CUSTOMER_TOTALS_SQL = "WITH " + PREPARED_LINES_CTE + """
SELECT customer_id, count(*) AS total_transaction, sum(quantity) AS total_unit,
       sum(total_price) AS total_price
FROM prepared GROUP BY customer_id
"""

REPEAT_RATE_SQL = "WITH " + RFM_METRICS_CTE + """
SELECT count(*) AS n_customers, count(*) FILTER (WHERE frequency > 1) AS n_repeat,
       count(*) FILTER (WHERE frequency > 1) / count(*) AS repeat_rate,
       1 - count(*) FILTER (WHERE frequency > 1) / count(*) AS churn_rate
FROM rfm
"""

HISTORICAL_CLTV_CTE = RFM_METRICS_CTE + """,
stats AS (SELECT count(*) AS n, 1 - count(*) FILTER (WHERE frequency > 1) / count(*) AS churn
          FROM rfm),
valued AS (
  SELECT customer_id, frequency, monetary, monetary / frequency AS avg_order_value,
         frequency / n AS purchase_frequency, 0.05 * monetary AS profit_margin,
         (monetary / frequency) * (frequency / n) AS customer_value,
         CASE WHEN churn = 0 THEN NULL
              ELSE (monetary / frequency) * (frequency / n) / churn * (0.05 * monetary) END AS cltv
  FROM rfm, stats
),
scaled AS (
  SELECT v.*, CASE WHEN cltv IS NULL THEN NULL WHEN hi = lo THEN 1.0
                   ELSE 1 + 99 * (cltv - lo) / (hi - lo) END AS scaled_cltv
  FROM valued v, (SELECT min(cltv) AS lo, max(cltv) AS hi FROM valued)
)"""

HISTORICAL_CLTV_SQL = "WITH " + HISTORICAL_CLTV_CTE + "\nSELECT * FROM scaled"

HISTORICAL_CLTV_TIERS_SQL = "WITH " + HISTORICAL_CLTV_CTE + """,
nonnull AS (SELECT * FROM scaled WHERE scaled_cltv IS NOT NULL),
e AS (SELECT list_sort(list(scaled_cltv)) AS l, count(*) AS n FROM nonnull)
SELECT customer_id, scaled_cltv,
       ['C', 'B', 'A'][1 + CAST(scaled_cltv > l[(n - 1) * 1 // 3 + 1] AS INT)
                         + CAST(scaled_cltv > l[(n - 1) * 2 // 3 + 1] AS INT)] AS tier
FROM nonnull, e
"""

HISTORICAL_CLTV_REPORT_CTE = """
raw_lines AS (
  SELECT * FROM invoice_lines WHERE sheet = '2010-2011'
    AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0
),
totals AS (
  SELECT customer_id, count(*) AS total_transaction, sum(quantity) AS total_unit,
         sum(quantity * price) AS total_price
  FROM raw_lines GROUP BY customer_id
),
stats AS (SELECT count(*) AS n, 1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) AS churn
          FROM totals),
valued AS (
  SELECT t.*, total_price / total_transaction AS avg_order_value,
         total_transaction / n AS purchase_frequency, 0.05 * total_price AS profit_margin,
         (total_price / total_transaction) * (total_transaction / n) AS customer_value,
         CASE WHEN churn = 0 THEN NULL ELSE (total_price / total_transaction)
              * (total_transaction / n) / churn * (0.05 * total_price) END AS cltv
  FROM totals t, stats
),
scaled AS (
  SELECT v.*, CASE WHEN cltv IS NULL THEN NULL WHEN hi = lo THEN 1.0
                   ELSE 1 + 99 * (cltv - lo) / (hi - lo) END AS scaled_cltv
  FROM valued v, (SELECT min(cltv) AS lo, max(cltv) AS hi FROM valued)
),
e AS (SELECT list_sort(list(scaled_cltv)) AS l, count(scaled_cltv) AS n FROM scaled),
report AS (
  SELECT customer_id, total_transaction, total_unit, total_price, avg_order_value,
         purchase_frequency, profit_margin, customer_value, cltv, scaled_cltv,
         CASE WHEN scaled_cltv IS NOT NULL THEN
           ['D', 'C', 'B', 'A'][1 + CAST(scaled_cltv > l[(n - 1) * 1 // 4 + 1] AS INT)
                                  + CAST(scaled_cltv > l[(n - 1) * 2 // 4 + 1] AS INT)
                                  + CAST(scaled_cltv > l[(n - 1) * 3 // 4 + 1] AS INT)] END AS segment
  FROM scaled, e
)"""

HISTORICAL_CLTV_REPORT_SQL = "WITH " + HISTORICAL_CLTV_REPORT_CTE + "\nSELECT * FROM report"

CLTV_SEGMENT_SUMMARY_SQL = "WITH " + HISTORICAL_CLTV_REPORT_CTE + """
SELECT segment, count(*) AS n_customers,
       avg(total_transaction) AS total_transaction_mean, sum(total_transaction) AS total_transaction_sum,
       avg(total_unit) AS total_unit_mean, sum(total_unit) AS total_unit_sum,
       avg(total_price) AS total_price_mean, sum(total_price) AS total_price_sum,
       avg(cltv) AS cltv_mean, sum(cltv) AS cltv_sum
FROM report WHERE segment IS NOT NULL GROUP BY segment
"""
