"""Reference SQL (DuckDB dialect) for the RFM results, used to test the Spark plans.

Each constant reads the raw tables under their own names and states the result
independently of the Spark code path.
"""

# Prepared lines of sheet 2010-2011: complete, not cancelled, positive quantity,
# quantity and price capped at q99 + 1.5·(q99 − q01), with total_price.
PREPARED_LINES_CTE = """
raw_lines AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM invoice_lines WHERE sheet = '2010-2011'
),
kept_lines AS (
  SELECT * FROM raw_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0
),
line_fences AS (
  SELECT quantile_cont(quantity, 0.01) AS q_lo, quantile_cont(quantity, 0.99) AS q_hi,
         quantile_cont(price, 0.01) AS p_lo, quantile_cont(price, 0.99) AS p_hi
  FROM kept_lines
),
capped_lines AS (
  SELECT invoice, stock_code, description,
         CASE WHEN quantity > q_hi + 1.5 * (q_hi - q_lo) THEN q_hi + 1.5 * (q_hi - q_lo) ELSE quantity END AS quantity,
         invoice_date,
         CASE WHEN price > p_hi + 1.5 * (p_hi - p_lo) THEN p_hi + 1.5 * (p_hi - p_lo) ELSE price END AS price,
         customer_id, country
  FROM kept_lines, line_fences
),
prepared AS (
  SELECT *, quantity * price AS total_price FROM capped_lines
)"""

PREPARED_LINES_SQL = "WITH " + PREPARED_LINES_CTE + "\nSELECT * FROM prepared"

OUTLIER_FENCES_SQL = "WITH " + PREPARED_LINES_CTE + """
SELECT 'quantity' AS column_name, q_lo, q_hi, q_lo - 1.5 * (q_hi - q_lo) AS low_limit,
       q_hi + 1.5 * (q_hi - q_lo) AS up_limit FROM line_fences
UNION ALL
SELECT 'price', p_lo, p_hi, p_lo - 1.5 * (p_hi - p_lo), p_hi + 1.5 * (p_hi - p_lo) FROM line_fences
"""

RFM_METRICS_CTE = PREPARED_LINES_CTE + """,
cust AS (
  SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice) AS frequency,
         sum(total_price) AS monetary
  FROM prepared GROUP BY customer_id
),
as_of AS (SELECT max(invoice_date) + INTERVAL 2 DAY AS as_of FROM prepared),
rfm AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', last_purchase, as_of) / 86400.0) AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency, monetary
  FROM cust, as_of WHERE monetary > 0
)"""

RFM_METRICS_SQL = "WITH " + RFM_METRICS_CTE + "\nSELECT * FROM rfm"

RFM_SCORES_CTE = RFM_METRICS_CTE + """,
sorted_values AS (
  SELECT list_sort(list(recency)) AS rl, list_sort(list(monetary)) AS ml, count(*) AS n FROM rfm
),
frank AS (
  SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM rfm
),
scores AS (
  SELECT r.customer_id, r.recency, r.frequency, r.monetary,
    CAST(6 - (1 + CAST(r.recency > rl[(n - 1) * 1 // 5 + 1] AS INT)
                + CAST(r.recency > rl[(n - 1) * 2 // 5 + 1] AS INT)
                + CAST(r.recency > rl[(n - 1) * 3 // 5 + 1] AS INT)
                + CAST(r.recency > rl[(n - 1) * 4 // 5 + 1] AS INT)) AS INT) AS recency_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((f.rk - 1) * 5 + n - 2) // (n - 1)) END AS INT)
      AS frequency_score,
    CAST(1 + CAST(r.monetary > ml[(n - 1) * 1 // 5 + 1] AS INT)
           + CAST(r.monetary > ml[(n - 1) * 2 // 5 + 1] AS INT)
           + CAST(r.monetary > ml[(n - 1) * 3 // 5 + 1] AS INT)
           + CAST(r.monetary > ml[(n - 1) * 4 // 5 + 1] AS INT) AS INT) AS monetary_score
  FROM rfm r JOIN frank f USING (customer_id), sorted_values
),
scored AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR)
            || CAST(monetary_score AS VARCHAR) AS rfm_score
  FROM scores
)"""

RFM_SCORES_SQL = "WITH " + RFM_SCORES_CTE + "\nSELECT * FROM scored"

RFM_SEGMENTS_CTE = RFM_SCORES_CTE + """,
segmented AS (
  SELECT *, CASE
    WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
    WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
    WHEN recency_score <= 2 THEN 'cant_loose'
    WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
    WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
    WHEN recency_score IN (3, 4) AND frequency_score >= 4 THEN 'loyal_customers'
    WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
    WHEN recency_score = 5 AND frequency_score = 1 THEN 'new_customers'
    WHEN frequency_score IN (2, 3) THEN 'potential_loyalists'
    ELSE 'champions' END AS rfm_segment
  FROM scored
)"""

RFM_SEGMENTS_SQL = "WITH " + RFM_SEGMENTS_CTE + "\nSELECT * FROM segmented"

RFM_SEGMENT_PROFILE_SQL = "WITH " + RFM_SEGMENTS_CTE + """
SELECT rfm_segment, count(*) AS n_customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean,
       CAST(round_even(avg(recency_score), 0) AS BIGINT) AS recency_score_mean,
       CAST(round_even(avg(frequency_score), 0) AS BIGINT) AS frequency_score_mean,
       CAST(round_even(avg(monetary_score), 0) AS BIGINT) AS monetary_score_mean
FROM segmented GROUP BY rfm_segment
"""

SEGS = "WITH " + RFM_SEGMENTS_CTE

RFM_GRID_SQL = "WITH " + RFM_SCORES_CTE + """
SELECT recency_score, frequency_score, count(*) AS n, avg(monetary) AS monetary_mean,
       CASE WHEN count(*) > 1 THEN avg(monetary) - 1.96 * stddev_samp(monetary) / sqrt(count(*)) END
         AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(monetary) + 1.96 * stddev_samp(monetary) / sqrt(count(*)) END
         AS ci_high
FROM scored GROUP BY recency_score, frequency_score
"""

RFM_MONETARY_GRIDS_SQL = "WITH " + RFM_SCORES_CTE + """,
both_grids AS (
  SELECT 'recency' AS grid, recency_score AS score, monetary_score, monetary FROM scored
  UNION ALL SELECT 'frequency', frequency_score, monetary_score, monetary FROM scored)
SELECT grid, score, monetary_score, count(*) AS n, avg(monetary) AS monetary_mean,
       CASE WHEN count(*) > 1 THEN avg(monetary) - 1.96 * stddev_samp(monetary) / sqrt(count(*)) END
         AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(monetary) + 1.96 * stddev_samp(monetary) / sqrt(count(*)) END
         AS ci_high
FROM both_grids GROUP BY grid, score, monetary_score
"""

RFM_CODE_MEMBERS_SQL = "WITH " + RFM_SCORES_CTE + """
SELECT customer_id, recency, frequency, monetary FROM scored WHERE rfm_score = '555'
"""

EXPORT_SEGMENT_MEMBERS_SQL = SEGS + """
SELECT customer_id FROM segmented WHERE rfm_segment = 'new_customers'
"""

SEGMENT_LINES_SQL = SEGS + """
SELECT p.* FROM prepared p
WHERE p.customer_id IN (SELECT customer_id FROM segmented WHERE rfm_segment = 'at_risk')
"""

SEGMENT_MEAN_INTERVALS_SQL = SEGS + """
SELECT rfm_segment, count(*) AS n, avg(monetary) AS mean,
       CASE WHEN count(*) > 1 THEN avg(monetary) - 1.96 * stddev_samp(monetary) / sqrt(count(*)) END
         AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(monetary) + 1.96 * stddev_samp(monetary) / sqrt(count(*)) END
         AS ci_high
FROM segmented GROUP BY rfm_segment
"""

SEGMENT_BOX_STATS_SQL = SEGS + """,
q AS (
  SELECT rfm_segment, quantile_cont(monetary, 0.25) AS q1, quantile_cont(monetary, 0.5) AS median,
         quantile_cont(monetary, 0.75) AS q3
  FROM segmented GROUP BY rfm_segment
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.rfm_segment, q1, median, q3, iqr,
       min(CASE WHEN monetary >= lo THEN monetary END) AS lower_whisker,
       max(CASE WHEN monetary <= hi THEN monetary END) AS upper_whisker,
       count(*) FILTER (WHERE monetary < lo OR monetary > hi) AS n_outliers
FROM f JOIN segmented s USING (rfm_segment)
GROUP BY f.rfm_segment, q1, median, q3, iqr
"""

TOP_CUSTOMERS_SQL = "WITH " + RFM_METRICS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INT) AS rank,
       customer_id, monetary
FROM rfm ORDER BY monetary DESC, customer_id LIMIT 10
"""

VALUE_CONCENTRATION_SQL = "WITH " + RFM_METRICS_CTE + """,
ranked AS (SELECT monetary, row_number() OVER (ORDER BY monetary DESC, customer_id) AS rk,
                  count(*) OVER () AS n FROM rfm)
SELECT max(n) AS n_customers, CAST(floor(max(n) * 0.2) AS BIGINT) AS n_top,
       100.0 * sum(CASE WHEN rk <= floor(n * 0.2) THEN monetary ELSE 0 END) / sum(monetary)
         AS top_share_pct
FROM ranked
"""

SCALED_MONETARY_SQL = "WITH " + RFM_METRICS_CTE + """,
mm AS (SELECT min(monetary) AS lo, max(monetary) AS hi FROM rfm)
SELECT customer_id, monetary,
       CASE WHEN hi = lo THEN 1.0 ELSE 1 + 99 * (monetary - lo) / (hi - lo) END AS scaled
FROM rfm, mm
"""

MONETARY_HISTOGRAM_SQL = "WITH " + RFM_METRICS_CTE + """,
mm AS (SELECT min(monetary) AS lo, max(monetary) AS hi, (max(monetary) - min(monetary)) / 10 AS w
       FROM rfm),
bins AS (SELECT CAST(b AS INT) AS bin, lo + (b - 1) * w AS bin_low, lo + b * w AS bin_high
         FROM mm, range(1, 11) t(b)),
binned AS (
  SELECT 1 + sum(CASE WHEN monetary >= lo + j * w THEN 1 ELSE 0 END) AS bin
  FROM rfm, mm, range(1, 10) t(j) GROUP BY customer_id
)
SELECT bins.bin, bin_low, bin_high, count(binned.bin) AS n
FROM bins LEFT JOIN binned ON bins.bin = binned.bin
GROUP BY bins.bin, bin_low, bin_high
"""

PARETO_CTE = RFM_SEGMENTS_CTE + """,
tagged AS (
  SELECT p.*, s.rfm_segment AS segment FROM prepared p JOIN segmented s USING (customer_id)
  UNION ALL SELECT p.*, 'all' FROM prepared p
),
per_product AS (
  SELECT segment, stock_code, count(*) AS line_count, sum(quantity) AS quantity,
         sum(CAST(total_price AS DECIMAL(38, 10))) AS rev
  FROM tagged GROUP BY segment, stock_code
),
cum AS (
  SELECT *, sum(rev) OVER (PARTITION BY segment ORDER BY rev DESC, stock_code
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rev,
         sum(rev) OVER (PARTITION BY segment) AS total
  FROM per_product
),
pareto AS (
  SELECT segment, stock_code, line_count, quantity, CAST(rev AS DOUBLE) AS revenue,
         100.0 * CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_pct,
         100.0 * CAST(cum_rev AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_pct,
         cum_rev * 100 <= total * 80 AS in_cutoff
  FROM cum
)"""

SEGMENT_PRODUCT_PARETO_SQL = "WITH " + PARETO_CTE + "\nSELECT * FROM pareto"

RFM_CORE_PRODUCTS_SQL = "WITH " + PARETO_CTE + """,
inside AS (
  SELECT stock_code FROM pareto
  WHERE in_cutoff AND segment IN ('loyal_customers', 'need_attention', 'at_risk', 'all')
  GROUP BY stock_code HAVING count(*) = 4
)
SELECT stock_code, revenue, revenue_pct FROM pareto
WHERE segment = 'all' AND stock_code IN (SELECT stock_code FROM inside)
"""

RFM_EXPLORATION_REPORT_SQL = """
WITH lines AS (
  SELECT *, quantity * price AS total_price FROM invoice_lines
  WHERE sheet = '2010-2011' AND customer_id IS NOT NULL
    AND (invoice IS NULL OR NOT contains(invoice, 'C'))
),
as_of AS (SELECT max(invoice_date) + INTERVAL 2 DAY AS as_of FROM lines),
rfm AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', max(invoice_date), any_value(as_of)) / 86400.0) AS BIGINT)
           AS recency,
         count(*) AS frequency, sum(total_price) AS monetary
  FROM lines, as_of GROUP BY customer_id HAVING sum(total_price) > 0
),
s AS (SELECT list_sort(list(recency)) AS rl, list_sort(list(frequency)) AS fl,
             list_sort(list(monetary)) AS ml, count(*) AS n FROM rfm),
scores AS (
  SELECT r.*,
    6 - (1 + CAST(recency > rl[(n - 1) * 1 // 5 + 1] AS INT) + CAST(recency > rl[(n - 1) * 2 // 5 + 1] AS INT)
           + CAST(recency > rl[(n - 1) * 3 // 5 + 1] AS INT) + CAST(recency > rl[(n - 1) * 4 // 5 + 1] AS INT))
      AS recency_score,
    1 + CAST(frequency > fl[(n - 1) * 1 // 5 + 1] AS INT) + CAST(frequency > fl[(n - 1) * 2 // 5 + 1] AS INT)
      + CAST(frequency > fl[(n - 1) * 3 // 5 + 1] AS INT) + CAST(frequency > fl[(n - 1) * 4 // 5 + 1] AS INT)
      AS frequency_score,
    1 + CAST(monetary > ml[(n - 1) * 1 // 5 + 1] AS INT) + CAST(monetary > ml[(n - 1) * 2 // 5 + 1] AS INT)
      + CAST(monetary > ml[(n - 1) * 3 // 5 + 1] AS INT) + CAST(monetary > ml[(n - 1) * 4 // 5 + 1] AS INT)
      AS monetary_score
  FROM rfm r, s
),
segmented AS (
  SELECT *, CASE
    WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
    WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
    WHEN recency_score <= 2 THEN 'cant_loose'
    WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
    WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
    WHEN recency_score IN (3, 4) AND frequency_score >= 4 THEN 'loyal_customers'
    WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
    WHEN recency_score = 5 AND frequency_score = 1 THEN 'new_customers'
    WHEN frequency_score IN (2, 3) THEN 'potential_loyalists'
    ELSE 'champions' END AS rfm_segment
  FROM scores
)
SELECT rfm_segment, count(*) AS n_customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean,
       CAST(round_even(avg(recency_score), 0) AS BIGINT) AS recency_score_mean,
       CAST(round_even(avg(frequency_score), 0) AS BIGINT) AS frequency_score_mean,
       CAST(round_even(avg(monetary_score), 0) AS BIGINT) AS monetary_score_mean
FROM segmented GROUP BY rfm_segment
"""


def _segments_cte_for(source: str, suffix: str) -> str:
    """The segment CTE chain over relation ``source``, every name suffixed."""
    import re
    chain = RFM_SEGMENTS_CTE[len(PREPARED_LINES_CTE) + 1:]
    for name in ("sorted_values", "segmented", "scored", "scores", "frank", "as_of", "cust",
                 "rfm"):
        chain = re.sub(rf"\b{name}\b", f"{name}_{suffix}", chain)
    return re.sub(r"\bprepared\b", source, chain)


RFM_SEGMENT_TRANSITIONS_SQL = "WITH " + PREPARED_LINES_CTE + """,
early_lines AS (SELECT * FROM prepared WHERE invoice_date < TIMESTAMP '2011-07-01 00:00:00'),
""" + _segments_cte_for("early_lines", "e") + ",\n" + _segments_cte_for("prepared", "l") + """
SELECT e.rfm_segment AS from_segment, l.rfm_segment AS to_segment, count(*) AS n_customers
FROM segmented_e e FULL OUTER JOIN segmented_l l ON e.customer_id = l.customer_id
GROUP BY 1, 2
"""
