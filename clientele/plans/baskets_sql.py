"""Reference SQL (DuckDB dialect) for baskets."""

from clientele.plans.rfm_sql import PREPARED_LINES_CTE

BASKETS_CTE = PREPARED_LINES_CTE + """,
per_item AS (SELECT invoice, stock_code, sum(quantity) AS q FROM prepared GROUP BY 1, 2),
baskets AS (
  SELECT invoice,
         coalesce(list_sort(list(stock_code) FILTER (WHERE q > 0)), []) AS items
  FROM per_item GROUP BY invoice
)"""

INVOICE_BASKETS_SQL = "WITH " + BASKETS_CTE + "\nSELECT invoice, items FROM baskets"

BASKET_SIZES_SQL = "WITH " + BASKETS_CTE + \
    "\nSELECT invoice, CAST(len(items) AS INT) AS n_items FROM baskets"

ITEM_BASKET_COUNTS_SQL = "WITH " + BASKETS_CTE + """
SELECT stock_code, count(*) AS n_invoices FROM (SELECT unnest(items) AS stock_code FROM baskets)
GROUP BY stock_code
"""

# The ten nearest products by cosine. For one product, shared² / (baskets of the other) gives the same order; 18
# decimals tell such fractions apart up to a billion baskets.
SIMILAR_PRODUCTS_SQL = "WITH " + BASKETS_CTE + """,
entries AS (SELECT invoice, unnest(items) AS code FROM baskets),
products AS (SELECT * FROM entries WHERE regexp_matches(code, '^[0-9]')),
sizes AS (SELECT code, count(*) AS n FROM products GROUP BY 1),
shared AS (SELECT a.code AS a, b.code AS b, count(*) AS n FROM products a JOIN products b USING (invoice)
           WHERE a.code <> b.code GROUP BY 1, 2),
sized AS (SELECT a, b, shared.n, sa.n AS na, sb.n AS nb FROM shared
          JOIN sizes sa ON sa.code = a JOIN sizes sb ON sb.code = b),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY
    (CAST(n * n AS HUGEINT) * 1000000000000000000) // nb DESC, b) AS rank
  FROM sized)
SELECT a AS stock_code, CAST(rank AS INT) AS rank, b AS similar_code, n AS n_baskets,
       n / sqrt(CAST(na AS DOUBLE) * nb) AS similarity
FROM ranked WHERE rank <= 10
"""
