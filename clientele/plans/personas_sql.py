"""Reference SQL (DuckDB dialect) for app-user personas."""

BAND = """CASE WHEN {a} IS NULL OR {a} <= 0 THEN NULL WHEN {a} <= 18 THEN '0_18'
            WHEN {a} <= 24 THEN '19_24' WHEN {a} <= 30 THEN '25_30'
            WHEN {a} <= 51 THEN '31_50' ELSE '51+' END"""

AGE_BANDS_SQL = f"SELECT uid, age, {BAND.format(a='age')} AS age_band FROM users"

JOIN_SQL = """SELECT p.uid, p.date, p.price, u.country, u.device, u.gender, u.age
FROM purchases p JOIN users u ON p.uid = u.uid"""

PERSONA_INPUT_JOIN_SQL = JOIN_SQL

ROWS_CTE = f"""
joined AS ({JOIN_SQL}),
complete AS (
  SELECT *, {BAND.format(a='age')} AS age_band FROM joined
  WHERE uid IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL AND country IS NOT NULL
    AND device IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
),
banded AS (SELECT * FROM complete WHERE age_band IS NOT NULL)"""

QUARTILE_TAIL = """,
e AS (SELECT list_sort(list(price)) AS l, count(*) AS n FROM personas)
SELECT persona, price,
       ['D', 'C', 'B', 'A'][1 + CAST(price > l[(n - 1) * 1 // 4 + 1] AS INT)
                              + CAST(price > l[(n - 1) * 2 // 4 + 1] AS INT)
                              + CAST(price > l[(n - 1) * 3 // 4 + 1] AS INT)] AS segment
FROM personas, e"""

KEY = "country || '_' || upper(device) || '_' || gender || '_' || age_band"

PERSONA_CTE = "WITH " + ROWS_CTE + f""",
personas AS (SELECT {KEY} AS persona, avg(price) AS price FROM banded GROUP BY 1)"""

PERSONA_REPORT_SQL = PERSONA_CTE + QUARTILE_TAIL

PERSONA_VALUES_AGE_TOTAL_SQL = "WITH " + ROWS_CTE + f""",
totals AS (SELECT country, device, gender, age, age_band, sum(price) AS price FROM banded
           GROUP BY country, device, gender, age, age_band),
personas AS (SELECT {KEY} AS persona, avg(price) AS price FROM totals GROUP BY 1)""" + QUARTILE_TAIL

PERSONA_TIERS_FIXED_EDGES_SQL = PERSONA_CTE + """
SELECT persona, price, CASE WHEN price <= 350 THEN 'D' WHEN price <= 400 THEN 'C'
                            WHEN price <= 450 THEN 'B' ELSE 'A' END AS segment
FROM personas"""

CLASSIFY_NEW_USERS_SQL = PERSONA_CTE + f""",
e AS (SELECT list_sort(list(price)) AS l, count(*) AS n FROM personas),
tiers AS (
  SELECT persona, price,
         ['D', 'C', 'B', 'A'][1 + CAST(price > l[(n - 1) * 1 // 4 + 1] AS INT)
                                + CAST(price > l[(n - 1) * 2 // 4 + 1] AS INT)
                                + CAST(price > l[(n - 1) * 3 // 4 + 1] AS INT)] AS segment
  FROM personas, e
),
keyed AS (
  SELECT uid, country || '_' || upper(device) || '_' || gender || '_' || {BAND.format(a="age")}
           AS persona
  FROM new_users
)
SELECT k.uid, k.persona, t.price, t.segment FROM keyed k LEFT JOIN tiers t ON k.persona = t.persona"""

PERSONA_DRILL_DOWN_SQL = "WITH " + ROWS_CTE + """
SELECT 1 AS level, country, NULL AS device, NULL AS gender, NULL AS age_band,
       avg(price) AS price_mean, count(*) AS n FROM banded GROUP BY country
UNION ALL
SELECT 2, country, device, NULL, NULL, avg(price), count(*) FROM banded GROUP BY country, device
UNION ALL
SELECT 3, country, device, gender, NULL, avg(price), count(*) FROM banded
GROUP BY country, device, gender
UNION ALL
SELECT 4, country, device, gender, age_band, avg(price), count(*) FROM banded
GROUP BY country, device, gender, age_band"""

PERSONA_ACQUISITION_VALUE_SQL = f"""
WITH known AS (
  SELECT uid, {KEY} AS persona FROM (SELECT *, {BAND.format(a='age')} AS age_band FROM users)
  WHERE country IS NOT NULL AND device IS NOT NULL AND gender IS NOT NULL AND age_band IS NOT NULL),
joined AS (SELECT persona, known.uid, p.uid AS buyer, price FROM known LEFT JOIN purchases p ON p.uid = known.uid)
SELECT persona, count(DISTINCT uid) AS n_users, count(DISTINCT buyer) AS n_buyers,
       count(DISTINCT buyer) / count(DISTINCT uid) AS conversion, count(buyer) AS n_purchases,
       coalesce(sum(price), 0.0) AS revenue, coalesce(sum(price), 0.0) / count(DISTINCT uid) AS revenue_per_user
FROM joined GROUP BY persona
"""
