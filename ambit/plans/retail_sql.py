"""DuckDB SQL equivalents of the queries in ``retail.py``."""

from ambit.plans.inputs import EXPORT_COUNTRY, HOME_COUNTRY
from ambit.plans.inputs_sql import (
    DATED_PURCHASES,
    FIELDS,
    IS_PURCHASE,
    PAIRS,
    PURCHASES,
)

COUNT_ROWS = "SELECT count(*) AS n FROM invoice_rows"

FILTER_PURCHASES = f"SELECT {FIELDS} FROM {PURCHASES}"

FILTER_COUNTRY = f"{FILTER_PURCHASES} WHERE country = '{HOME_COUNTRY}'"

COUNTRY_PURCHASES = f"{FILTER_PURCHASES} WHERE country = '{EXPORT_COUNTRY}'"

PROJECT_PRODUCT_CUSTOMER = f"SELECT product_id, customer_id FROM {PURCHASES}"

DISTINCT_PAIRS = f"SELECT product_id, customer_id, count(*) AS n_purchases FROM {PURCHASES} GROUP BY ALL"

COUNT_PAIRS = f"SELECT count(*) AS n FROM {PAIRS}"

POPULARITY = f"SELECT product_id, count(*) AS popularity FROM {PAIRS} GROUP BY ALL"

POPULARITY_TWO_STAGE = POPULARITY

POPULARITY_LISTING = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id) AS place,
       popularity AS popularity_two_stage, popularity
FROM ({POPULARITY})"""

TOP_PRODUCTS = f"""
WITH usual AS (
    SELECT product_id, description FROM {PURCHASES} WHERE description IS NOT NULL
    GROUP BY product_id, description
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, description) = 1)
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS place,
       product_id, description, popularity
FROM ({POPULARITY}) LEFT JOIN usual USING (product_id)
QUALIFY place <= 100"""

POPULARITY_RANKING = f"""
SELECT product_id, popularity, row_number() OVER ranked AS place,
       rank() OVER (ORDER BY popularity DESC) AS shared_place,
       sum(popularity) OVER ranked / sum(popularity) OVER () AS cumulative_share
FROM ({POPULARITY})
WINDOW ranked AS (ORDER BY popularity DESC, product_id)"""

COUNTRY_COUNTS = f"""
SELECT CASE WHEN grouping(r.country) = 1 THEN 'total' ELSE 'country' END AS scope,
       coalesce(r.country, 'all') AS country,
       count(*) AS n_rows,
       count(*) FILTER (bought) AS n_purchases,
       count(DISTINCT (product_id, customer_id)) FILTER (bought) AS n_pairs,
       count(DISTINCT product_id) FILTER (bought) AS n_products,
       count(DISTINCT customer_id) FILTER (bought) AS n_customers
FROM (SELECT *, {IS_PURCHASE} AS bought FROM invoice_rows) r
GROUP BY ROLLUP (r.country)
HAVING r.country IS NOT NULL OR grouping(r.country) = 1"""

_LOCAL_POPULARITY = f"""(
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM {PURCHASES} WHERE country IS NOT NULL GROUP BY ALL)"""

POPULARITY_BY_COUNTRY = f"""
SELECT country, product_id, here.popularity, here.popularity / buyers AS reach,
       overall.popularity / (SELECT count(DISTINCT customer_id) FROM {PURCHASES}) AS overall_reach
FROM {_LOCAL_POPULARITY} here
JOIN (SELECT country, count(DISTINCT customer_id) AS buyers FROM {PURCHASES} GROUP BY ALL) USING (country)
JOIN ({POPULARITY}) overall USING (product_id)"""

TOP_PRODUCTS_BY_COUNTRY = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::INT AS place,
       product_id, popularity
FROM {_LOCAL_POPULARITY}
QUALIFY place <= 10"""

MONTHLY_TOP_PRODUCTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY popularity DESC, product_id) AS place
    FROM (SELECT month_start, product_id, count(DISTINCT customer_id) AS popularity
          FROM {DATED_PURCHASES} GROUP BY ALL))
SELECT now.month_start, now.place::INT AS place, now.product_id, now.popularity,
       earlier.place AS previous_place, earlier.popularity AS previous_popularity
FROM ranked now
LEFT JOIN ranked earlier
  ON earlier.product_id = now.product_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.place <= 20"""

ROLLING_POPULARITY = f"""
WITH visits AS (SELECT DISTINCT product_id, customer_id, invoice_day FROM {DATED_PURCHASES})
SELECT d.product_id, d.invoice_day,
       count(DISTINCT customer_id) FILTER (v.invoice_day = d.invoice_day) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (v.invoice_day > d.invoice_day - 7) AS buyers_7d,
       count(DISTINCT customer_id) AS buyers_28d
FROM (SELECT DISTINCT product_id, invoice_day FROM visits) d
JOIN visits v ON v.product_id = d.product_id AND v.invoice_day BETWEEN d.invoice_day - 27 AND d.invoice_day
GROUP BY d.product_id, d.invoice_day"""

POPULARITY_GROWTH = f"""
SELECT *, (sum(new_buyers) OVER (PARTITION BY product_id ORDER BY month_start))::BIGINT AS popularity
FROM (
    SELECT product_id, month_start,
           count(DISTINCT customer_id) FILTER (month_start = first_month) AS new_buyers,
           count(DISTINCT customer_id) FILTER (month_start > first_month) AS returning_buyers
    FROM (SELECT *, min(month_start) OVER (PARTITION BY product_id, customer_id) AS first_month
          FROM {DATED_PURCHASES})
    GROUP BY product_id, month_start)"""

CO_PURCHASED_PRODUCTS = f"""
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_id)::INT AS place,
       other_id, shared_buyers, shared_buyers / popularity AS buyer_share
FROM (SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_buyers
      FROM {PAIRS} a JOIN {PAIRS} b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
      GROUP BY ALL)
JOIN ({POPULARITY}) USING (product_id)
QUALIFY place <= 5"""

MAX_REACH_PRODUCTS = f"""
WITH RECURSIVE pairs AS MATERIALIZED {PAIRS},
steps(place, chosen, new_buyers) AS (
    SELECT 0, []::VARCHAR[], 0::BIGINT
    UNION ALL (
        SELECT place + 1, list_append(chosen, product_id) AS longer, count(*) AS gain
        FROM (SELECT * FROM steps, pairs WHERE place < 10
              QUALIFY NOT bool_or(list_contains(chosen, product_id)) OVER (PARTITION BY customer_id))
        GROUP BY place, chosen, product_id
        QUALIFY row_number() OVER (ORDER BY gain DESC, product_id) = 1))
SELECT place, product_id, popularity, new_buyers, (sum(new_buyers) OVER (ORDER BY place))::BIGINT AS reached
FROM steps JOIN ({POPULARITY}) ON product_id = chosen[-1]"""
