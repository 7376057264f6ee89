"""DuckDB reference SQL for the queries in ``files.py``."""

from ambit.plans.inputs import HOME_COUNTRY
from ambit.plans.inputs_sql import (
    FIELDS,
    PAIRS,
    PARSED_PICKUPS,
    PARSED_TRANSACTIONS,
    PURCHASE_LINES,
)

SCAN_TRANSACTIONS = f"SELECT {FIELDS} FROM {PARSED_TRANSACTIONS}"

SCAN_POINTS = f"SELECT point_id, vec[1] AS x, vec[2] AS y FROM {PARSED_PICKUPS} WHERE status = 'ok'"

RETAIL_TOP_REPORT = f"""
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS place, product_id, popularity,
       (SELECT count(*) FROM invoice_text) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASE_LINES} GROUP BY ALL)
QUALIFY place <= 10"""

RETAIL_LISTING_REPORT = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id) AS place,
       popularity, popularity AS popularity_two_stage,
       (SELECT count(*) FROM invoice_text) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM {PURCHASE_LINES} WHERE country = '{HOME_COUNTRY}' GROUP BY ALL)"""

AUDIT_TRANSACTION_FILES = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (outcome = 'not_positive') AS not_positive,
       count(*) FILTER (outcome = 'no_country') AS no_country,
       count(*) FILTER (outcome = 'other_country') AS other_country,
       count(*) FILTER (outcome = 'bad_customer') AS bad_customer,
       count(*) FILTER (outcome IS NULL) AS purchases,
       min(line_no) FILTER (outcome IN ('bad_quantity', 'no_country', 'bad_customer')) AS first_bad_line
FROM (
    SELECT *, CASE WHEN quantity IS NULL THEN 'bad_quantity'
                   WHEN quantity <= 0 THEN 'not_positive'
                   WHEN country IS NULL OR country = '' THEN 'no_country'
                   WHEN country <> '{HOME_COUNTRY}' THEN 'other_country'
                   WHEN customer_id IS NULL THEN 'bad_customer' END AS outcome
    FROM {PARSED_TRANSACTIONS})
GROUP BY file_name"""

INGEST_TRANSACTIONS = f"SELECT * FROM {PARSED_TRANSACTIONS}"

INGEST_POINTS = f"""
SELECT point_id, file_name, line_no, status,
       CASE WHEN status = 'ok' THEN vec[1] END AS x, CASE WHEN status = 'ok' THEN vec[2] END AS y
FROM {PARSED_PICKUPS}"""

POPULARITY_MERGE = f"""
SELECT product_id, popularity_before, popularity - popularity_before AS new_buyers, popularity,
       CASE WHEN popularity_before = 0 THEN 'inserted'
            WHEN new_buyers > 0 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT product_id, count(*) FILTER (is_stored) AS popularity_before,
           count(DISTINCT customer_id) AS popularity
    FROM (SELECT *, true AS is_stored FROM {PAIRS}
          UNION ALL SELECT product_id, customer_id, false FROM {PURCHASE_LINES})
    GROUP BY product_id)"""
