"""DuckDB SQL batch queries that reproduce the final results of ``streams.py``."""

from ambit.plans.clustering_sql import farthest_first_sql
from ambit.plans.inputs import EXPORT_COUNTRY
from ambit.plans.inputs_sql import (
    DATED_PURCHASES,
    PARSED_PICKUPS,
    PARSED_TRANSACTIONS,
    PURCHASE_LINES,
    PURCHASES,
    assigned_pickups,
)

_POINTS_BY_FILE = f"""(
    SELECT file_name AS grp, line_no AS id, vec, 1 AS weight FROM {PARSED_PICKUPS} WHERE status = 'ok')"""

STREAM_INGEST_TRANSACTIONS = f"""
SELECT file_name, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected,
       count(*) FILTER (accepted AND quantity > 0) AS n_purchases
FROM {PARSED_TRANSACTIONS} GROUP BY file_name"""

STREAM_POPULARITY = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity, max(invoice_ts) AS last_purchase_ts
FROM {PURCHASES} GROUP BY product_id"""

STREAM_TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS place, product_id, popularity
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity
      FROM {PURCHASE_LINES} WHERE country = '{EXPORT_COUNTRY}' GROUP BY product_id)
QUALIFY place <= 10"""

STREAM_DAILY_POPULARITY = f"""
SELECT invoice_day, product_id, count(DISTINCT customer_id) FILTER (NOT is_late) AS popularity,
       count(*) FILTER (is_late) AS n_late
FROM (SELECT *, loaded_ts > invoice_ts + INTERVAL 72 HOUR AS is_late FROM {DATED_PURCHASES})
GROUP BY invoice_day, product_id"""

STREAM_CENTER_LOAD = f"""
SELECT date_trunc('hour', pickup_ts) AS hour_start, center_rank, count(*) AS weight, max(distance) AS radius
FROM {assigned_pickups('current')} WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

STREAM_OUTLIER_ALERTS = f"""
SELECT point_id, fleet, pickup_ts, center_rank, distance
FROM (SELECT * FROM {assigned_pickups('proposed')}) WHERE distance > 0.3"""

STREAM_FILE_CORESETS = f"""
SELECT grp AS file_name, pick_rank, id AS line_no, vec[1] AS x, vec[2] AS y, weight
FROM {farthest_first_sql(_POINTS_BY_FILE, 50)}"""
