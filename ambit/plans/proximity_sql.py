"""DuckDB SQL equivalents of the queries in ``proximity.py``."""

from ambit.plans.inputs_sql import PICKUPS, SITES, depots, distance, valid_points_sql

VALIDATE_POINTS = """
WITH raw AS (
    SELECT 'pickup_points' AS table_name, point_id AS id, vec, 1 AS weight FROM pickup_points
    UNION ALL SELECT 'sensor_points', point_id, vec, 1 FROM sensor_points
    UNION ALL SELECT 'demand_sites', site_id, vec, weight FROM demand_sites),
usual AS (
    SELECT table_name, len(vec)::INT AS dimension FROM raw WHERE len(vec) > 0
    GROUP BY table_name, dimension
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, dimension) = 1),
checked AS (
    SELECT *, CASE WHEN coalesce(len(vec), 0) = 0 THEN 'missing'
                   WHEN len(vec) <> dimension THEN 'wrong_dimension'
                   WHEN len([v FOR v IN vec IF isfinite(v)]) < dimension THEN 'not_finite'
                   WHEN coalesce(weight, 0) < 1 THEN 'bad_weight' END AS fault
    FROM raw LEFT JOIN usual USING (table_name))
SELECT table_name, coalesce(fault, CASE WHEN id = earliest THEN 'ok' ELSE 'repeat' END) AS status,
       dimension, count(*) AS n_rows, min(id) AS first_id
FROM (SELECT *, min(id) OVER (PARTITION BY table_name, fault, vec) AS earliest FROM checked)
GROUP BY ALL"""

BUCKET_ROWS = (
    f"SELECT point_id, ((point_id % 32 + 32) % 32)::INT AS bucket FROM {PICKUPS}"
)

BUCKET_POINTS = f"""
SELECT bucket, count(point_id) AS n_points, min(point_id) AS first_id, max(point_id) AS last_id
FROM (SELECT n::INT AS bucket FROM range(32) t(n)) LEFT JOIN ({BUCKET_ROWS}) USING (bucket)
GROUP BY bucket"""

BALL_WEIGHTS = f"""
WITH marked AS MATERIALIZED (
    SELECT *, EXISTS (SELECT 1 FROM {depots('current')} c WHERE {distance('s', 'c')} <= 0.06) AS covered
    FROM {SITES} s)
SELECT a.site_id, sum(b.weight)::BIGINT AS ball_weight,
       coalesce(sum(b.weight) FILTER (NOT b.covered), 0)::BIGINT AS uncovered_weight
FROM marked a JOIN marked b ON {distance('a', 'b')} <= 0.02
GROUP BY a.site_id"""

ISOLATED_POINTS = f"""
SELECT a.point_id, a.vec[1] AS x, a.vec[2] AS y, (count(*) - 1)::INT AS n_neighbors
FROM {PICKUPS} a JOIN {PICKUPS} b ON b.vec[1] BETWEEN a.vec[1] - 0.051 AND a.vec[1] + 0.051
WHERE {distance('a', 'b')} <= 0.05
GROUP BY ALL
HAVING n_neighbors < 5"""

NEAREST_SITE = f"""
SELECT point_id, best.site_id, best.distance
FROM (SELECT point_id, min(struct_pack(distance := {distance('p', 's')}, site_id := site_id)) AS best
      FROM {PICKUPS} p, {valid_points_sql('demand_sites')} s
      GROUP BY point_id)"""

SITE_SPACING = f"""
SELECT site_id, count(*) FILTER (gap = 0) - 1 AS n_twins,
       arg_min(other_id, (gap, other_id)) FILTER (gap > 0) AS neighbor_id,
       min(gap) FILTER (gap > 0) / 2 AS half_distance
FROM (SELECT a.site_id, b.site_id AS other_id, {distance('a', 'b')} AS gap FROM {SITES} a, {SITES} b)
GROUP BY site_id"""

SITE_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.site_id, b.site_id AS other_id FROM {SITES} a JOIN {SITES} b ON {distance('a', 'b')} <= 0.01),
reached(site_id, origin) AS (
    SELECT site_id, site_id FROM links GROUP BY site_id HAVING site_id = min(other_id)
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (site_id) WHERE other_id > origin)
SELECT site_id, region_id, count(*) OVER region AS region_sites, (sum(weight) OVER region)::BIGINT AS region_weight
FROM (SELECT site_id, min(origin) AS region_id FROM reached GROUP BY site_id) JOIN {SITES} USING (site_id)
WINDOW region AS (PARTITION BY region_id)"""
