"""DuckDB reference SQL for the queries in ``depots.py``."""

from ambit.plans.inputs_sql import (
    PICKUPS,
    SITES,
    assigned_pickups,
    depots,
    distance,
    valid_points_sql,
)

_FARTHEST_FROM_PROPOSED = f"""(
    SELECT *, row_number() OVER (ORDER BY distance DESC, point_id) AS place, count(*) OVER () // 100 AS z
    FROM {assigned_pickups('proposed')})"""

NEAREST_CENTER = (
    f"SELECT point_id, center_rank, distance FROM {assigned_pickups('curbside')}"
)

CENTER_WEIGHTS = f"""
SELECT center_rank, c.vec[1] AS x, c.vec[2] AS y, count(point_id) AS weight
FROM {depots('current')} c LEFT JOIN {assigned_pickups('current')} USING (center_rank)
GROUP BY ALL"""

FARTHEST_POINTS = f"""
SELECT place::INT AS place, point_id, center_rank, distance, place <= 100 AS is_outlier
FROM {_FARTHEST_FROM_PROPOSED} WHERE place <= 101"""

KCENTER_OBJECTIVE = f"""
SELECT count(*) AS n_points, count(*) // 100 AS z,
       (SELECT distance FROM {_FARTHEST_FROM_PROPOSED} f WHERE place = f.z + 1) AS objective
FROM {PICKUPS}"""

CLUSTER_PROFILES = f"""
SELECT center_rank,
       count(*) FILTER (place > z) AS n_members, count(*) FILTER (place <= z) AS n_outliers,
       max(distance) FILTER (place > z) AS radius, avg(distance) FILTER (place > z) AS mean_distance,
       avg(p.vec[1]) FILTER (place > z) AS mean_x, avg(p.vec[2]) FILTER (place > z) AS mean_y
FROM {depots('proposed')} LEFT JOIN {_FARTHEST_FROM_PROPOSED} p USING (center_rank)
GROUP BY center_rank"""

COMPARE_CENTER_PLANS = f"""
WITH plans AS {valid_points_sql('center_plans')},
ranked AS (
    SELECT plan_name, min({distance('p', 'c')}) AS objective,
           (row_number() OVER (PARTITION BY plan_name ORDER BY objective DESC) - 1)::INT AS z
    FROM {PICKUPS} p, plans c
    GROUP BY plan_name, point_id)
SELECT plan_name, z, n_centers, objective
FROM (SELECT plan_name, z, count(*) AS n_centers FROM plans, unnest([0, 10, 100, 1000]) t(z) GROUP BY ALL)
LEFT JOIN ranked USING (plan_name, z)"""

PLAN_REASSIGNMENT = f"""
WITH a AS MATERIALIZED {assigned_pickups('current')}, b AS MATERIALIZED {assigned_pickups('proposed')}
SELECT a.center_rank AS from_rank, b.center_rank AS to_rank, count(*) AS n_points,
       count(*) FILTER (b.distance < a.distance) AS n_closer,
       avg(a.distance) AS mean_before, avg(b.distance) AS mean_after
FROM a JOIN b USING (point_id)
GROUP BY from_rank, to_rank"""

COVERAGE_BY_RADIUS = f"""
WITH plans AS {valid_points_sql('center_plans')},
gaps AS (SELECT plan_name, site_id, weight, min({distance('s', 'c')}) AS gap FROM {SITES} s, plans c GROUP BY ALL),
steps AS (SELECT DISTINCT plan_name, n::INT AS step, 0.01::DOUBLE * pow(2, n) AS radius FROM plans, range(12) t(n))
SELECT plan_name, step, radius, count(*) FILTER (gap <= radius) AS covered_sites,
       coalesce(sum(weight) FILTER (gap <= radius), 0)::BIGINT AS covered_weight,
       coalesce(sum(weight) FILTER (gap > radius), 0)::BIGINT AS uncovered_weight
FROM steps LEFT JOIN gaps USING (plan_name)
GROUP BY plan_name, step, radius"""
