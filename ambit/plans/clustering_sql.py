"""DuckDB reference SQL for the queries in ``clustering.py`` that fit in a single recursive statement."""

from ambit.plans.inputs_sql import PICKUPS, SITES, depots, distance, valid_points_sql


def farthest_first_sql(points: str, size: int, dimension: int = 2) -> str:
    """Build SQL for farthest-first traversal of ``points`` (``grp``, ``id``, ``vec``, ``weight``).

    Each recursive step selects one point per group.
    """
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT 0 AS step, grp, id, vec, weight, 'inf'::DOUBLE AS gap, 0 AS owner,
               id = min(id) OVER (PARTITION BY grp) AS is_next
        FROM {points}
        UNION ALL
        SELECT *, gap > 0 AND row_number() OVER (PARTITION BY grp ORDER BY gap DESC, id) = 1
        FROM (
            SELECT step + 1, grp, id, vec, weight, least(gap, d) AS gap, if(d < gap, step, owner)
            FROM (SELECT p.*, {distance('p', 'c', dimension)} AS d
                  FROM walk p JOIN walk c ON p.grp = c.grp AND c.is_next AND c.step < {size}))),
    final AS (SELECT * FROM walk QUALIFY step = max(step) OVER (PARTITION BY grp))
    SELECT grp, step AS pick_rank, id, vec, cluster.weight, radius, covering_radius
    FROM walk
    JOIN (SELECT grp, owner AS step, sum(weight)::BIGINT AS weight, max(gap) AS radius
          FROM final GROUP BY grp, owner) cluster USING (grp, step)
    JOIN (SELECT grp, step - 1 AS step, max(gap) AS covering_radius FROM walk GROUP BY ALL) USING (grp, step)
    WHERE is_next)"""


def _bucketed_sql(points: str, n_buckets: int) -> str:
    return f"(SELECT (id % {n_buckets} + {n_buckets}) % {n_buckets} AS grp, id, vec, weight FROM {points})"


def _greedy_cover_sql(
    uncovered_weight_expr: str, k: int, ball_radius: float, cover_radius: float
) -> str:
    """Build SQL for greedy center selection over the sites, tracking each site's uncovered weight per step."""
    return f"""(
    WITH RECURSIVE near AS MATERIALIZED (
        SELECT a.site_id AS center_id, a.vec, b.site_id
        FROM {SITES} a JOIN {SITES} b ON {distance('a', 'b')} <= '{ball_radius!r}'::DOUBLE),
    steps AS (
        SELECT -1 AS step, NULL::BIGINT AS chosen_id, NULL::BIGINT AS gain, site_id, vec, {uncovered_weight_expr} AS open
        FROM {SITES} s
        UNION ALL
        SELECT step + 1, center_id, c.gain, site_id, s.vec,
               if({distance('s', 'c')} <= '{cover_radius!r}'::DOUBLE, 0, open)
        FROM steps s, (
            SELECT center_id, near.vec, sum(open)::BIGINT AS gain FROM near JOIN steps USING (site_id)
            GROUP BY center_id, near.vec
            QUALIFY row_number() OVER (ORDER BY sum(open) DESC, center_id) = 1) c
        WHERE step + 1 < {k} AND c.gain > 0)
    SELECT step, chosen_id AS site_id, gain, sum(open)::BIGINT AS uncovered_weight
    FROM steps WHERE step >= 0 GROUP BY step, chosen_id, gain)"""


_PICKUPS = f"(SELECT point_id AS id, vec, 1 AS weight FROM {PICKUPS})"
_EMBEDDINGS = f"""(
    SELECT vec_id AS id, embedding::DOUBLE[] AS vec, 1 AS weight FROM {valid_points_sql('embeddings', 64, 'embedding')})"""
_UNSERVED_WEIGHT = f"if(EXISTS (SELECT 1 FROM {depots('current')} c WHERE {distance('s', 'c')} <= 0.1), 0, weight)"

FARTHEST_FIRST = f"""
SELECT pick_rank AS center_rank, id AS point_id, vec[1] AS x, vec[2] AS y, covering_radius AS radius
FROM {farthest_first_sql(_bucketed_sql(_PICKUPS, 1), 20)}"""

FARTHEST_FIRST_HIGH_DIM = f"""
SELECT pick_rank AS center_rank, id AS vec_id, weight, radius
FROM {farthest_first_sql(_bucketed_sql(_EMBEDDINGS, 1), 16, 64)}"""

WEIGHTED_CORESET = f"""
SELECT grp::INT AS bucket, pick_rank, id AS point_id, vec[1] AS x, vec[2] AS y, weight, radius
FROM {farthest_first_sql(_bucketed_sql(_PICKUPS, 32), 111)}"""

MERGE_CORESETS = f"""
WITH fine AS MATERIALIZED {farthest_first_sql(_bucketed_sql(_PICKUPS, 256), 100)},
coarse AS MATERIALIZED {farthest_first_sql(_bucketed_sql('fine', 16), 100)}
SELECT pick_rank, id AS point_id, vec[1] AS x, vec[2] AS y, weight
FROM {farthest_first_sql(_bucketed_sql('coarse', 1), 100)}"""

INITIAL_RADIUS = f"""
WITH head AS (SELECT * FROM {SITES} ORDER BY site_id LIMIT 41)
SELECT coalesce(min({distance('a', 'b')}) / 2, 0) AS radius FROM head a JOIN head b ON a.site_id < b.site_id"""

GREEDY_COVER = f"""
SELECT step AS center_rank, site_id, gain AS ball_weight, uncovered_weight
FROM {_greedy_cover_sql('weight', 10, 0.05, 3 * 0.05)}"""

EXTEND_CENTER_PLAN = f"""
SELECT step AS added_rank, site_id, gain AS gained_weight, uncovered_weight
FROM {_greedy_cover_sql(_UNSERVED_WEIGHT, 8, 0.1, 0.1)}"""
