"""DuckDB subqueries for the cleaned inputs, shared by the other SQL modules."""


def valid_points_sql(table: str, dimension: int = 2, vec_col: str = "vec") -> str:
    """Build a subquery for the rows of ``table`` whose vector consists of exactly ``dimension`` finite numbers."""
    return f"""(
        SELECT * FROM {table}
        WHERE len({vec_col}) = {dimension} AND len([v FOR v IN {vec_col} IF isfinite(v)]) = {dimension})"""


def distance(left: str, right: str, dimension: int = 2) -> str:
    """Build an expression for the Euclidean distance between the ``vec`` columns of two relations."""
    deltas = (
        f"({left}.vec[{axis}] - {right}.vec[{axis}])"
        for axis in range(1, dimension + 1)
    )
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def depots(plan_name: str) -> str:
    """Build a subquery for the valid centers of the given plan."""
    return f"(SELECT center_rank, vec FROM {valid_points_sql('center_plans')} WHERE plan_name = '{plan_name}')"


def assigned_pickups(plan_name: str) -> str:
    """Build a subquery that assigns each valid pickup to its nearest center in the given plan."""
    return f"""(
        SELECT p.*, c.center_rank, {distance('p', 'c')} AS distance
        FROM {PICKUPS} p, {depots(plan_name)} c
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_rank) = 1)"""


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _parse_decimal(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


IS_PURCHASE = "quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL"
PURCHASES = f"(SELECT * FROM invoice_rows WHERE {IS_PURCHASE})"
DATED_PURCHASES = f"""(
    SELECT *, invoice_ts::DATE AS invoice_day, date_trunc('month', invoice_ts)::DATE AS month_start
    FROM {PURCHASES} WHERE invoice_ts IS NOT NULL)"""
PAIRS = f"(SELECT DISTINCT product_id, customer_id FROM {PURCHASES})"
FIELDS = "transaction_id, product_id, description, quantity, invoice_ts, unit_price, customer_id, country"

PICKUPS = valid_points_sql("pickup_points")
SITES = f"(SELECT * FROM {valid_points_sql('demand_sites')} WHERE weight >= 1)"

PARSED_TRANSACTIONS = f"""(
    SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
           {_parse_integer('f[4]')} AS quantity,
           CASE WHEN f[5] >= '0001' AND len(f[5]) = 19
                 AND strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[5]
                THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_ts,
           {_parse_decimal('f[6]')} AS unit_price,
           {_parse_integer('f[7]')} AS customer_id,
           f[8] AS country,
           quantity IS NOT NULL AND customer_id IS NOT NULL AND coalesce(country, '') <> '' AS accepted
    FROM (SELECT *, string_split(line, ',') AS f FROM invoice_text))"""
PURCHASE_LINES = (
    f"(SELECT * FROM {PARSED_TRANSACTIONS} WHERE accepted AND quantity > 0)"
)

PARSED_PICKUPS = f"""(
    SELECT point_id, file_name, line_no, vec,
           CASE WHEN trim(content, ' ') = '' THEN 'blank'
                WHEN list_count(vec) < len(vec) THEN 'bad_number'
                WHEN len(vec) <> 2 THEN 'wrong_dimension'
                ELSE 'ok' END AS status
    FROM (
        SELECT *, [{_parse_decimal("trim(v, ' ')")} FOR v IN string_split(content, ',')] AS vec
        FROM (SELECT *, rtrim(line, ',') AS content,
                     row_number() OVER (ORDER BY file_name, line_no) - 1 AS point_id
              FROM pickup_text)))"""
