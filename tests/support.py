"""Helpers for building small tables and comparing results."""

import inspect
import math
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np

from ambit.operators.arrow import create_local_dataframe
from ambit.sources.tables import SCHEMAS, table_path

TINY_LIMITS = {
    "spark.ambit.broadcast_rows": "3",
    "spark.ambit.task_rows": "40",
    "spark.ambit.search_rows": "12",
    "spark.ambit.top_rows": "6",
}


@contextmanager
def session_settings(spark, settings):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def table(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(names, row)) for row in rows], schema
    )


def point_table(spark, coords, weights=None, ids=None):
    """Create a multi-partition DataFrame of points in random row order. IDs start at 0 by default."""
    ids = range(len(coords)) if ids is None else ids
    rows = [
        (int(point_id), np.atleast_1d(vec).astype(float).tolist())
        for point_id, vec in zip(ids, coords)
    ]
    schema = "point_id bigint, vec array<double>"
    if weights is not None:
        rows, schema = [
            (*row, int(weight)) for row, weight in zip(rows, weights)
        ], f"{schema}, weight bigint"
    return table(
        spark,
        [rows[i] for i in np.random.default_rng(0).permutation(len(rows))],
        schema,
    )


def center_table(spark, coords):
    rows = [
        (rank, np.atleast_1d(vec).astype(float).tolist())
        for rank, vec in enumerate(coords)
    ]
    return table(spark, rows[::-1], "center_rank int, vec array<double>")


def make_clustered_points(seed, n, dimension=2):
    """Generate integer-valued points in five clusters, with many ties.

    About a third of the points share one location, and two are distant outliers.
    """
    rng = np.random.default_rng(seed)
    centers = rng.integers(-60, 60, (5, dimension))
    coords = (
        centers[rng.integers(0, 5, n)] + rng.normal(0, 4, (n, dimension)).round()
    ).astype(float)
    coords[rng.random(n) < 1 / 3] = centers[0]
    coords[rng.choice(n, 2, replace=False)] = [
        [900.0] * dimension,
        [-400.0] * dimension,
    ]
    return coords


def sale_line(product, customer, country="Land", quantity=1):
    """Return a synthetic transaction as a CSV line."""
    return f"100,{product},MUG,{quantity},2025-01-05 10:00:00,2.5,{customer},{country}"


def write_lines(directory, name, lines):
    """Write a text file, formatting numeric rows as comma-separated lines."""
    texts = (
        line if isinstance(line, str) else ",".join(map(str, line)) for line in lines
    )
    (directory / name).write_text("".join(f"{text}\n" for text in texts))


def collect_sorted(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def arrow_to_tuples(arrow_table):
    """Return the rows of an Arrow table as sorted tuples."""
    return _sort_rows(zip(*arrow_table.to_pydict().values()))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing for floating-point error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def list_queries(module):
    """Return the public functions defined in a query module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


@contextmanager
def checkpoints_of(spark):
    """Yield a list that records the columns of each DataFrame checkpointed within the block."""
    df_class, recorded = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    with mock.patch.object(
        df_class, "checkpoint", lambda df: recorded.append(df.columns) or checkpoint(df)
    ):
        yield recorded


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle in its plan."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return got == wanted
