"""Test that each named query with a reference SQL statement matches its schema and rows."""

import pytest

from ambit.plans import (
    clustering,
    clustering_sql,
    depots,
    depots_sql,
    files,
    files_sql,
    proximity,
    proximity_sql,
    retail,
    retail_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    list_queries,
    arrow_to_tuples,
)

SQL_MODULES = {
    retail: retail_sql,
    files: files_sql,
    depots: depots_sql,
    proximity: proximity_sql,
    clustering: clustering_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in list_queries(module).items()
    if hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(result_of, data_dir, query, sql):
    result = result_of(query, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()

    assert [(field.name, field.type) for field in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(arrow_to_tuples(result), arrow_to_tuples(expected))
