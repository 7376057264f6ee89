"""Tests for greedy maximum-reach product selection with skewed basket sizes."""

from unittest import mock

import pytest

from ambit.operators.retail import reach
from tests.support import collect_sorted, session_settings
from tests.test_retail import make_purchases_df


@pytest.mark.parametrize(
    ("task_rows", "pairs_in_large_baskets"), [("1000", 0), ("40", 6)]
)
def test_greedy_step_joins_only_pairs_from_large_baskets(
    spark, task_rows, pairs_in_large_baskets
):
    pairs = make_purchases_df(
        spark,
        {
            "a": range(30),
            "b": range(25),
            "c": [0, 30, 31],
            "d": [32],
            "e": [32],
            "f": [32],
        },
    )
    patcher = mock.patch.object(reach, "lookup_join", wraps=reach.lookup_join)

    with session_settings(
        spark, {"spark.ambit.broadcast_rows": "3", "spark.ambit.task_rows": task_rows}
    ), patcher as join_spy:
        selected = collect_sorted(reach.max_reach_products(pairs, 5))

    assert selected == [(1, "a", 30, 30, 30), (2, "c", 3, 2, 32), (3, "d", 1, 1, 33)]
    assert (
        max((call.args[0].count() for call in join_spy.call_args_list), default=0)
        == pairs_in_large_baskets
    )
