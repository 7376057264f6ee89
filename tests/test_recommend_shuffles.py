"""Tests for recommendation shuffles and consistent results across aggregation strategies."""

import re
from unittest import mock

from ambit.models import recommend
from ambit.operators.retail import co_purchase
from tests.support import physical_plan, collect_sorted, session_settings, table
from tests.test_models import PURCHASE_SCHEMA, make_clustered_purchases


def test_score_aggregation_avoids_shuffle_and_matches_join_strategy(spark):
    pairs = table(
        spark,
        [*make_clustered_purchases(n_customers=120), ("bag", -1), ("curio", -2)],
        PURCHASE_SCHEMA,
    )
    patcher = mock.patch.object(recommend, "checkpointed", wraps=recommend.checkpointed)

    with session_settings(
        spark, {"spark.ambit.broadcast_rows": "200"}
    ), patcher as checkpoint_spy:
        actual = collect_sorted(recommend.recommend_products(pairs, 8))
    with session_settings(spark, {"spark.ambit.task_rows": "120"}):
        assert collect_sorted(recommend.recommend_products(pairs, 8)) == actual

    plans = "".join(
        physical_plan(call.args[0]) for call in checkpoint_spy.call_args_list
    )
    assert not re.search(r"hashpartitioning\(customer_id#\w+, item#", plans)


def test_small_baskets_are_not_split_regardless_of_catalog_size(spark):
    patcher = mock.patch.object(
        co_purchase, "spread_groups", wraps=co_purchase.spread_groups
    )

    with mock.patch.object(
        co_purchase, "_BASKET_PIECE", 8
    ), patcher as spread_groups_spy:
        co_purchase.co_purchased_products(
            table(spark, make_clustered_purchases(n_customers=40), PURCHASE_SCHEMA), 3
        )

    assert set(
        collect_sorted(spread_groups_spy.call_args.args[0].selectExpr("size(basket)"))
    ) == {(7,)}
