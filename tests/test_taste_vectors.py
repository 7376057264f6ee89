"""Tests that preference vectors computed from customer blocks match the join-based result."""

from unittest import mock

from ambit.models import tastes
from tests.support import collect_sorted, session_settings, table
from tests.test_models import PURCHASE_SCHEMA, make_clustered_purchases


def test_blockwise_vectors_avoid_lookup_join_and_match_join_based_result(spark):
    purchases_df = table(
        spark,
        [*make_clustered_purchases(n_customers=60), ("bag", -1), ("curio", -2)],
        PURCHASE_SCHEMA,
    )

    with mock.patch.object(tastes, "lookup_join", wraps=tastes.lookup_join) as join_spy:
        actual = collect_sorted(
            tastes.build_preference_vectors(purchases_df, 3, n_steps=2)
        )

    assert not join_spy.called and len(actual) == 62
    with session_settings(spark, {"spark.ambit.task_rows": "6"}):
        assert (
            collect_sorted(tastes.build_preference_vectors(purchases_df, 3, n_steps=2))
            == actual
        )
