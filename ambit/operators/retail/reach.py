"""Greedy maximum coverage: select a small set of products that together reach many buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.limits import get_limits, estimate_task_count
from ambit.operators.arrow import create_local_dataframe
from ambit.operators.joins import lookup_join
from ambit.operators.retail.baskets import split_by_basket_size
from ambit.operators.retail.popularity import (
    PAIR_COLUMNS,
    popularity_order,
    popularity_from_pairs,
)
from ambit.scratch import checkpointed

# A basket is collected into one row only if this many baskets of its size fit in a task.
_BASKETS_PER_TASK = 16


def max_reach_products(purchases: DataFrame, n: int) -> DataFrame:
    """Greedily select up to ``n`` products, each adding the most buyers not yet ``reached``.

    The most popular products tend to have overlapping buyers. Greedy selection achieves at least
    1 - 1/e of the optimal coverage. The pairs are grouped into baskets once. Each iteration counts
    the products in baskets with no selected product, which needs no join, and collects only the top
    one. Baskets too large for one row remain as pairs and are anti-joined to their few covered customers.
    """
    require_at_least(1, n=n)
    pairs = checkpointed(purchases.select(*PAIR_COLUMNS).distinct())
    small, large = split_by_basket_size(
        pairs, get_limits(pairs).task_rows // _BASKETS_PER_TASK
    )
    by_customer = small.repartition(
        estimate_task_count(pairs, pairs.count()), "customer_id"
    ).groupBy("customer_id")
    baskets = checkpointed(
        by_customer.agg(F.collect_list("product_id").alias("basket")).select("basket")
    )

    def get_uncovered_items(products: list[str]) -> DataFrame:
        uncovered = baskets.where(
            ~F.arrays_overlap("basket", F.lit(products))
        ).selectExpr("explode(basket) AS product_id")
        if large is None:
            return uncovered
        covered_customers = (
            large.where(F.col("product_id").isin(products))
            .select("customer_id")
            .distinct()
        )
        return uncovered.union(
            lookup_join(large, covered_customers, ["customer_id"], "left_anti").select(
                "product_id"
            )
        )

    remaining, selected, n_reached = pairs, [], 0
    for rank in range(1, n + 1):
        top_product = (
            popularity_from_pairs(remaining).orderBy(*popularity_order()).first()
        )
        if top_product is None:
            break
        product_id, new_buyers = top_product
        n_reached += new_buyers
        selected.append(
            {
                "place": rank,
                "product_id": product_id,
                "new_buyers": new_buyers,
                "reached": n_reached,
            }
        )
        remaining = get_uncovered_items([row["product_id"] for row in selected])
    selected_df = create_local_dataframe(
        purchases.sparkSession,
        selected,
        "place int, product_id string, new_buyers bigint, reached bigint",
    )
    counts = (
        pairs.join(F.broadcast(selected_df), "product_id")
        .groupBy(*selected_df.columns)
        .count()
    )
    return counts.selectExpr(
        "place", "product_id", "count AS popularity", "new_buyers", "reached"
    )
