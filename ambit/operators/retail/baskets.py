"""Customer baskets: each customer's distinct products, processed together if they fit in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.limits import estimate_task_count
from ambit.operators.arrow import spread_groups
from ambit.operators.joins import lookup_join
from ambit.operators.retail.popularity import PAIR_COLUMNS
from ambit.scratch import checkpointed

# A block stores each pair as one small integer, so this many pairs use the memory of one narrow row.
_PAIRS_PER_ROW = 3


def split_by_basket_size(
    pairs: DataFrame, max_products: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split checkpointed distinct pairs into baskets of at most ``max_products`` and the rest (``None`` if empty)."""
    large_baskets = checkpointed(
        pairs.groupBy("customer_id").count().where(F.col("count") > max_products)
    )
    n_large = large_baskets.count()
    if not n_large:
        return pairs, None
    small, large = (
        lookup_join(pairs, large_baskets, ["customer_id"], how, n_large)
        for how in ("left_anti", "left_semi")
    )
    return small.select(*PAIR_COLUMNS), large.select(*PAIR_COLUMNS)


class BasketBlocks:
    """Complete baskets, hash-partitioned by customer into blocks of bounded size.

    A join would shuffle a product's wide row once per buyer. Here it is shuffled once per block that
    contains any of its buyers. The caller must bound the basket size.
    """

    def __init__(self, pairs: DataFrame):
        self.n_blocks = estimate_task_count(pairs, pairs.count() // _PAIRS_PER_ROW)
        assigned = pairs.withColumn(
            "block", F.expr(f"int(pmod(xxhash64(customer_id), {self.n_blocks}))")
        )
        schema = f"block int, customer_id {dict(pairs.dtypes)['customer_id']}, slots array<int>"
        self._baskets = checkpointed(
            spread_groups(assigned, ["block"], self.n_blocks).applyInArrow(
                _to_baskets, schema
            )
        )
        self._routes = checkpointed(
            assigned.groupBy("product_id").agg(F.collect_set("block").alias("block"))
        )

    def meet(
        self,
        products: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the baskets with ``products`` (one row for every product) by block and apply ``kernel``."""
        replicated = products.join(self._routes.hint("merge"), "product_id").withColumn(
            "block", F.explode("block")
        )
        # Both sides derive from the same pairs, so toDF assigns new column ids to avoid ambiguous references.
        sides = (
            spread_groups(df.toDF(*df.columns), ["block"], self.n_blocks)
            for df in (self._baskets, replicated)
        )
        return next(sides).cogroup(next(sides)).applyInArrow(kernel, schema)


def lookup_basket_rows(
    baskets: pa.Table, products: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``products`` row index of each item in a block's flattened baskets, and the basket sizes."""
    sort_indices = pc.sort_indices(products["product_id"]).to_numpy().astype(np.intp)
    return (
        sort_indices[pc.list_flatten(baskets["slots"]).to_numpy()],
        pc.list_value_length(baskets["slots"]).to_numpy(),
    )


def _to_baskets(pairs: pa.Table) -> pa.Table:
    """Group a block's pairs by customer, encoding products as ``slots``: indices into its sorted product ids."""
    slots = pc.index_in(
        pairs["product_id"], pairs["product_id"].unique().sort()
    ).to_numpy()
    order = pc.sort_indices(pairs["customer_id"]).to_numpy()
    customers = pc.run_end_encode(pairs["customer_id"].take(order).combine_chunks())
    baskets = pa.ListArray.from_arrays(
        np.insert(customers.run_ends.to_numpy(), 0, 0), slots[order]
    )
    return pa.table(
        {
            "block": pairs["block"][: len(baskets)],
            "customer_id": customers.values,
            "slots": baskets,
        }
    )
