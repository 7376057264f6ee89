"""Customer preference vectors and clustering of customers by preference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, validate_clustering_params
from ambit.functions.evaluation import evaluate_once
from ambit.functions.geometry import aggregate_elementwise
from ambit.kernels.arrays import to_list_array, to_matrix
from ambit.limits import get_limits
from ambit.operators.arrow import map_chunks
from ambit.operators.clustering.centers import (
    build_center_table,
    select_centers_from_summary,
)
from ambit.operators.clustering.coresets import merge_coresets
from ambit.operators.clustering.evaluation import label_points
from ambit.operators.joins import lookup_join
from ambit.operators.retail.baskets import (
    BasketBlocks,
    lookup_basket_rows,
    split_by_basket_size,
)
from ambit.operators.retail.popularity import PAIR_COLUMNS
from ambit.operators.spatial.points import with_dimension
from ambit.scratch import checkpointed

# Added to each product's buyer count so that a rare product cannot dominate a component.
_SHRINKAGE = 5
# Oversampling: extra components let the requested ones converge in fewer iterations.
_SPARE_DIRECTIONS = 8
# Embeddings are quantized to integers of about this magnitude, so sums do not depend on aggregation order.
_SCALE = 2**12
_PICKS_PER_CENTER = 40
# A vector is shuffled in ``short`` if its values fit in int16, as most do, and otherwise in ``long``.
_SUMS_SCHEMA = (
    "product_id string, n_buyers bigint, short array<smallint>, long array<double>"
)


def build_preference_vectors(
    purchases: DataFrame, dimension: int, n_steps: int = 5
) -> DataFrame:
    """Build a point table with one unit vector per customer, using the customer id as ``point_id``.

    Runs correspondence analysis on all product-customer pairs by subspace iteration. Product
    embeddings are initialized randomly. Each of the ``n_steps`` iterations sets every customer to the
    mean of their products and every product to the mean of its buyers, converging to the dominant
    components. Only the embeddings' moments are collected, to orthogonalize the components.

    Customers are partitioned into blocks. In each iteration, a block receives each of its products'
    embeddings once and returns one partial sum per product, which avoids shuffling a vector per pair.
    Baskets too large for a block fall back to a join.
    """
    require_at_least(1, dimension=dimension, n_steps=n_steps)
    pairs = checkpointed(purchases.select(*PAIR_COLUMNS).distinct())
    width = dimension + _SPARE_DIRECTIONS
    small_baskets, large_baskets = split_by_basket_size(
        pairs, get_limits(pairs).task_rows
    )
    blocks = BasketBlocks(small_baskets)

    def compute_large_basket_means(positions: DataFrame, n_axes: int) -> DataFrame:
        joined = lookup_join(large_baskets, positions, ["product_id"])
        return joined.groupBy("customer_id").agg(
            aggregate_elementwise("avg", "vec", n_axes).alias("vec")
        )

    initial_vec = F.array(
        *(F.xxhash64("product_id", F.lit(axis)) % _SCALE for axis in range(width))
    ).cast("array<double>")
    products = (
        pairs.groupBy("product_id")
        .agg(F.count("*").alias("popularity"))
        .withColumn("vec", initial_vec)
    )
    for _ in range(n_steps):
        positions = _project_onto_principal_axes(
            checkpointed(products), width, width, power=0
        )
        sums = blocks.meet(
            _pack_vectors(positions), _sum_buyer_means, _SUMS_SCHEMA
        ).repartition(blocks.n_blocks, "product_id")
        sums = sums.selectExpr(
            "product_id",
            "n_buyers",
            "coalesce(long, CAST(short AS array<double>)) AS vec",
        )
        if large_baskets is not None:
            buyers = compute_large_basket_means(positions, width).withColumn(
                "vec", F.expr("transform(vec, mean -> rint(mean))")
            )
            sums = sums.union(
                lookup_join(large_baskets, buyers, ["customer_id"]).select(
                    "product_id", F.lit(1), "vec"
                )
            )
        totals = sums.groupBy("product_id").agg(
            F.sum("n_buyers"), aggregate_elementwise("sum", "vec", width)
        )
        damped_mean = F.expr(
            f"transform(vec, total -> rint(total / (popularity + {_SHRINKAGE})))"
        )
        products = totals.toDF("product_id", "popularity", "vec").withColumn(
            "vec", damped_mean
        )
    positions = _project_onto_principal_axes(
        checkpointed(products), width, dimension, power=2
    )
    schema = f"customer_id {dict(pairs.dtypes)['customer_id']}, vec array<double>"
    customers = blocks.meet(_pack_vectors(positions), _compute_buyer_means, schema)
    if large_baskets is not None:
        customers = customers.union(compute_large_basket_means(positions, dimension))
    return with_dimension(
        _normalize_vectors(customers).withColumnRenamed("customer_id", "point_id"),
        dimension,
    )


def cluster_by_preference(
    purchases: DataFrame, k: int, z: int, n_buckets: int = 16
) -> DataFrame:
    """Cluster customers, returning each one's ``center_rank``, ``center_id``, ``distance`` and ``is_outlier``.

    The preference vectors have ``k`` dimensions, one per cluster. Unit vectors are at most 2 apart,
    so the usual cover ratio would let a single center cover them all. With a ratio of 1, each center
    covers only its own ball, which favors centers in the dense core of a cluster.
    """
    validate_clustering_params(k, z, n_buckets)
    preferences = checkpointed(build_preference_vectors(purchases, dimension=k))
    coreset = (
        merge_coresets(preferences, _PICKS_PER_CENTER * k + z, [n_buckets])
        .toArrow()
        .sort_by("pick_rank")
    )
    centers = select_centers_from_summary(
        coreset, to_matrix(coreset["vec"]), k, z, cover_ratio=1
    )
    center_ids = F.lit([center["point_id"] for center in centers]).cast("array<bigint>")
    return label_points(
        preferences, build_center_table(preferences, centers), z
    ).select(
        F.col("point_id").alias("customer_id"),
        "center_rank",
        F.get(center_ids, "center_rank").alias("center_id"),
        "distance",
        "is_outlier",
    )


def _pack_vectors(positions: DataFrame) -> DataFrame:
    """Store each product's integer-valued ``vec`` in ``short`` if it fits in int16, otherwise in ``long``."""
    fits_int16 = F.expr(f"greatest(array_max(vec), -array_min(vec)) < {2**15}")
    short = F.when(fits_int16, F.col("vec").cast("array<smallint>"))
    long = F.when(~fits_int16, F.col("vec"))
    return positions.select("product_id", short.alias("short"), long.alias("long"))


def _iter_basket_means(
    positions: pa.Table, rows: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the mean product embedding of every basket in a block, one axis at a time."""
    columns = positions["short"], positions["long"]
    flattened = [
        (np.flatnonzero(column.is_valid()), pc.list_flatten(column).to_numpy())
        for column in columns
    ]
    n_axes = sum(len(flat_values) for _, flat_values in flattened) // positions.num_rows
    values = np.empty(positions.num_rows)
    offsets = sizes.cumsum() - sizes
    for axis in range(n_axes):
        for product_idx, flat_values in flattened:
            values[product_idx] = flat_values[axis::n_axes]
        yield np.add.reduceat(values[rows], offsets) / sizes


def _compute_buyer_means(baskets: pa.Table, positions: pa.Table) -> pa.Table:
    means = np.column_stack(
        list(_iter_basket_means(positions, *lookup_basket_rows(baskets, positions)))
    )
    return pa.table(
        {"customer_id": baskets["customer_id"], "vec": to_list_array(means)}
    )


def _sum_buyer_means(baskets: pa.Table, positions: pa.Table) -> pa.Table:
    """Count each product's buyers within a block and sum their rounded basket means."""
    (rows, sizes), n_products = (
        lookup_basket_rows(baskets, positions),
        positions.num_rows,
    )
    shorts = []
    overflows = []
    is_long = np.zeros(n_products, bool)
    for means in _iter_basket_means(positions, rows, sizes):
        sums = np.bincount(rows, np.rint(means).repeat(sizes), n_products)
        overflow_idx = np.flatnonzero(np.abs(sums) >= 2**15)
        overflows.append((overflow_idx, sums[overflow_idx]))
        is_long[overflow_idx], sums[overflow_idx] = True, 0
        shorts.append(sums.astype(np.int16))
    shorts = np.column_stack(shorts)
    longs = shorts[is_long].astype(float)
    long_row = is_long.cumsum() - 1
    for axis, (overflow_idx, sums) in enumerate(overflows):
        longs[long_row[overflow_idx], axis] = sums
    vectors = {
        "short": _to_nullable_list_array(~is_long, shorts[~is_long]),
        "long": _to_nullable_list_array(is_long, longs),
    }
    return pa.table(
        {
            "product_id": positions["product_id"],
            "n_buyers": np.bincount(rows),
            **vectors,
        }
    )


def _to_nullable_list_array(is_valid: np.ndarray, matrix: np.ndarray) -> pa.ListArray:
    """Build a list array with the rows of ``matrix`` where ``is_valid`` is true, and null elsewhere."""
    offsets = np.insert(is_valid.cumsum(dtype=np.int32), 0, 0) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))


def _project_onto_principal_axes(
    products: DataFrame, width: int, n_axes: int, power: int
) -> DataFrame:
    """Center the product embeddings and project them onto the top ``n_axes`` principal axes.

    Each axis is whitened, then scaled by its relative standard deviation raised to ``power``.
    """
    mean, covariance = _compute_weighted_moments(products, width)
    variances, eigenvectors = (
        array[..., ::-1][..., :n_axes] for array in np.linalg.eigh(covariance)
    )
    # An axis with a standard deviation below 1 is only rounding noise.
    std_devs = np.sqrt(variances.clip(1))
    projection = (
        eigenvectors
        * (variances > 1)
        * _SCALE
        * (std_devs / std_devs[0]) ** power
        / std_devs
    )

    def project_chunk(table: pa.Table) -> pa.Table:
        positions = np.rint((to_matrix(table["vec"]) - mean) @ projection)
        return pa.table(
            {"product_id": table["product_id"], "vec": to_list_array(positions)}
        )

    return map_chunks(products, project_chunk, "product_id string, vec array<double>")


def _compute_weighted_moments(
    products: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of the product embeddings, weighted by popularity."""

    def compute_partial_sums(table: pa.Table) -> pa.Table:
        augmented = np.column_stack([np.ones(table.num_rows), to_matrix(table["vec"])])
        sums = (augmented.T * table["popularity"].to_numpy()) @ augmented
        return pa.table({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = (
        map_chunks(products, compute_partial_sums, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros((width + 1, width + 1))
    sums.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    sums /= max(sums[0, 0], 1)
    return sums[0, 1:], sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale every ``vec`` to unit length. Vectors with a null or zero norm become all zeros."""
    norm = F.expr("sqrt(aggregate(vec, 0D, (total, value) -> total + value * value))")
    scaled = F.expr("transform(vec, value -> IF(norm > 0, value / norm, 0D))")
    return (
        vectors.withColumn("norm", evaluate_once(norm))
        .withColumn("vec", scaled)
        .drop("norm")
    )
