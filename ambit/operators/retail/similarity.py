"""Find products with similar buyer sets using MinHash (Broder, 1997) and LSH banding."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_positive
from ambit.limits import estimate_narrow_row_count
from ambit.operators.joins import repartition_with_salt, lookup_join
from ambit.operators.retail.popularity import PAIR_COLUMNS
from ambit.scratch import checkpointed

_HASHES_PER_BAND = 3
# Computing all bands in one aggregate would be too wide for whole-stage code generation.
_BANDS_PER_BATCH = 8
# Probability of missing a pair exactly at the threshold. It drops quickly at higher similarities.
_FALSE_NEGATIVE_RATE = 0.002


def similar_products(
    purchases: DataFrame, threshold: float, least_buyers: int = 1
) -> DataFrame:
    """Return pairs ``product_a`` < ``product_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    Only products that match on a full LSH band are compared. Their similarity is then computed
    exactly, so there are no false positives, only rare false negatives.
    """
    require_positive(threshold=threshold)
    pairs = checkpointed(purchases.select(*PAIR_COLUMNS).distinct())
    bands = checkpointed(
        _compute_lsh_bands(pairs, threshold).where(F.col("size") >= least_buyers)
    )
    shared_bands = bands.groupBy("band").count().where("count > 1").select("band")
    bands = checkpointed(lookup_join(bands, shared_bands, ["band"], "left_semi"))

    def alias_bands(suffix: str) -> DataFrame:
        return bands.selectExpr(
            "band", f"product_id AS product_{suffix}", f"size AS size_{suffix}"
        )

    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    collisions = lookup_join(
        alias_bands("a"),
        alias_bands("b"),
        ["band"],
        lookup_rows=estimate_narrow_row_count(bands),
    )
    candidates = (
        collisions.where(F.expr("product_a < product_b") & size_filter)
        .drop("band")
        .distinct()
    )

    buyers_of_a = lookup_join(
        pairs.toDF("product_a", "customer_id"), candidates, ["product_a"]
    )
    buyers_of_both = buyers_of_a.join(
        pairs.toDF("product_b", "customer_id"), ["product_b", "customer_id"]
    )
    shared_counts = buyers_of_both.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    scored = shared_counts.selectExpr(
        "product_a", "product_b", "shared / (size_a + size_b - shared) AS similarity"
    )
    return scored.where(F.col("similarity") >= threshold)


def _compute_lsh_bands(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return one row per product and band, with the buyer count as ``size``. Equal bands share a key."""
    collision_prob = min(threshold**_HASHES_PER_BAND, 1 - _FALSE_NEGATIVE_RATE)
    n_batches = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - collision_prob) / _BANDS_PER_BATCH
    )

    def build_band_key(band: int) -> str:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return (
            f"xxhash64({', '.join(f'min(xxhash64(buyer ^ {seed}))' for seed in seeds)})"
        )

    band_keys = F.expr(
        f"array({', '.join(map(build_band_key, range(_BANDS_PER_BATCH)))})"
    )
    signatures = (
        repartition_with_salt(pairs, ["product_id"])
        .withColumn("batch", F.expr(f"explode(sequence(1, {n_batches}))"))
        .withColumn("buyer", F.xxhash64("customer_id", "batch"))
        .groupBy("product_id", "batch")
        .agg(F.count("*").alias("size"), band_keys.alias("bands"))
    )
    return signatures.select("product_id", "size", F.explode("bands").alias("band"))
