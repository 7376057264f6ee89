"""Approximate popularity using HyperLogLog. A single shuffle moves one sketch per product and task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.calendar import truncate_to_month
from ambit.operators.retail.trends import dated_pairs

# 2^14 registers give a standard error of 0.8% in at most 16 KB. Low-cardinality sketches are much smaller.
_HLL_LG_CONFIG_K = 14


def approx_popularity(purchases: DataFrame) -> DataFrame:
    """Estimate each purchased product's distinct buyer count as ``popularity_estimate``."""
    return purchases.groupBy("product_id").agg(_estimate_popularity(_buyer_sketch()))


def monthly_sketches(purchases: DataFrame) -> DataFrame:
    """Build one mergeable buyer ``sketch`` per product and ``month_start``."""
    monthly_pairs = dated_pairs(
        purchases, truncate_to_month("invoice_ts").alias("month_start")
    )
    return monthly_pairs.groupBy("product_id", "month_start").agg(
        _buyer_sketch().alias("sketch")
    )


def roll_up_sketches(
    sketches: DataFrame, grains: Sequence[str] = ("quarter", "year")
) -> DataFrame:
    """Merge monthly sketches into a ``popularity_estimate`` per product and period, counting each buyer once."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("month_start", grain).alias("period_start"),
        )
        for grain in grains
    )
    by_period = sketches.select("product_id", "sketch", F.inline(F.array(*periods)))
    return by_period.groupBy("product_id", "grain", "period_start").agg(
        _estimate_popularity(F.hll_union_agg("sketch"))
    )


def _buyer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)


def _estimate_popularity(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).alias("popularity_estimate")
