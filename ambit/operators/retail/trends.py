"""Product popularity over time. Purchases without a timestamp are excluded.

Every window partition holds either the days or months of one product or product-customer pair, or
sales known to fit in a task. Its size is therefore bounded regardless of product skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.calendar import to_calendar_date, truncate_to_month
from ambit.limits import get_limits, estimate_narrow_row_count, estimate_task_count
from ambit.operators.joins import lookup_join, split_by_key_size
from ambit.operators.ranking import top_n_per_group
from ambit.operators.retail.popularity import PAIR_COLUMNS, popularity_order, popularity
from ambit.scratch import checkpointed

# Rolling windows sort a task's sales twice, so each sale uses about as much memory as this many narrow rows.
_ROWS_PER_SALE = 4


def dated_pairs(purchases: DataFrame, period: Column) -> DataFrame:
    """Select the product, customer and ``period`` of every purchase that has a timestamp."""
    return purchases.where("invoice_ts IS NOT NULL").select(*PAIR_COLUMNS, period)


def monthly_popularity(purchases: DataFrame) -> DataFrame:
    """Count distinct buyers per product and calendar month, keyed by ``month_start``."""
    return popularity(
        dated_pairs(purchases, truncate_to_month("invoice_ts").alias("month_start")),
        by=["month_start"],
    )


def monthly_top_products(purchases: DataFrame, h: int) -> DataFrame:
    """Return each month's top ``h`` products with their ``previous_place`` and ``previous_popularity``.

    The previous rank may be far outside the top ``h``. It is computed by counting higher-ranked
    products, which avoids sorting the full catalog for every month.
    """
    require_at_least(0, h=h)
    counts = checkpointed(monthly_popularity(purchases))
    top_products = checkpointed(
        top_n_per_group(counts, ["month_start"], popularity_order(), h)
    )
    join_keys = ["month_start", "product_id"]
    lookup_rows = estimate_narrow_row_count(top_products)

    prev_counts = counts.withColumn("month_start", F.add_months("month_start", 1))
    top_prev_counts = lookup_join(
        prev_counts, top_products.select(join_keys), join_keys, lookup_rows=lookup_rows
    )
    all_products = prev_counts.selectExpr(
        "month_start", "product_id AS rival_id", "popularity AS rival_popularity"
    )
    prev_ranks = (
        lookup_join(
            all_products, top_prev_counts, ["month_start"], lookup_rows=lookup_rows
        )
        .where(
            "rival_popularity > popularity OR (rival_popularity = popularity AND rival_id <= product_id)"
        )
        .groupBy(*join_keys, F.col("popularity").alias("previous_popularity"))
        .agg(F.count("*").alias("previous_place"))
    )
    return top_products.join(prev_ranks, join_keys, "left")


def rolling_popularity(purchases: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Count distinct buyers in the last n days (``buyers_<n>d``) per product and ``invoice_day`` with a sale.

    A *streak* is a run of one buyer's purchases with gaps shorter than the span. A day's buyer count
    is the number of streaks started by then minus those that ended at least a span earlier, which
    avoids exploding purchases. A product that fits in a task is shuffled once and counted there.
    Skewed products are salted by customer, and only their daily totals are combined.
    """
    require_at_least(1, span=min(spans))
    spans = list(dict.fromkeys(spans))
    sales = dated_pairs(purchases, to_calendar_date("invoice_ts").alias("day"))
    # Non-skewed products share a task, so limit each to half of its capacity.
    max_sales = math.ceil(get_limits(sales).task_rows / _ROWS_PER_SALE / 2)
    regular_sales, skewed_sales, n_sales = split_by_key_size(
        sales, "product_id", max_sales
    )
    n_tasks = estimate_task_count(sales, n_sales * _ROWS_PER_SALE)
    by_sale = _flag_streak_boundaries(
        regular_sales.repartition(n_tasks, "product_id"), PAIR_COLUMNS, spans
    )

    salt = F.expr("pmod(xxhash64(customer_id), n_parts) AS share")
    # Deduplicate first so that a hot product-customer pair cannot skew its salt bucket.
    salted = (
        skewed_sales.select(*PAIR_COLUMNS, "day", salt)
        .distinct()
        .repartition(n_tasks, "product_id", "share")
    )
    by_day = (
        _flag_streak_boundaries(salted, [*PAIR_COLUMNS, "share"], spans)
        .groupBy("product_id", "invoice_day")
        .sum()
    )
    return _running_buyer_counts(by_sale, spans).union(
        _running_buyer_counts(by_day.toDF(*by_sale.columns), spans)
    )


def _flag_streak_boundaries(
    sales: DataFrame, partition_cols: Sequence[str], spans: Sequence[int]
) -> DataFrame:
    """Flag with 1 or 0 whether each sale starts (``begun_<span>``) or ends (``ended_<span>``) a streak."""
    pair_window = Window.partitionBy(*partition_cols).orderBy("day")
    gaps = sales.select(
        "product_id",
        F.col("day").alias("invoice_day"),
        F.datediff("day", F.lag("day").over(pair_window)).alias("since_last"),
        F.datediff(F.lead("day").over(pair_window), "day").alias("until_next"),
    )
    return gaps.selectExpr(
        "product_id",
        "invoice_day",
        *(f"IF(since_last < {span}, 0, 1) AS begun_{span}" for span in spans),
        *(f"IF(until_next < {span}, 0, 1) AS ended_{span}" for span in spans),
    )


def _running_buyer_counts(boundaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Count each span's buyers per product and day from per-sale or per-day streak boundaries."""
    product_window = Window.partitionBy("product_id").orderBy("day_number")

    def count_buyers(span: int) -> Column:
        n_started = F.sum(f"begun_{span}").over(
            product_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        n_expired = F.sum(f"ended_{span}").over(
            product_window.rangeBetween(Window.unboundedPreceding, -span)
        )
        return (n_started - F.coalesce(n_expired, F.lit(0))).alias(f"buyers_{span}d")

    numbered = boundaries.withColumn(
        "day_number", F.unix_date("invoice_day").cast("bigint")
    )
    previous_day = F.lag("invoice_day").over(product_window).alias("previous_day")
    running_counts = numbered.select(
        "product_id", "invoice_day", *map(count_buyers, spans), previous_day
    )
    return running_counts.where("invoice_day IS DISTINCT FROM previous_day").drop(
        "previous_day"
    )


def popularity_growth(purchases: DataFrame) -> DataFrame:
    """Compute ``new_buyers``, ``returning_buyers`` and cumulative ``popularity`` per product and month."""
    monthly_pairs = dated_pairs(
        purchases, truncate_to_month("invoice_ts").alias("month_start")
    ).distinct()
    is_new = (
        F.row_number().over(Window.partitionBy(*PAIR_COLUMNS).orderBy("month_start"))
        == 1
    )
    monthly_counts = (
        monthly_pairs.withColumn("is_new", is_new)
        .groupBy("product_id", "month_start")
        .agg(
            F.count_if("is_new").alias("new_buyers"),
            F.count_if(~F.col("is_new")).alias("returning_buyers"),
        )
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("month_start")
    return monthly_counts.withColumn(
        "popularity", F.sum("new_buyers").over(cumulative_window)
    )
