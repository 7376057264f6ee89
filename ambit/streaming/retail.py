"""Streaming jobs for retail transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.calendar import to_calendar_date, add_hours
from ambit.jobs.ingest import append_transactions
from ambit.operators.joins import find_new_rows
from ambit.operators.retail.popularity import PAIR_COLUMNS, top_products
from ambit.operators.retail.purchases import is_purchase_line, purchases
from ambit.scratch import cached
from ambit.sources.lines import with_line_numbers
from ambit.sources.store import Store
from ambit.sources.transactions import parse_transactions
from ambit.streaming.runner import StreamJob


def ingest_stream(lines: DataFrame, output: str) -> StreamJob:
    """Append incoming lines to the ``transactions`` and ``quarantine`` tables, each exactly once."""

    def ingest_batch(batch: DataFrame, store: Store) -> None:
        with cached(parse_transactions(with_line_numbers(batch))) as parsed:
            append_transactions(store, parsed)

    return StreamJob(lines, output, ingest_batch)


def popularity_stream(transactions: DataFrame, output: str) -> StreamJob:
    """Maintain each product's exact ``popularity`` and ``last_purchase_ts`` in the ``popularity`` table."""
    return StreamJob(
        _changed_pairs(purchases(transactions)), output, _update_popularity, "update"
    )


def leaderboard_stream(
    lines: DataFrame, h: int, country: str, output: str
) -> StreamJob:
    """Maintain the ``h`` most popular products of ``country`` in the ``leaderboard`` table.

    The ``popularity`` table tracks all products, so the count of a product entering the leaderboard
    includes its earlier buyers.
    """
    require_at_least(0, h=h)

    def update_leaderboard(changed_pairs: DataFrame, store: Store) -> None:
        _update_popularity(changed_pairs, store)
        store.replace(
            "leaderboard",
            top_products(store.read("popularity").drop("last_purchase_ts"), h),
        )

    purchase_lines = parse_transactions(lines).where(is_purchase_line(country))
    return StreamJob(
        _changed_pairs(purchase_lines), output, update_leaderboard, "update"
    )


def daily_popularity_stream(
    transactions: DataFrame, output: str, hours_allowed: int = 72
) -> StreamJob:
    """Count distinct buyers per invoice day and product in ``daily``; route late purchases to ``late``.

    A purchase is late if it was loaded more than ``hours_allowed`` after the sale. This is evaluated
    per row, whereas one bad timestamp could advance a watermark past valid rows. Buyers are
    deduplicated against the ``counted`` table, which is sorted by day, and each batch reads only
    its own date range. The job therefore has no unbounded streaming state.
    """
    dated_purchases = purchases(transactions).where("invoice_ts IS NOT NULL")
    is_late = F.col("loaded_ts") > add_hours(F.col("invoice_ts"), hours_allowed)
    late_row = F.when(is_late, F.struct(*dated_purchases.columns)).alias("late_row")
    return StreamJob(
        dated_purchases.select(
            to_calendar_date("invoice_ts").alias("invoice_day"), *PAIR_COLUMNS, late_row
        ),
        output,
        _update_daily_counts,
    )


def _update_daily_counts(batch: DataFrame, store: Store) -> None:
    keys = ["invoice_day", "product_id"]
    aggregations = {"popularity": "sum", "n_late": "sum"}
    with cached(batch):
        late_df = batch.where("late_row IS NOT NULL")
        buyers, date_filter = (
            batch.where("late_row IS NULL").drop("late_row").distinct(),
            None,
        )
        if "counted" in store:
            first_day, last_day = batch.agg(
                F.min("invoice_day"), F.max("invoice_day")
            ).first()
            date_filter = F.col("invoice_day").between(
                F.lit(first_day), F.lit(last_day)
            )
            buyers = find_new_rows(buyers, store.read("counted").where(date_filter))
        buyers = store.append("counted", buyers.sortWithinPartitions("invoice_day"))
        increments = buyers.selectExpr(*keys, "1 AS popularity", "0 AS n_late").union(
            late_df.selectExpr(*keys, "0", "1")
        )
        deltas = increments.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in aggregations)
        )
        store.accumulate("daily", deltas, keys, aggregations, within=date_filter)
        store.append("late", late_df.select("late_row.*"))


def _changed_pairs(purchase_lines: DataFrame) -> DataFrame:
    """Return each batch's product-customer pairs with their latest purchase time and an ``is_new`` flag.

    Uses an aggregation rather than ``dropDuplicates`` because it combines duplicates before the shuffle.
    ``current_timestamp`` is constant within a micro-batch, even on replay, so it identifies the batch.
    """
    with_batch_time = purchase_lines.select(
        *PAIR_COLUMNS, "invoice_ts", F.current_timestamp().alias("batch_time")
    )
    return with_batch_time.groupBy(*PAIR_COLUMNS).agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


def _update_popularity(changed_pairs: DataFrame, store: Store) -> None:
    deltas = changed_pairs.groupBy("product_id").agg(
        F.count_if("is_new").alias("popularity"),
        F.max("last_purchase_ts").alias("last_purchase_ts"),
    )
    store.accumulate(
        "popularity",
        deltas,
        ["product_id"],
        {"popularity": "sum", "last_purchase_ts": "max"},
    )
