"""Retail job that builds a product popularity report from raw transaction files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, require_not_none
from ambit.operators.retail.popularity import (
    PAIR_COLUMNS,
    distinct_pairs,
    popularity_listing,
    popularity_from_pairs,
    top_products,
)
from ambit.operators.retail.purchases import is_purchase_line
from ambit.scratch import cached, checkpointed
from ambit.sources.lines import open_lines
from ambit.sources.transactions import parse_transactions


@dataclass(frozen=True)
class RetailReport:
    """Input row count, distinct product-customer pair count, and products ordered by ``place``."""

    n_rows: int
    n_pairs: int
    products: DataFrame

    def table(self) -> DataFrame:
        """Return the ordered products with ``n_rows`` and ``n_pairs`` as constant columns."""
        counts = {"n_rows": self.n_rows, "n_pairs": self.n_pairs}
        return self.products.withColumns(
            {name: F.lit(n).cast("bigint") for name, n in counts.items()}
        )

    def text(self) -> Iterator[str]:
        """Yield the report as lines of text, fetching the listing one partition at a time."""
        yield f"rows: {self.n_rows}"
        yield f"product-customer pairs: {self.n_pairs}"
        for count_col in ("popularity_two_stage", "popularity"):
            if count_col in self.products.columns:
                yield f"place\tproduct_id\t{count_col}"
                for row in (
                    self.products.select("place", "product_id", count_col)
                    .orderBy("place")
                    .toLocalIterator()
                ):
                    yield "\t".join(map(str, row))


def retail_report(
    spark: SparkSession,
    path: str,
    n_shares: int,
    h: int,
    country: str,
    skip_unreadable: bool = False,
) -> RetailReport:
    """Report the top ``h`` products in ``country``, or all products ordered by ID if ``h`` is 0.

    The listing's two-stage count sums over ``n_shares`` customer buckets; the result is independent of ``n_shares``.
    The job fails on a required line that cannot be parsed, unless ``skip_unreadable`` is set.
    """
    require_not_none(path=path, country=country)
    require_at_least(1, n_shares=n_shares)
    require_at_least(0, h=h)
    parsed_df = parse_transactions(open_lines(spark, path).texts())
    # Group non-matching lines under a null pair, so a single scan also yields the total row count.
    purchase_pair = F.when(
        is_purchase_line(country, skip_unreadable), F.struct(*PAIR_COLUMNS)
    ).alias("pair")
    with cached(
        distinct_pairs(parsed_df.select(purchase_pair).select("pair.*"))
    ) as pair_counts_df:
        n_rows, n_pairs = pair_counts_df.agg(
            F.sum("n_purchases"), F.count("customer_id")
        ).first()
        pairs_df = pair_counts_df.where("customer_id IS NOT NULL")
        if h == 0:
            products_df = popularity_listing(pairs_df, n_shares)
        else:
            products_df = checkpointed(top_products(popularity_from_pairs(pairs_df), h))
    return RetailReport(n_rows or 0, n_pairs, products_df)
