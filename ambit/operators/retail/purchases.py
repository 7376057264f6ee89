"""Filters and validation rules that identify purchases in a transaction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_not_none

# Sentinel value that disables the country filter.
ALL_COUNTRIES = "all"

# Possible outcomes for a parsed line, in evaluation order, and the subset that indicates malformed input.
OUTCOMES = (
    "bad_quantity",
    "not_positive",
    "no_country",
    "other_country",
    "bad_customer",
    "purchases",
)
MALFORMED_OUTCOMES = ("bad_quantity", "no_country", "bad_customer")


def is_purchase(country: str = ALL_COUNTRIES) -> Column:
    """True for a row with a product, a customer, a positive quantity and an exact match on ``country``.

    Rows are evaluated independently, so a return does not cancel the original purchase.
    """
    return F.expr(
        "quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL"
    ) & _matches_country(country)


def purchases(transactions: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Filter a typed transaction log to purchases. All predicates are pushed down to the scan."""
    return transactions.where(is_purchase(country))


def purchase_pairs(transactions: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Return the ``product_id`` and ``customer_id`` of every purchase, including duplicates."""
    return purchases(transactions, country).select("product_id", "customer_id")


def line_outcome(country: str = ALL_COUNTRIES) -> Column:
    """Classify a parsed line as one of the :data:`OUTCOMES` for the given ``country``.

    The first failing check determines the outcome: a return with an invalid customer id is
    classified as a return, not as malformed.
    """
    return (
        F.when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("quantity") <= 0, "not_positive")
        .when(F.coalesce("country", F.lit("")) == "", "no_country")
        .when(~_matches_country(country), "other_country")
        .when(F.col("customer_id").isNull(), "bad_customer")
        .otherwise("purchases")
    )


def is_purchase_line(
    country: str = ALL_COUNTRIES, skip_malformed: bool = True
) -> Column:
    """True for a parsed line that is a purchase. A malformed line fails the job unless ``skip_malformed`` is set."""
    is_valid_purchase = F.col("accepted") & is_purchase(country)
    if skip_malformed:
        return is_valid_purchase
    outcome = line_outcome(country)
    error_message = F.format_string(
        "unreadable line (%s) in %s: %s", outcome, "file_name", "line"
    )
    return F.when(
        outcome.isin(*MALFORMED_OUTCOMES), F.raise_error(error_message)
    ).otherwise(is_valid_purchase)


def audit_lines(parsed: DataFrame, country: str) -> DataFrame:
    """Return each file's ``n_lines``, counts per outcome and the ``first_bad_line`` that would fail a strict run."""
    outcome = F.col("outcome")
    classified = parsed.select(
        "file_name", "line_no", line_outcome(country).alias("outcome")
    )
    return classified.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
        F.min(F.when(outcome.isin(*MALFORMED_OUTCOMES), F.col("line_no"))).alias(
            "first_bad_line"
        ),
    )


def _matches_country(country: str) -> Column:
    require_not_none(country=country)
    return F.lit(True) if country == ALL_COUNTRIES else F.col("country") == country
