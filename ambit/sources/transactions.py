"""Transaction files: eight comma-separated fields per line, without header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.evaluation import evaluate_once
from ambit.functions.text import to_finite, to_integer, to_local_time
from ambit.sources.lines import open_lines

# The fields of a line, in file order.
FIELDS = (
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

_CONVERSIONS = {
    "quantity": to_integer,
    "invoice_ts": to_local_time,
    "unit_price": to_finite,
    "customer_id": to_integer,
}


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into eight typed columns and add an ``accepted`` flag.

    String fields are preserved verbatim. A missing or malformed field becomes null without affecting
    the others. A line is accepted if it has the quantity, customer and country needed for popularity.
    """
    split_df = lines.withColumn(
        "fields", evaluate_once(F.split("line", ",", len(FIELDS) + 1))
    )
    raw_fields = {
        name: F.get("fields", position) for position, name in enumerate(FIELDS)
    }
    typed_fields = raw_fields | {
        name: convert(raw_fields[name]) for name, convert in _CONVERSIONS.items()
    }
    is_accepted = F.expr(
        "quantity IS NOT NULL AND customer_id IS NOT NULL AND coalesce(country, '') != ''"
    )
    return (
        split_df.withColumns(typed_fields)
        .drop("fields")
        .withColumn("accepted", is_accepted)
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into one typed row per line, with an ``accepted`` flag."""
    return parse_transactions(open_lines(spark, path).texts()).select(
        *FIELDS, "accepted"
    )
