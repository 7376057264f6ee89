"""Prevent repeated evaluation of expensive Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would repeat
    the parsing or distance computation. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))
