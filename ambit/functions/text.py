"""Strict parsers for string columns.

Spark's casts ignore padding and accept formats such as ``1.5d`` or ``2025-1-5``. In a file with
positional fields these indicate a malformed line, so each parser validates the format first and
returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PATTERN = rf"\A{_NUMBER_PATTERN}\z"
_DECIMAL_LIST_PATTERN = rf"\A *+{_NUMBER_PATTERN} *+(?:, *+{_NUMBER_PATTERN} *+)*+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_finite(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_doubles(text: Column) -> Column:
    """Parse comma-separated doubles, allowing spaces around each. Values that overflow become infinite."""
    return F.when(
        text.rlike(_DECIMAL_LIST_PATTERN), F.split(text, ",").cast("array<double>")
    )


def to_local_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
