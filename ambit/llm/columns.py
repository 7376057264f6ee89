"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.evaluation import evaluate_once
from ambit.functions.names import make_temp_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split ``text`` into words, preserving order. Returns an empty array for null."""
    return F.array_remove(F.split(null_to_empty(text), _WHITESPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is referenced inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` expression as columns. Filtering on them does not re-evaluate it."""
    struct_col = make_temp_column_name("fields", df)
    with_struct = df.withColumn(struct_col, evaluate_once(struct))
    return with_struct.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in with_struct.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def uniform(*cols: Column | str, seed: int) -> Column:
    """Hash ``cols`` and ``seed`` to a uniform value in the open interval (0, 1), deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / 2**52
