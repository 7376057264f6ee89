"""Helpers for quoting column names and avoiding name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_temp_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of ``dfs``, compared case-insensitively."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
