"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp_col), "month")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add ``hours`` to a timestamp in wall-clock time."""
    return timestamp + F.expr("INTERVAL 1 HOUR") * hours


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift it across daylight-saving gaps."""
    return add_hours(
        to_calendar_date(timestamp_col).cast("timestamp_ntz"), F.hour(timestamp_col)
    )
