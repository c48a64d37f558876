"""Calendar expressions on timezone-naive timestamps. None of them depends on a time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain `lit` would interpret it in the local time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def order_year() -> Column:
    return F.year("order_date").alias("year")


def order_month() -> Column:
    return F.month("order_date").alias("month")


def month_index(timestamp_col: str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(timestamp_col) * 12 + F.month(timestamp_col) - 1


def day_index(timestamp_col: Column | str) -> Column:
    """Return days since the Unix epoch, for computing differences in calendar days."""
    return F.unix_date(F.to_date(timestamp_col))
