"""Monetary arithmetic with exact decimal sums and division that is safe for zero divisors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_UNIT = 1_000_000


def sum_or_zero(column: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either input is null or `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_from_total(total: Column, count: Column) -> Column:
    """Return the mean as a double, given a precomputed `total` and `count`.

    Scaling to micro-units makes the total an integer that a double represents exactly. The result
    is then the double nearest to the true mean, which preserves half-cent ties for rounding.
    """
    return safe_divide(
        total * _MICROS_PER_UNIT, count.cast("double") * _MICROS_PER_UNIT
    )


def mean(amount: Column | str) -> Column:
    """Return the aggregate mean of the non-null amounts, independent of summation order."""
    return mean_from_total(F.sum(amount), F.count(amount))


def growth_percent(current_col: str, previous_col: str) -> Column:
    """Return the percentage change, dividing by the signed (not absolute) previous value."""
    return 100 * safe_divide(
        F.col(current_col) - F.col(previous_col), F.col(previous_col)
    )
