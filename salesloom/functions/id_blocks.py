"""Exact distinct counts of integers using 64-bit bitmaps.

Group by `bitmap_bucket`, then sum `count_distinct_in_bucket` to get the distinct count. IDs are
mostly consecutive, so this shuffles up to 64 times fewer rows than grouping by ID, and never more.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.functions.sql_text import identifier


def bitmap_bucket(column: str) -> Column:
    return F.shiftright(column, 6)


def count_distinct_in_bucket(column: str) -> Column:
    """Aggregate a bucket's values into a 64-bit bitmap and count the set bits."""
    return F.expr(
        f"nvl(bit_count(bit_or(shiftleft(1L, int({identifier(column)} & 63)))), 0)"
    )
