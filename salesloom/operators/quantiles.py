"""Quantile cut points for numeric columns, computed without a global sort."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.sql_text import identifier
from salesloom.session import shuffle_partitions

# At this accuracy, the sketch's rank error is at most 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000

CutPoints = dict[str, list[Decimal | float]]


class _Bracket(NamedTuple):
    """A range expected to contain the value at `position` in the sorted `column`."""

    column: str
    position: int
    low: float
    high: float


def limit_partitions(frame: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, since one task merges every partition's sketch."""
    return frame.coalesce(shuffle_partitions(frame.sparkSession))


def approximate_cut_points(
    frame: DataFrame, columns: Sequence[str], shares: int
) -> CutPoints:
    """Approximate `exact_cut_points` for each column using only a quantile sketch."""
    rows = frame.count()
    if rows < 2:
        return {column: [] for column in columns}
    return _approx_quantiles(
        frame,
        columns,
        [(pos - 0.5) / rows for pos in _quantile_positions(rows, shares)],
    )


def exact_cut_points(
    frame: DataFrame,
    columns: Sequence[str],
    shares: int,
    margin: float = 3 / SKETCH_ACCURACY,
) -> CutPoints:
    """Return the exact cut points that split each column into `shares` equal-frequency bins.

    Columns must not contain nulls. For n sorted values, cut c is the value at position
    ceil(c * (n - 1) / shares). A value exceeds cut c if and only if its percent rank is at least
    c / shares.

    A sketch brackets each cut to within `margin`, a fraction of the row count. A second pass counts
    the values below each bracket and sorts only the distinct values inside it. If a bracket misses
    its cut, the search is retried with a wider margin. `frame` is scanned several times, so
    materialize it first.
    """
    rows = frame.count()
    if rows < 2:
        return {column: [] for column in columns}
    positions = _quantile_positions(rows, shares)
    rank_margin = margin * rows + 1
    bounds = [
        min(max((pos + offset) / rows, 0), 1)
        for pos in positions
        for offset in (-rank_margin, rank_margin)
    ]
    brackets = [
        _Bracket(column, position, low, high)
        for column, values in _approx_quantiles(frame, columns, bounds).items()
        for position, low, high in zip(
            positions, values[::2], values[1::2], strict=True
        )
    ]
    values = _search_brackets(frame, brackets)
    if None in values:
        if rank_margin > rows:
            raise ValueError("Exact cut points need columns without nulls")
        return exact_cut_points(frame, columns, shares, margin * 10)
    cut_points = {column: [] for column in columns}
    for bracket, value in zip(brackets, values, strict=True):
        cut_points[bracket.column].append(value)
    return cut_points


def _quantile_positions(rows: int, shares: int) -> list[int]:
    return [math.ceil(Fraction(cut * (rows - 1), shares)) for cut in range(1, shares)]


def _approx_quantiles(
    frame: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> CutPoints:
    percentiles = F.lit([float(probability) for probability in probabilities])
    sketches = [
        F.percentile_approx(
            F.col(column).cast("double"), percentiles, SKETCH_ACCURACY
        ).alias(column)
        for column in columns
    ]
    estimates = limit_partitions(frame).agg(*sketches).first()
    return {column: estimates[column] or [] for column in columns}


def _search_brackets(
    frame: DataFrame, brackets: Sequence[_Bracket]
) -> list[Decimal | float | None]:
    """Return the value at each bracket's position, or None if it falls outside the bracket."""
    stack_args = ", ".join(
        f"{index}, {b.position}L, {b.low!r}D, {b.high!r}D, {identifier(b.column)}"
        for index, b in enumerate(brackets)
    )
    common_type = (
        frame.select(F.coalesce(*[b.column for b in brackets])).schema[0].dataType
    )
    histogram = (
        frame.withColumns(
            {b.column: F.col(b.column).cast(common_type) for b in brackets}
        )
        .selectExpr(
            f"stack({len(brackets)}, {stack_args}) AS (bracket, position, low, high, value)"
        )
        .filter("double(value) <= high")
        # All values below the bracket fall into one null bin, which sorts first.
        .groupBy(
            "bracket",
            "position",
            F.expr("if(double(value) >= low, value, NULL) AS value"),
        )
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("bracket").orderBy("value")
    )
    matches = histogram.withColumn("so_far", cumulative_count).filter(
        "so_far - count < position AND position <= so_far"
    )
    value_by_bracket = dict(matches.select("bracket", "value").collect())
    return [value_by_bracket.get(index) for index in range(len(brackets))]
