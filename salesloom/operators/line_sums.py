"""Additive summaries of order lines, from which the category and product reports are derived.

Summaries hold sums and counts but no means, so they can be merged across products, months or
micro-batches. Map-side partial aggregation reduces a hot product to a few rows before the shuffle.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.hot_keys import join_many_to_one
from salesloom.operators.key_ranges import prune_by_key_ranges
from salesloom.operators.lines import filter_named_categories, order_lines
from salesloom.operators.lookups import broadcast_if_small
from salesloom.sources.tables import SalesTables


class Measure(NamedTuple):
    """An order line column and the output column names for its sum and non-null count."""

    column: str
    total: str
    filled: str


MEASURES = (
    Measure("line_total", "revenue", "lines_with_revenue"),
    Measure("order_qty", "quantity", "lines_with_quantity"),
    Measure("unit_price", "unit_prices", "lines_with_price"),
)


def summarize(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `lines` by `keys` into a line count and every measure whose column is present.

    Spark prunes any aggregates that are not used downstream.
    """
    aggregates = [F.count("*").alias("lines")]
    for column, sum_col, count_col in MEASURES:
        if column in lines.columns:
            aggregates += [
                F.sum(column).alias(sum_col),
                F.count(column).alias(count_col),
            ]
    return lines.groupBy(*keys).agg(*aggregates)


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries into one row per key by summing their additive columns."""
    return summaries.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _additive_columns(summaries)]
    )


def apply_deltas(
    summaries: DataFrame, signed_lines: DataFrame, *keys: str
) -> DataFrame:
    """Add the lines whose `sign` is 1 to the summaries, and subtract those whose sign is -1.

    Summaries with no lines left are dropped, and sums with no non-null values left become null.
    """
    deltas = summarize(signed_lines, *keys, "sign").selectExpr(
        *keys, *[f"sign * {name} AS {name}" for name in _additive_columns(summaries)]
    )
    totals = merge_summaries(summaries.unionByName(deltas), *keys).filter("lines > 0")
    return totals.withColumns(
        {
            sum_col: F.when(F.col(count_col) > 0, F.col(sum_col))
            for _, sum_col, count_col in _available_measures(totals)
        }
    )


def summarize_by_product(tables: SalesTables, *periods: str) -> DataFrame:
    """Summarize the lines of known orders by product id and optionally year or month."""
    return summarize(order_lines(tables), "product_id", *periods)


def apply_month_moves(
    product_months: DataFrame, moves: DataFrame, lines: DataFrame
) -> DataFrame:
    """Update monthly product summaries for orders that moved between months.

    `moves` is the materialized result of `versions.compute_month_moves`. Only lines in the key
    ranges of the moved orders are scanned, and the order table is not read.
    """
    pruned_lines = prune_by_key_ranges(lines, moves, "sales_order_id")
    moved_lines = join_many_to_one(
        pruned_lines, broadcast_if_small(moves), "sales_order_id"
    )
    signed_lines = moved_lines.select("*", F.inline("moves"))
    return apply_deltas(product_months, signed_lines, "product_id", "year", "month")


def summarize_by_category(tables: SalesTables, *periods: str) -> DataFrame:
    """Summarize the lines of known orders by category name and `periods`, omitting unit prices.

    Lines without a named category are filtered out before the shuffle.
    """
    lines = filter_named_categories(tables["order_detail"].drop("unit_price"), tables)
    return summarize(order_lines(tables, lines), *periods, "category_name")


def _available_measures(summaries: DataFrame) -> list[Measure]:
    return [measure for measure in MEASURES if measure.total in summaries.columns]


def _additive_columns(summaries: DataFrame) -> list[str]:
    return [
        "lines",
        *[name for m in _available_measures(summaries) for name in (m.total, m.filled)],
    ]
