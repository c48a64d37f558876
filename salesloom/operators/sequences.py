"""Row numbers, running sums and lag/lead values for groups too large for a single task.

A window function processes each group in one task. To avoid that, this module range-partitions
the rows, processes each partition independently, and joins a small table of per-partition
aggregates to supply the offsets and boundary values from the other partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesloom.operators.hot_keys import HOT_ROWS, split_hot_keys
from salesloom.operators.lookups import broadcast_if_small
from salesloom.scratch import materialize


@dataclass(frozen=True)
class SequenceColumns:
    """Specification of the sequence columns to add to each row.

    `position` names the 1-based row number column. The other fields map output column names to
    source columns. Running sums include the current row and treat null as 0.
    """

    position: str
    running_sums: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)


def add_sequence_columns(
    df: DataFrame,
    order_by: Sequence[Column | str],
    add: SequenceColumns,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add sequence columns across all of `df`, or within each of a few large groups.

    `order_by` must be unique within a group. Range partitioning uses the full sort key, so rows
    are spread over many partitions even when the leading column is skewed.
    """
    sort_keys = [*group_by, *order_by]
    # Range boundaries are randomly sampled, so materialize to give both consumers the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    ).withColumn("_piece", F.struct("_slice", *group_by))

    local_columns = _window_columns(Window.partitionBy("_piece").orderBy("_row"), add)
    row_id, boundary = F.col("_row"), F.col("_around")
    new_columns = {add.position: boundary["rows"] + row_id - boundary["first_row"] + 1}
    for name in add.running_sums:
        new_columns[name] = boundary[name] + local_columns[name]
    for boundary_field, names in (
        ("first_row", add.previous),
        ("last_row", add.following),
    ):
        for name in names:
            new_columns[name] = F.when(
                row_id == boundary[boundary_field], boundary[name]
            ).otherwise(local_columns[name])

    boundaries_df = broadcast_if_small(
        materialize(_compute_slice_boundary_values(partitioned_df, group_by, add))
    )
    return (
        partitioned_df.join(boundaries_df, "_piece")
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def add_sequence_columns_with_window(
    df: DataFrame, key: str, order_by: Sequence[Column | str], add: SequenceColumns
) -> DataFrame:
    """Add sequence columns using a standard window. Only suitable for small groups."""
    window = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumns(
        {
            add.position: F.row_number().over(window).cast("long"),
            **_window_columns(window, add),
        }
    )


def add_sequence_columns_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    add: SequenceColumns,
    max_window_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add sequence columns per key, for data with many keys and possible skew.

    Hot keys with more than `max_window_rows` rows are range-partitioned. All other keys use a
    standard window.
    """
    regular_df, hot_df = split_hot_keys(df, key, max_window_rows)
    windowed_df = add_sequence_columns_with_window(regular_df, key, order_by, add)
    if hot_df is None:
        return windowed_df
    return windowed_df.unionByName(
        add_sequence_columns(hot_df, order_by, add, group_by=[key])
    )


def _window_columns(window: WindowSpec, add: SequenceColumns) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{
            name: _sum_over(source, cumulative_window)
            for name, source in add.running_sums.items()
        },
        **{name: F.lag(source).over(window) for name, source in add.previous.items()},
        **{name: F.lead(source).over(window) for name, source in add.following.items()},
    }


def _compute_slice_boundary_values(
    partitioned_df: DataFrame, group_by: Sequence[str], add: SequenceColumns
) -> DataFrame:
    """Compute offsets and lag/lead boundary values per `_piece` (one group in one partition)."""
    partition_stats_df = partitioned_df.groupBy("_piece", *group_by).agg(
        F.min("_row").alias("first_row"),
        F.max("_row").alias("last_row"),
        F.count("*").alias("rows"),
        *[F.sum(source).alias(name) for name, source in add.running_sums.items()],
        *[
            F.max_by(source, "_row").alias(name)
            for name, source in add.previous.items()
        ],
        *[
            F.min_by(source, "_row").alias(name)
            for name, source in add.following.items()
        ],
    )
    # This window holds at most one row per range partition, regardless of group size.
    window = Window.partitionBy(*group_by).orderBy("_piece._slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    boundary = F.struct(
        "first_row",
        "last_row",
        *[
            _sum_over(name, preceding_window).alias(name)
            for name in ("rows", *add.running_sums)
        ],
        *[F.lag(name).over(window).alias(name) for name in add.previous],
        *[F.lead(name).over(window).alias(name) for name in add.following],
    )
    return partition_stats_df.select("_piece", boundary.alias("_around"))


def _sum_over(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))
