"""Deduplicate and merge order versions from overlapping extracts.

Precedence is the same throughout: the latest `modified_date` wins, with ties broken by the latest
`extracted_at`. Nulls sort as oldest in both columns, and full-load rows have a null `extracted_at`.
Results are therefore independent of arrival order and duplicate deliveries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.periods import timestamp_ntz_literal
from salesloom.functions.sql_text import identifier
from salesloom.operators.hot_keys import HOT_ROWS, split_hot_keys
from salesloom.operators.sequences import (
    SequenceColumns,
    add_sequence_columns,
    add_sequence_columns_with_window,
)
from salesloom.schemas import MONEY_SUM, TIME

KEY = "sales_order_id"
VERSION_COLUMNS = ("modified_date", "extracted_at")

# Columns retained from a replaced row so that monthly totals can be updated incrementally.
REPLACED_COLUMNS = ("order_date", "total_due")


def as_full_load(orders: DataFrame) -> DataFrame:
    """Add a null `extracted_at` so that the orders are treated as the oldest extract."""
    return orders.withColumn("extracted_at", F.lit(None).cast(TIME))


def filter_modified_after(df: DataFrame, last_load: datetime) -> DataFrame:
    """Return the rows modified strictly after `last_load`."""
    return df.filter(F.col("modified_date") > timestamp_ntz_literal(last_load))


def latest(
    versions: DataFrame, *aggregates: Column, per: tuple[str, ...] = (KEY,)
) -> DataFrame:
    """Return the latest full row for each `per` key, plus any `aggregates` over the key's rows.

    Uses an aggregation rather than a window so that duplicates are reduced before the shuffle.
    """
    payload = F.struct(
        [identifier(column) for column in versions.columns if column not in per]
    )
    grouped = versions.groupBy(*per).agg(
        F.max_by(payload, F.struct(*VERSION_COLUMNS)).alias("winner"), *aggregates
    )
    return grouped.select(
        ["winner.*" if name == "winner" else name for name in grouped.columns]
    )


def resolve_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes that insert an order or supersede its stored row, at most one per order.

    The `replaced` struct holds the superseded row's date and total, and is null for inserts.
    """
    return resolve_changes_over_layers(
        latest(changes).select(_columns(stored)),
        _filter_changed_orders(stored, changes),
    )


def resolve_changes_over_layers(
    latest_changes: DataFrame, *layers: DataFrame
) -> DataFrame:
    """Like `resolve_changes`, for inputs that already have one row per order.

    Later layers override earlier ones.
    """
    stored_struct = F.struct(
        F.struct(*VERSION_COLUMNS).alias("version"),
        F.struct(*REPLACED_COLUMNS).alias("row"),
    )
    joined_df = latest_changes
    layer_aliases = [f"_held_{index}" for index in range(len(layers))]
    for layer, layer_alias in zip(layers, layer_aliases, strict=True):
        joined_df = joined_df.join(
            layer.select(KEY, stored_struct.alias(layer_alias)), KEY, "left"
        )
    stored = F.coalesce(*reversed(layer_aliases))
    should_apply = F.isnull(stored) | (F.struct(*VERSION_COLUMNS) > stored["version"])
    return joined_df.filter(should_apply).select(
        *_columns(latest_changes), stored["row"].alias("replaced")
    )


def diff_snapshots(stored: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Return the orders 'inserted', 'deleted' or 'updated' by a new full load, with changed columns.

    All columns are compared with exact, null-safe equality, since a row can change without its
    `modified_date` changing. A column missing from one side is treated as null on that side.
    """
    old_df = stored.unionByName(reloaded.limit(0), allowMissingColumns=True)
    new_df = stored.limit(0).unionByName(reloaded, allowMissingColumns=True)
    before, after = F.col("before"), F.col("after")
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in old_df.columns
    ]
    change_type = F.when(F.isnull(before), "inserted").when(F.isnull(after), "deleted")
    return (
        old_df.select(KEY, F.struct("*").alias("before"))
        .join(new_df.select(KEY, F.struct("*").alias("after")), KEY, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            KEY,
            change_type.otherwise("updated").alias("change_type"),
            F.when(F.isnull(change_type), F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            before["total_due"].alias("old_total_due"),
            after["total_due"].alias("new_total_due"),
        )
    )


def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest row per order from `updates`, always replacing any matching stored row."""
    return stored.join(updates, KEY, "left_anti").unionByName(
        latest(updates.select(_columns(stored)))
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by month, in the schema `update_monthly_totals` expects."""
    return _sum_contributions(_signed_contributions(orders, sign=1))


def compute_monthly_deltas(changes: DataFrame) -> DataFrame:
    """Convert `resolve_changes` output to monthly deltas: add new rows, subtract replaced ones."""
    replaced = changes.filter(F.isnotnull("replaced")).select(KEY, "replaced.*")
    return _signed_contributions(changes, sign=1).unionByName(
        _signed_contributions(replaced, sign=-1)
    )


def update_monthly_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Update monthly totals incrementally with the deltas from `resolve_changes` output."""
    return _sum_contributions(
        totals.unionByName(compute_monthly_deltas(changes).drop(KEY))
    )


def compute_month_moves(changes: DataFrame) -> DataFrame:
    """Return the orders inserted or moved to another month by a series of `resolve_changes` results.

    `moves` lists the destination `year` and `month` with `sign` 1, and the original month, if any,
    with `sign` -1. Intermediate months cancel out, so there are at most two entries.
    """
    return (
        compute_monthly_deltas(changes)
        .groupBy(KEY, "year", "month")
        .agg(F.sum("order_count").alias("sign"))
        .filter("sign != 0")
        .groupBy(KEY)
        .agg(F.collect_list(F.struct("year", "month", "sign")).alias("moves"))
    )


def audit_load(stored: DataFrame, changes: DataFrame, last_load: datetime) -> DataFrame:
    """Classify each changed order by its outcome in an incremental load since `last_load`.

    'stale' means the stored row is newer than every change. 'missed' means every change is at or
    before the `last_load` watermark, so the load skips it. The rest are 'update' or 'insert'.
    """
    change_stats = changes.groupBy(KEY).agg(
        F.max("modified_date").alias("change_modified"),
        F.count_distinct("modified_date").alias("versions"),
    )
    stored_versions = _filter_changed_orders(stored, changes).selectExpr(
        KEY, "modified_date AS stored_modified", "true AS is_stored"
    )
    outcome = (
        F.when(F.col("stored_modified") > F.col("change_modified"), "stale")
        .when(F.col("change_modified") <= timestamp_ntz_literal(last_load), "missed")
        .when(F.col("is_stored"), "update")
        .otherwise("insert")
    )
    return change_stats.join(stored_versions, KEY, "left").select(
        KEY, outcome.alias("outcome"), "stored_modified", "change_modified", "versions"
    )


def build_revision_history(
    orders: DataFrame, changes: DataFrame, max_window_rows: int = HOT_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per order and `modified_date`.

    Each version is valid until the next one. Deduplication and numbering share a single shuffle
    on the order key. Hot keys with more than `max_window_rows` rows in the extracts are
    range-partitioned across tasks instead.
    """
    revision_key = (KEY, "modified_date")
    sequence_columns = SequenceColumns(
        position="version_no", following={"valid_to": "modified_date"}
    )
    regular_df, hot_df = split_hot_keys(
        _union_versions(orders, changes), KEY, max_window_rows, counted=changes
    )
    history = add_sequence_columns_with_window(
        latest(regular_df.repartition(KEY), per=revision_key),
        KEY,
        ["modified_date"],
        sequence_columns,
    )
    if hot_df is not None:
        hot_history = add_sequence_columns(
            latest(hot_df, per=revision_key),
            ["modified_date"],
            sequence_columns,
            group_by=[KEY],
        )
        history = history.unionByName(hot_history)
    return history.select(
        KEY,
        F.col("version_no").cast("int"),
        F.col("modified_date").alias("valid_from"),
        "valid_to",
        *orders.drop(*revision_key).columns,
    )


def snapshot_as_of(orders: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each order valid at `as_of`, for point-in-time reporting."""
    existed_as_of = F.isnull("modified_date") | (
        F.col("modified_date") <= timestamp_ntz_literal(as_of)
    )
    return latest(_union_versions(orders, changes).filter(existed_as_of)).select(
        orders.columns
    )


def _columns(df: DataFrame) -> list[str]:
    return [identifier(column) for column in df.columns]


def _filter_changed_orders(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored rows of changed orders. A small delta avoids shuffling `stored`."""
    return stored.join(changes.select(KEY).distinct(), KEY, "left_semi")


def _union_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    return as_full_load(orders).unionByName(
        changes.select(*orders.columns, "extracted_at")
    )


def _signed_contributions(orders: DataFrame, sign: int) -> DataFrame:
    return orders.selectExpr(
        KEY,
        "year(order_date) AS year",
        "month(order_date) AS month",
        f"{sign} AS order_count",
        f"if(total_due IS NULL, 0, {sign}) AS priced_orders",
        f"{sign} * total_due AS monthly_revenue",
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    # A month's revenue reverts to null, not 0, once its last non-null amount is subtracted.
    revenue = F.when(F.sum("priced_orders") > 0, F.sum("monthly_revenue"))
    return (
        contributions.groupBy("year", "month")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("priced_orders").alias("priced_orders"),
            revenue.cast(MONEY_SUM).alias("monthly_revenue"),
        )
        .filter(F.col("order_count") > 0)
    )
