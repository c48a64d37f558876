"""Join order lines to their order headers and the product catalogue."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.periods import order_month, order_year
from salesloom.operators.hot_keys import join_many_to_one
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.task_sizes import estimate_task_count
from salesloom.sources.tables import SalesTables

CATALOGUE_NAME_COLUMNS = ("product_name", "subcategory_name", "category_name")


def order_lines(
    tables: SalesTables,
    lines: DataFrame | None = None,
    bucketed: bool = False,
    prefer_broadcast: bool = True,
) -> DataFrame:
    """Inner-join order lines to their orders, adding the customer, date, year and month.

    Pass `lines` to join a filtered or enriched version of the line table instead. Tables that are
    `bucketed` by order id keep their bucket partitioning. If `prefer_broadcast` is False, a large
    line table is repartitioned into small tasks even if the orders could be auto-broadcast.
    """
    all_lines = tables["order_detail"]
    lines = all_lines if lines is None else lines
    orders = _select_order_attributes(tables)
    num_tasks = None if bucketed else estimate_task_count(all_lines)
    return join_many_to_one(
        lines,
        orders,
        "sales_order_id",
        counted=all_lines,
        tasks=num_tasks,
        prefer_broadcast=prefer_broadcast,
    )


def aggregate_per_order(
    tables: SalesTables, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-order aggregation to `order_lines`, reusing the join's shuffle."""
    lines = tables["order_detail"]
    orders = _select_order_attributes(tables)
    num_tasks = estimate_task_count(lines)
    return join_many_to_one(
        lines,
        orders,
        "sales_order_id",
        per_key=aggregate_fn,
        tasks=num_tasks,
        prefer_broadcast=False,
    )


def join_order_header(order_summaries: DataFrame, tables: SalesTables) -> DataFrame:
    """Add the `order_lines` order columns to summaries with at most one row per order and product."""
    return order_summaries.join(_select_order_attributes(tables), "sales_order_id")


def join_catalogue(
    df: DataFrame,
    tables: SalesTables,
    product_join: str = "left",
    category_join: str = "left",
) -> DataFrame:
    """Add the product, subcategory and category names and the standard cost to each row.

    With left joins, a null or unmatched foreign key yields nulls from that level up. An inner
    `product_join` drops rows without a product, an inner `category_join` those without a category.
    """
    products = broadcast_if_small(tables["product"]).selectExpr(
        "product_id", "name AS product_name", "standard_cost", "product_subcategory_id"
    )
    subcategories = broadcast_if_small(tables["product_subcategory"]).selectExpr(
        "product_subcategory_id", "name AS subcategory_name", "product_category_id"
    )
    categories = broadcast_if_small(tables["product_category"]).selectExpr(
        "product_category_id", "name AS category_name"
    )
    return (
        df.join(products, "product_id", product_join)
        .join(subcategories, "product_subcategory_id", category_join)
        .join(categories, "product_category_id", category_join)
        .select(*df.columns, *CATALOGUE_NAME_COLUMNS, "standard_cost")
    )


def filter_known_products(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Keep rows whose product is in the catalogue."""
    return df.join(broadcast_if_small(tables["product"]), "product_id", "left_semi")


def filter_classified(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Keep rows whose product, subcategory and category all exist, and add their names."""
    return join_catalogue(df, tables, product_join="inner", category_join="inner")


def filter_named_categories(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Keep classified rows with a non-null category name, as used by the category reports."""
    return filter_classified(df, tables).filter(F.isnotnull("category_name"))


def sales_view(tables: SalesTables, prefer_broadcast: bool = True) -> DataFrame:
    """Return a denormalized view of all lines of known orders, including unclassified lines."""
    return join_catalogue(
        order_lines(tables, prefer_broadcast=prefer_broadcast), tables
    ).select(
        "sales_order_detail_id",
        "sales_order_id",
        "order_date",
        "customer_id",
        "product_id",
        *CATALOGUE_NAME_COLUMNS,
        "order_qty",
        "unit_price",
        "line_total",
    )


def _select_order_attributes(tables: SalesTables) -> DataFrame:
    return tables["order_header"].select(
        "sales_order_id", "customer_id", "order_date", order_year(), order_month()
    )
