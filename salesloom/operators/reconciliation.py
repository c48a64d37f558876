"""Revenue reconciliation: differences between reports, restatements and duplicate entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.amounts import sum_or_zero
from salesloom.functions.periods import order_year
from salesloom.operators import line_sums, versions
from salesloom.operators.lines import join_catalogue
from salesloom.schemas import LINE_AMOUNT, MONEY_SUM
from salesloom.scratch import materialize
from salesloom.sources.tables import SalesTables

# Lines in the same order are treated as duplicates if they match on all of these columns.
DUPLICATE_ENTRY_KEY = ("product_id", "order_qty", "unit_price", "line_total")

_REVENUE_COMPONENTS = ("category_revenue", "unclassified_revenue", "tax", "freight")


def revenue_bridge(tables: SalesTables) -> DataFrame:
    """Reconcile revenue in the yearly overview with revenue in the category table, per year.

    The overview sums order totals, while the category table sums only lines with a named category.
    Unclassified lines, tax and freight account for the difference; `unexplained` is the residual
    caused by invalid or missing values.
    """
    order_amounts = tables["order_header"].select(
        order_year(),
        F.col("total_due").alias("order_revenue"),
        F.col("tax_amt").alias("tax"),
        "freight",
    )
    line_amounts = join_catalogue(
        line_sums.summarize_by_product(tables, "year"), tables
    ).selectExpr(
        "year",
        "if(category_name IS NULL, NULL, revenue) AS category_revenue",
        "if(category_name IS NULL, revenue, NULL) AS unclassified_revenue",
    )
    amount_columns = ("order_revenue", *_REVENUE_COMPONENTS)
    return (
        order_amounts.unionByName(line_amounts, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            *[
                sum_or_zero(column).cast(LINE_AMOUNT).alias(column)
                for column in amount_columns
            ]
        )
        .withColumn(
            "unexplained", F.col("order_revenue") - sum(map(F.col, _REVENUE_COMPONENTS))
        )
    )


def find_restated_months(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the months whose order count or revenue the change extracts alter, with the deltas.

    Reports built from the full load are stale for these months. Undated orders form a null month.
    """
    columns = (versions.KEY, *versions.VERSION_COLUMNS, *versions.REPLACED_COLUMNS)
    full_load = versions.as_full_load(orders).select(*columns)
    resolved_changes = materialize(
        versions.resolve_changes(full_load, changes.select(*columns))
    )
    return (
        versions.compute_monthly_deltas(resolved_changes)
        .groupBy("year", "month")
        .agg(
            F.sum("order_count").alias("order_change"),
            sum_or_zero("monthly_revenue").cast(MONEY_SUM).alias("revenue_change"),
        )
        .filter("order_change != 0 OR revenue_change != 0")
    )


def find_duplicate_entries(lines: DataFrame) -> DataFrame:
    """Find lines duplicated within an order under different line ids, and the revenue they add.

    A full-row duplicate check misses these, and every report counts each copy.
    """
    return (
        lines.filter(F.isnotnull("sales_order_id"))
        .groupBy("sales_order_id", *DUPLICATE_ENTRY_KEY)
        .agg(
            F.min("sales_order_detail_id").alias("first_line_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .withColumn("surplus_revenue", (F.col("copies") - 1) * F.col("line_total"))
    )
