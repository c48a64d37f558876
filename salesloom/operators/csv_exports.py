"""Parse and aggregate CSV export lines. Malformed lines never fail a job.

The input is a batch or streaming DataFrame with a `line_text` column, one record per line. Fields
follow the column order of the exported table's schema. Headers and blank lines are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom import schemas
from salesloom.functions import csv_fields
from salesloom.functions.amounts import mean
from salesloom.operators.products import units_by_name

LOADED = "loaded"


def parse_orders(lines: DataFrame, check_customer: bool = True) -> DataFrame:
    """Parse order CSV lines, adding an `outcome` and six typed columns (null unless 'loaded').

    Invalid lines report their first error: 'bad_shape', 'bad_id', 'bad_date' or 'bad_total'.
    If `check_customer` is False, an unparseable customer id becomes null instead of an error.
    """
    parsed = _cast_order_fields(lines)
    is_bad_id = F.isnull("sales_order_id")
    if check_customer:
        is_bad_id |= F.isnull("customer_id") & F.isnotnull("fields.customer_id")
    outcome = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(is_bad_id, "bad_id")
        .when(F.isnull("order_date"), "bad_date")
        .when(F.isnull("total_due"), "bad_total")
        .otherwise(LOADED)
    )
    typed_columns = parsed.drop(*lines.columns, "fields").columns
    return parsed.withColumn("outcome", outcome).selectExpr(
        *lines.columns,
        "outcome",
        *[
            f"if(outcome = '{LOADED}', {column}, NULL) AS {column}"
            for column in typed_columns
        ],
    )


def compare_year_to_total(lines: DataFrame, year: int) -> DataFrame:
    """Return one row of order and revenue totals for `year` and overall, and dropped line count."""
    total_due_in_year = F.when(F.col("year") == year, F.col("total_due"))
    return _parse_year_and_total(lines).agg(
        F.count(total_due_in_year).alias("year_orders"),
        F.sum(total_due_in_year).alias("year_revenue"),
        F.count("total_due").alias("all_orders"),
        F.sum("total_due").alias("all_revenue"),
        mean("total_due").alias("avg_order_value"),
        F.count_if(F.isnull("total_due")).alias("dropped_lines"),
    )


def revenue_by_year(lines: DataFrame) -> DataFrame:
    """Return revenue and order count per year, from lines with a valid date and total."""
    return (
        _parse_year_and_total(lines)
        .groupBy("year")
        .agg(
            F.sum("total_due").alias("total_revenue"),
            F.count("total_due").alias("order_count"),
        )
        .filter(F.col("order_count") > 0)
    )


def product_units(detail_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Return units sold per product name. Product lines are deduplicated; detail lines are not."""
    details = _split_fields(detail_lines, schemas.ORDER_DETAIL).select(
        csv_fields.parse_integer(F.col("fields.product_id")).alias("product_id"),
        csv_fields.parse_integer(F.col("fields.order_qty"), max_digits=5).alias(
            "order_qty"
        ),
    )
    products = _split_fields(product_lines, schemas.PRODUCT).select(
        csv_fields.parse_integer(F.col("fields.product_id")).alias("product_id"),
        "fields.name",
    )
    return units_by_name(details.filter(F.isnotnull("order_qty")), products.distinct())


def _split_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the data lines with a `fields` struct, which is null for malformed lines."""
    line = F.col("line_text")
    # Exploding a one-element array keeps Spark from repeating the parse for each field it needs.
    fields = F.explode(F.array(csv_fields.fields(line, schema.names)))
    return lines.filter(csv_fields.is_data_line(line, schema.names[0])).withColumn(
        "fields", fields
    )


def _cast_order_fields(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return _split_fields(lines, schemas.ORDER_HEADER).withColumns(
        {
            "sales_order_id": csv_fields.parse_integer(fields["sales_order_id"]),
            "order_date": csv_fields.time(fields["order_date"]),
            "purchase_order_number": fields["purchase_order_number"],
            "customer_id": csv_fields.parse_integer(fields["customer_id"]),
            "total_due": csv_fields.parse_money(fields["total_due"]),
            "order_comment": fields["order_comment"],
        }
    )


def _parse_year_and_total(lines: DataFrame) -> DataFrame:
    """Parse each line's year and total. The total is null unless both parse; ids are unchecked."""
    return _cast_order_fields(lines).selectExpr(
        "year(order_date) AS year",
        "if(order_date IS NULL, NULL, total_due) AS total_due",
    )
