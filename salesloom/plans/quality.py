"""Data quality queries on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import validation
from salesloom.operators import quality
from salesloom.schemas import SCHEMAS_BY_TABLE, CORE_TABLES
from salesloom.sources.tables import SalesTables

_VALIDATED_TABLES = (*CORE_TABLES, "order_header_changes")


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the core tables and order extracts before loading, and log the results."""
    return validation.validate(
        SalesTables.in_folder(spark, data_dir).pick(_VALIDATED_TABLES)
    )


SOURCE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name,"
    f" ({count_expr})::BIGINT AS violations FROM {table}"
    for table in _VALIDATED_TABLES
    for check, column, count_expr in [
        ("empty", "*", "count(*) = 0"),
        ("duplicate_rows", "*", f"count(*) - count(DISTINCT {table})"),
        ("negative", "total_due", "count(*) FILTER (total_due < 0)"),
        *[
            ("nulls", name, f"count(*) FILTER ({name} IS NULL)")
            for name in SCHEMAS_BY_TABLE[table].names
        ],
    ]
    if column in ("*", *SCHEMAS_BY_TABLE[table].names)
)

SOURCE_VALIDATION_SQL = f"""
SELECT *, CASE WHEN violations = 0 THEN 'ok'
               WHEN check_name = 'empty' THEN 'error' ELSE 'warning' END AS severity
FROM ({SOURCE_VIOLATIONS_SQL})
"""


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the core tables."""
    return quality.profile_columns(
        SalesTables.in_folder(spark, data_dir).pick(CORE_TABLES)
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
    f" count(*) FILTER ({column} IS NULL) AS null_count,"
    f" count(DISTINCT {column}) AS distinct_count FROM {table}"
    for table in CORE_TABLES
    for column in SCHEMAS_BY_TABLE[table].names
)


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate business keys in the order tables."""
    return quality.count_duplicates(SalesTables.in_folder(spark, data_dir))


DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count,"
    f" count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,"
    f" count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS duplicate_keys"
    f" FROM {table}"
    for table, key in [
        ("order_header", "sales_order_number"),
        ("order_detail", "sales_order_id, product_id"),
        ("order_header_changes", "sales_order_id, modified_date"),
    ]
)


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check amounts and quantities against their declared ranges."""
    return quality.check_ranges(SalesTables.in_folder(spark, data_dir))


RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked,"
    f" count(*) FILTER (NOT {column} {constraint}) AS violations,"
    f" min({SCHEMAS_BY_TABLE[table].names[0]}) FILTER (NOT {column} {constraint}) AS first_bad_id FROM {table}"
    for table, column, constraint in [
        ("order_header", "total_due", ">= 0"),
        ("order_detail", "order_qty", ">= 1"),
        ("order_detail", "unit_price", ">= 0"),
        ("order_detail", "unit_price_discount", "BETWEEN 0 AND 1"),
        ("order_detail", "line_total", ">= 0"),
    ]
)


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys for each table relationship, and orders without lines."""
    return quality.orphans(SalesTables.in_folder(spark, data_dir))


ORPHAN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{parent}' AS parent_table, '{key}' AS key_column,"
    f" count(*) AS child_rows, count(*) FILTER (c.{key} IS NULL) AS null_keys,"
    f" count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,"
    f" count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys"
    f" FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON p.{key} = c.{key}"
    for child, parent, key in [
        ("order_detail", "order_header", "sales_order_id"),
        ("order_detail", "product", "product_id"),
        ("order_header", "sales_customer", "customer_id"),
        ("product", "product_subcategory", "product_subcategory_id"),
        ("product_subcategory", "product_category", "product_category_id"),
        ("order_header", "order_detail", "sales_order_id"),
    ]
)


def dq_order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose subtotal differs from the sum of their lines by more than a cent."""
    return quality.find_order_total_mismatches(SalesTables.in_folder(spark, data_dir))


ORDER_TOTAL_MISMATCHES_SQL = """
SELECT sales_order_id, sub_total, coalesce(sum(line_total), 0) AS lines_total,
       count(sales_order_detail_id) AS line_count, sub_total - lines_total AS difference
FROM order_header LEFT JOIN order_detail USING (sales_order_id)
GROUP BY 1, 2 HAVING difference IS NULL OR abs(difference) > 0.01
"""


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine source, range and referential integrity checks into one report with severities."""
    return quality.build_report(
        SalesTables.in_folder(spark, data_dir), _VALIDATED_TABLES
    )


QUALITY_REPORT_SQL = f"""
{SOURCE_VALIDATION_SQL}
UNION ALL
SELECT table_name, 'out_of_range', column_name, violations, if(violations = 0, 'ok', 'warning')
FROM ({RANGE_VIOLATIONS_SQL})
UNION ALL
SELECT child_table, 'orphans', key_column, orphan_rows, if(orphan_rows = 0, 'ok', 'warning')
FROM ({ORPHAN_COUNTS_SQL})
"""
