"""Queries that read or write specific file formats and storage layouts."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import extract, layout, reports
from salesloom.jobs.etl import CATEGORY_TABLE, PRODUCT_TABLE
from salesloom.operators import customers, lines
from salesloom.plans.categories import sales_by_category_year
from salesloom.plans.lines import ORDER_LINE_COLUMNS
from salesloom.plans.products import top_products
from salesloom.session import map_concurrently
from salesloom.sources.buckets import estimate_bucket_count
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables, read_table


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top products to a single CSV file and return the rows read back."""
    return reports.export(
        top_products(spark, data_dir), PRODUCT_TABLE, "csv", Lake.scratch(spark)
    )


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly category table to a single JSON Lines file and return the rows read back."""
    category_sales = sales_by_category_year(spark, data_dir)
    return reports.export(category_sales, CATEGORY_TABLE, "json", Lake.scratch(spark))


def order_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders to CSV and read back the columns most prone to round-trip errors."""
    orders = read_table(spark, data_dir, "order_header")
    return layout.export_csv(orders, "order_header", Lake.scratch(spark)).select(
        "sales_order_id",
        "order_date",
        "purchase_order_number",
        "total_due",
        "order_comment",
        "modified_date",
    )


EXPORTED_ORDERS_SQL = """
SELECT sales_order_id, order_date, purchase_order_number, total_due, order_comment, modified_date
FROM order_header
"""


def csv_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV order export and return each line's load outcome and parsed values."""
    csv_lines = read_table(spark, data_dir, "order_header_csv")
    return extract.ingest_order_lines(csv_lines, Lake.scratch(spark))


# Split `line_text` into a list of unquoted fields, with empty fields as null.
# Evaluates to null if the quoting is malformed.
CSV_FIELDS_SQL = """
CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
] END
"""

CSV_ORDER_VALUES_SQL = rf"""
SELECT line_id, coalesce(len(f) = 23, false) AS well_shaped, f[11] AS customer_text,
       if(regexp_full_match(f[1], '-?\d{{1,18}}'), try_cast(f[1] AS BIGINT), NULL)
           AS sales_order_id,
       if(strftime(try_strptime(f[3], '%Y-%m-%d %H:%M:%S.%g'), '%Y-%m-%d %H:%M:%S.%g') = f[3]
          AND f[3] >= '0001', try_cast(f[3] AS TIMESTAMP), NULL) AS order_date,
       f[9] AS purchase_order_number,
       if(regexp_full_match(f[11], '-?\d{{1,18}}'), try_cast(f[11] AS BIGINT), NULL) AS customer_id,
       if(regexp_full_match(f[21], '-?\d{{1,15}}(\.\d{{1,4}})?'),
          try_cast(f[21] AS DECIMAL(19, 4)), NULL) AS total_due,
       f[22] AS order_comment
FROM (SELECT *, {CSV_FIELDS_SQL} AS f FROM order_header_csv)
WHERE trim(line_text, ' ') <> ''
  AND split_part(line_text, ',', 1) NOT IN ('sales_order_id', '"sales_order_id"')
"""

CSV_ORDER_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT well_shaped THEN 'bad_shape'
                   WHEN sales_order_id IS NULL THEN 'bad_id'
                   WHEN customer_id IS NULL AND customer_text IS NOT NULL THEN 'bad_id'
                   WHEN order_date IS NULL THEN 'bad_date'
                   WHEN total_due IS NULL THEN 'bad_total' ELSE 'loaded' END AS outcome
    FROM ({CSV_ORDER_VALUES_SQL})
)
SELECT line_id, outcome, sales_order_id, order_date, purchase_order_number, customer_id, total_due,
       order_comment
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'
"""


def bucketed_customer_orders(
    spark: SparkSession, data_dir: str, buckets: int = 10, split_buckets: bool = False
) -> DataFrame:
    """Write the orders bucketed by customer and aggregate each customer's history from that table."""
    tables = SalesTables.in_folder(spark, data_dir)
    lake = Lake.scratch(spark)
    orders = layout.bucket_by_customer(
        tables["order_header"], lake, buckets, split_buckets
    )
    return customers.buyer_histories(tables["sales_customer"], orders)


BUYER_HISTORIES_SQL = """
SELECT customer_id, store_id, count(*) AS order_count,
       sum(total_due)::DECIMAL(29, 4) AS total_spent, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM sales_customer JOIN order_header USING (customer_id) GROUP BY 1, 2
"""


def bucketed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders and order lines bucketed by order id, then join them without a shuffle."""
    tables = SalesTables.in_folder(spark, data_dir)
    lake = Lake.scratch(spark)
    buckets = estimate_bucket_count(tables["order_detail"])

    def create_bucketed_table(table_name: str) -> DataFrame:
        bucketed_name = f"{table_name}_by_order"
        layout.save_bucketed(
            tables[table_name],
            lake,
            bucketed_name,
            "sales_order_id",
            "sales_order_id",
            buckets,
        )
        return layout.read_bucketed(spark, bucketed_name)

    bucketed_tables = map_concurrently(
        spark, create_bucketed_table, ["order_header", "order_detail"]
    )
    return lines.order_lines(SalesTables.of(bucketed_tables), bucketed=True).select(
        *ORDER_LINE_COLUMNS
    )


def order_files_by_customer(
    spark: SparkSession, data_dir: str, files: int = 10
) -> DataFrame:
    """Rewrite the orders into a fixed number of files and return each customer's single file."""
    orders = read_table(spark, data_dir, "order_header")
    return layout.group_files_by_customer(orders, Lake.scratch(spark), files)
