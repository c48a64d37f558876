"""Helpers for building small test tables. Columns omitted from a row default to null."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from salesloom.schemas import SCHEMAS_BY_TABLE
from salesloom.sources.tables import SalesTables

Rows = Iterable[Mapping[str, Any]]


def make_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the table's schema. Timestamps may be ISO strings, decimals numbers or strings."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS_BY_TABLE[table])


def tables(spark: SparkSession, **rows: Rows) -> SalesTables:
    """Build all declared tables from the given rows. Omitted tables are empty."""
    return SalesTables(lambda table: make_df(spark, table, rows.get(table, [])))


def write_file_atomically(path: Path, table: str, rows: Rows) -> None:
    """Write a Parquet file atomically, since a streaming query may be watching its directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(table, rows), temp_path)
    temp_path.replace(path)


def write_tables(folder: Path, **rows: Rows) -> str:
    """Write all declared tables as Parquet and return the folder path. Omitted tables are empty."""
    for table in SCHEMAS_BY_TABLE:
        write_file_atomically(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def order(
    order_id: int,
    date: Any = None,
    customer: int | None = None,
    total: Any = None,
    **more: Any,
) -> dict[str, Any]:
    fields = {"order_date": date, "customer_id": customer, "total_due": total}
    return {"sales_order_id": order_id, **fields, **more}


def change(
    order_id: int, modified_date: str, extracted_at: str, **more: Any
) -> dict[str, Any]:
    return order(
        order_id, modified_date=modified_date, extracted_at=extracted_at, **more
    )


def make_order_csv_line(**overrides: str) -> str:
    """Build an order export CSV line from valid defaults and the given field overrides."""
    defaults = {
        "sales_order_id": "1",
        "order_date": "2013-05-01 00:00:00.000",
        "customer_id": "7",
        "total_due": "10",
    }
    return ",".join(
        (defaults | overrides).get(name, "")
        for name in SCHEMAS_BY_TABLE["order_header"].names
    )


def lines(*entries: tuple) -> list[dict[str, Any]]:
    """Build numbered order lines from (order ID, product ID[, line total[, quantity]]) tuples."""
    columns = ("sales_order_id", "product_id", "line_total", "order_qty")
    return [
        {"sales_order_detail_id": detail_id, **dict(zip(columns, entry, strict=False))}
        for detail_id, entry in enumerate(entries)
    ]


def make_catalogue(
    **products_by_category: Iterable[int],
) -> dict[str, list[dict[str, Any]]]:
    """Build rows for the three catalogue tables, with one subcategory per category."""
    categories = list(enumerate(products_by_category.items()))
    return {
        "product_category": [
            {"product_category_id": n, "name": name} for n, (name, _) in categories
        ],
        "product_subcategory": [
            {
                "product_subcategory_id": n,
                "name": f"All {name}",
                "product_category_id": n,
            }
            for n, (name, _) in categories
        ],
        "product": [
            {
                "product_id": product_id,
                "name": f"Product {product_id}",
                "product_subcategory_id": n,
            }
            for n, (_, product_ids) in categories
            for product_id in product_ids
        ],
    }


def _to_arrow_table(table: str, rows: Rows) -> pa.Table:
    schema = SCHEMAS_BY_TABLE[table]
    typed_rows = [
        {name: _cast_value(v, schema[name].dataType) for name, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def _cast_value(value: Any, data_type: DataType) -> Any:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value
