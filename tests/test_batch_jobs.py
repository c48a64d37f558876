"""Test the outputs, logging and error handling of the snapshot, validation, ETL and full jobs."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from salesloom.jobs import etl, full_run, validation
from salesloom.plans.categories import SALES_BY_CATEGORY_YEAR_SQL
from salesloom.plans.products import TOP_PRODUCTS_SQL
from salesloom.plans.revenue import SALES_BY_YEAR_SQL
from salesloom.schemas import CORE_TABLES
from salesloom.settings import Settings
from salesloom.sources.tables import ParquetFolder, SchemaError, read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import order, tables, write_tables


def list_table_names(zone):
    return {path.name for path in Path(zone.root).glob("[!.]*")}


def test_full_run_populates_raw_analytics_and_reports_zones(spark, lake, odd_dir):
    full_run.run_all(
        spark, Settings(ParquetFolder(odd_dir), lake), datetime(2015, 1, 2, 3, 4, 5)
    )

    for name in CORE_TABLES:
        assert_same_rows(lake.raw.read(spark, name), read_table(spark, odd_dir, name))
    analytics_tables = {etl.YEAR_TABLE, etl.PRODUCT_TABLE, etl.CATEGORY_TABLE}
    assert list_table_names(lake.analytics) == analytics_tables
    assert list_table_names(lake.reports) == {
        "sales_report_20150102_030405.html",
        *[
            f"{name}_20150102_030405.{ext}"
            for name in analytics_tables
            for ext in ("csv", "json")
        ],
    }


def test_rerun_recovers_from_interrupted_write(spark, lake, odd_dir):
    settings = Settings(ParquetFolder(odd_dir), lake)
    etl.run_etl(spark, settings)
    # Simulate a corrupt part file left by an interrupted write.
    Path(lake.analytics.path(etl.YEAR_TABLE), "part-99999.parquet").write_text(
        "cut off"
    )
    etl.run_etl(spark, settings)

    for name, sql in [
        (etl.YEAR_TABLE, SALES_BY_YEAR_SQL),
        (etl.PRODUCT_TABLE, TOP_PRODUCTS_SQL),
        (etl.CATEGORY_TABLE, SALES_BY_CATEGORY_YEAR_SQL),
    ]:
        assert_matches_sql(lake.analytics.read(spark, name), sql, odd_dir)


def test_nulls_and_empty_source_tables_only_log_warnings(spark, lake, tmp_path, caplog):
    source = write_tables(tmp_path, order_header=[order(1, total=5)])
    with caplog.at_level("INFO", "salesloom"):
        published = etl.run_etl(spark, Settings(ParquetFolder(source), lake))

    assert published[etl.YEAR_TABLE].collect() == [(None, 5, 5.0, 1, 0)]
    assert "order_header has 1 rows" in caplog.text
    assert "order_header.order_date: nulls (1)" in caplog.text
    assert "product.*: empty" in caplog.text
    assert "order_header.customer_id" not in caplog.text


def test_missing_column_fails_run_before_any_write(spark, lake, tmp_path, caplog):
    source = write_tables(tmp_path / "source")
    product_path = f"{source}/product.parquet"
    pq.write_table(pq.read_table(product_path).drop_columns("name"), product_path)

    with pytest.raises(SchemaError, match="product lacks the columns name"):
        full_run.run_all(spark, Settings(ParquetFolder(source), lake))
    assert "Full run failed" in caplog.text
    assert (
        not list_table_names(lake.raw)
        | list_table_names(lake.analytics)
        | list_table_names(lake.reports)
    )


def test_missing_table_fails_run(spark, lake, tmp_path, caplog):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        etl.run_category_year_etl(spark, Settings(ParquetFolder(str(tmp_path)), lake))
    assert "Category load failed" in caplog.text


def test_validation_allows_warnings_and_raises_on_errors(spark):
    sales = tables(spark, order_header=[order(1, total=-5)] * 3 + [order(1, total=5)])
    results_df = validation.validate(sales.pick(["order_header"]))
    filtered_df = results_df.filter("check_name != 'nulls'").drop(
        "table_name", "column_name"
    )
    assert_same_rows(
        filtered_df,
        [
            ("empty", 0, "ok"),
            ("duplicate_rows", 2, "warning"),
            ("negative", 3, "warning"),
        ],
    )
    validation.raise_on_errors(results_df)

    with pytest.raises(validation.ValidationError, match=r"product \(empty\)"):
        validation.raise_on_errors(
            validation.validate(sales.pick(["order_header", "product"]))
        )
