"""Tests that tables are read with their stored schema, without adding or dropping columns."""

from datetime import datetime
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from salesloom.jobs import full_run, incremental, layout
from salesloom.plans import loads, quality, revenue
from salesloom.schemas import CORE_TABLES
from salesloom.settings import Settings
from salesloom.sources.tables import SchemaError, read_table
from salesloom.streaming.job import Landing
from salesloom.streaming.orders import OrderUpsert
from tests.comparing import assert_same_rows
from tests.rows import change, order, write_tables


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        order_header=[order(1, total=5), order(2, total=7)],
        order_header_changes=[change(2, "2015-01-02", "2015-01-03", total=8)],
    )


def rewrite_table(folder, table_name, transform):
    path = f"{folder}/{table_name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def test_column_names_are_normalized_and_missing_column_raises_schema_error(
    spark, source
):
    assert revenue.summary_metrics(spark, source).first().total_revenue == 12
    rewrite_table(
        source,
        "order_header",
        lambda table: table.rename_columns({"total_due": "TotalDue"}),
    )
    assert revenue.summary_metrics(spark, source).first().total_revenue == 12
    rewrite_table(source, "order_header", lambda table: table.drop_columns("TotalDue"))
    with pytest.raises(SchemaError, match="order_header lacks the columns total_due"):
        revenue.summary_metrics(spark, source)


def test_extra_column_is_preserved_across_jobs(spark, source, lake, tmp_path):
    rewrite_table(
        source,
        "order_header",
        lambda table: table.append_column("channel", [["shop", "web"]]),
    )
    rewrite_table(
        source,
        "order_header_changes",
        lambda table: table.append_column("channel", [["app"]]),
    )
    orders_df = read_table(spark, source, "order_header")

    def collect_channels(df):
        return sorted(row.channel for row in df.collect())

    assert collect_channels(layout.export_csv(orders_df, "orders", lake)) == [
        "shop",
        "web",
    ]
    assert collect_channels(layout.bucket_by_customer(orders_df, lake)) == [
        "shop",
        "web",
    ]
    assert ("order_header", "channel", 2, 0, 2) in quality.dq_profile(
        spark, source
    ).collect()

    store = incremental.open_store(spark, lake, orders_df)
    landing = Landing.of_table(source, "order_header_changes")
    upserted_df = OrderUpsert(spark, str(tmp_path / "job"), landing, store).catch_up()
    assert collect_channels(upserted_df) == ["app", "shop"]


def test_new_extract_column_evolves_stored_order_schema(spark, source, lake):
    rewrite_table(
        source,
        "order_header_changes",
        lambda table: table.append_column("coupon", [["TEN"]]),
    )
    store = incremental.open_store(
        spark, lake, read_table(spark, source, "order_header")
    )
    extracts_df = read_table(spark, source, "order_header_changes")
    incremental.load_modified(store, extracts_df, datetime(2015, 1, 1))
    assert_same_rows(
        store.read().select("total_due", "coupon"), [(5, None), (8, "TEN")]
    )


def test_arbitrary_tables_can_be_configured_extracted_validated_and_queried(
    spark, source, tmp_path, caplog
):
    area_columns = {
        "area.name": ["", "", "a", "A", None, None],
        "_id": [nan, nan, 1, 1, 2, None],
    }
    pq.write_table(
        pa.table({**area_columns, "total_due": ["-"] * 6}), f"{source}/areas.parquet"
    )
    pq.write_table(
        pa.table({"Day": pa.array([], "date32")}), f"{source}/holidays.parquet"
    )
    assert_same_rows(
        loads.configured_table_extract(spark, source, ["areas", "holidays"]),
        [
            ("areas", "area.name", 1, "string", 6, 1, 2),
            ("areas", "_id", 2, "double", 6, 1, 1),
            ("areas", "total_due", 3, "string", 6, 1, 0),
            ("holidays", "Day", 1, "date", 0, 0, 0),
        ],
    )
    assert spark.sql("SELECT * FROM areas").count() == 6
    assert (
        "holidays.*: empty" in caplog.text
        and "areas.*: duplicate_rows (1)" in caplog.text
    )
    with pytest.raises(AnalysisException, match="territories"):
        loads.configured_table_extract(spark, source, ["areas", "territories"])

    table_sections = "".join(f"[tables.{name}]\n" for name in (*CORE_TABLES, "areas"))
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"[source]\nfolder = '{source}'\n[lake]\nroot = '{tmp_path}/lake'\n{table_sections}"
    )
    full_run.run_all(spark, Settings.load(settings_path))
    assert read_table(spark, f"{tmp_path}/lake/raw", "areas").count() == 6
