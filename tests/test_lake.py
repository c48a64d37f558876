"""Test lake publishing: overwrites, verification, file layouts and the shared scratch directory."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from salesloom.jobs import etl, layout
from salesloom.jobs.sales_view import publish_sales_view
from salesloom.plans.files import order_files_by_customer
from salesloom.scratch import materialize, new_scratch_path
from salesloom.sources.files import FilePath
from salesloom.sources.lake import PublishTransaction, VerificationError, Zone
from salesloom.sources.tables import SalesTables, read_table
from tests import rows
from tests.comparing import assert_matches_sql, assert_same_rows


def simulate_storage_corruption(monkeypatch):
    """Patch subsequent writes so that every line_total reads back 0.000001 too high."""
    original_write = PublishTransaction.write

    def write_corrupted(*args, **kwargs):
        written_df = original_write(*args, **kwargs)
        return written_df.withColumn("line_total", F.expr("line_total + 0.000001"))

    monkeypatch.setattr(PublishTransaction, "write", write_corrupted)


def test_publish_overwrites_all_existing_partitions(spark, lake, set_conf):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2013, 2014):
        lake.analytics.publish(
            spark.sql(f"SELECT 1 AS id, {year} AS year"), "sales", ["year"]
        )
    assert lake.analytics.read(spark, "sales").collect() == [(1, 2014)]


def test_publish_rejects_overwriting_its_source_table(spark, tmp_path):
    zone = Zone(str(tmp_path / "with space"))
    published_df = zone.publish(spark.range(3), "sales")
    zone.publish(published_df, "sales_copy")
    with pytest.raises(ValueError, match="read from it"):
        zone.publish(published_df.union(published_df), "sales")
    assert zone.read(spark, "sales").count() == 3


def test_publish_rejects_overwriting_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / "sales" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError, match="no job wrote"):
        Zone(str(tmp_path)).publish(spark.range(3), "sales")
    assert unmanaged_file.read_text() == "keep"


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "/", "a/b", "*"])
def test_zone_rejects_unsafe_output_names(lake, name):
    with pytest.raises(ValueError, match="output name"):
        lake.raw.path(name)


def test_verification_detects_corruption_and_preserves_existing_table(
    spark, lake, odd_dir, monkeypatch
):
    tables = SalesTables.in_folder(spark, odd_dir)
    lake.raw.publish(spark.range(3), "order_detail")
    lake.processed.publish(spark.range(3), "sales_view")
    simulate_storage_corruption(monkeypatch)
    with pytest.raises(VerificationError):
        lake.raw.publish_verified(tables["order_detail"], "order_detail")
    with pytest.raises(VerificationError):
        publish_sales_view(tables, lake)
    assert_same_rows(lake.raw.read(spark, "order_detail"), spark.range(3))
    assert_same_rows(lake.processed.read(spark, "sales_view"), spark.range(3))


def test_failed_write_preserves_all_tables_and_cleans_up_staging(spark, lake):
    etl.load(spark, {"years": spark.range(3), "months": spark.range(3)}, lake)
    failing_df = spark.range(5).select(
        F.raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        etl.load(spark, {"years": spark.range(5), "months": failing_df}, lake)
    assert [
        lake.analytics.read(spark, name).count() for name in ("years", "months")
    ] == [3, 3]
    assert {path.name for path in Path(lake.analytics.root).iterdir()} == {
        "years",
        "months",
    }


def test_interrupted_swap_leaves_table_readable(spark, lake, monkeypatch):
    original_move_to = FilePath.move_to

    def fail_on_staging_move(source, target):
        if ".draft-" in source.uri:
            raise OSError("stopped")
        original_move_to(source, target)

    for row_count in (1, 2):
        lake.raw.publish(spark.range(row_count), "sales")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FilePath, "move_to", fail_on_staging_move)
        lake.raw.publish(spark.range(3), "sales")
    assert lake.raw.read(spark, "sales").count() == 2
    assert read_table(spark, lake.raw.root, "sales").count() == 2
    lake.raw.publish(spark.range(4), "sales")
    assert lake.raw.read(spark, "sales").count() == 4


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, lake):
    @F.udf("long")
    def fail_first_attempt(number):
        if number == 2_999 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return number

    numbers_df = spark.range(3_000, numPartitions=2).select(
        fail_first_attempt("id").alias("id")
    )
    assert_same_rows(
        lake.raw.publish_verified(numbers_df, "numbers"), spark.range(3_000)
    )


def test_sales_view_verification_handles_many_years(spark, lake):
    years = range(1800, 2000)
    sales = rows.tables(
        spark,
        order_header=[rows.order(year, f"{year}-01-01") for year in years],
        order_detail=rows.lines(*[(year, 1, 5) for year in years]),
    )
    assert_same_rows(
        publish_sales_view(sales, lake), [(year, 1, 1, 5, 5, True) for year in years]
    )


def test_bucketed_table_is_complete_sorted_and_overwritable(spark, lake, odd_dir):
    orders = read_table(spark, odd_dir, "order_header")
    layout.bucket_by_customer(orders, lake, buckets=3)
    assert_same_rows(layout.bucket_by_customer(orders, lake), orders)

    describe_df = spark.sql(f"DESCRIBE EXTENDED {layout.ORDERS_BY_CUSTOMER_TABLE}")
    metadata = dict(describe_df.drop("comment").collect())
    assert (metadata["Num Buckets"], metadata["Bucket Columns"]) == (
        "10",
        "[`customer_id`]",
    )
    for file in Path(lake.processed.path(layout.ORDERS_BY_CUSTOMER_TABLE)).glob(
        "*.parquet"
    ):
        dates = pq.read_table(file)["order_date"].drop_null().to_pylist()
        assert dates == sorted(dates)


def test_each_customer_is_written_to_exactly_one_file(spark, data_dir):
    customer_files_df = order_files_by_customer(spark, data_dir, files=4)
    expected_sql = """
        SELECT customer_id, count(*) AS order_count, 1::BIGINT AS file_count
        FROM order_header GROUP BY 1
    """
    assert_matches_sql(customer_files_df.drop("file_name"), expected_sql, data_dir)
    assert customer_files_df.select("file_name").distinct().count() <= 4


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "test")
