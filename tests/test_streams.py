"""Tests that streaming results match batch regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from salesloom.jobs.incremental import open_store
from salesloom.plans import categories, lines, streams
from salesloom.sources.tables import SalesTables, read_table
from salesloom.sources.versioned import VersionedTable
from salesloom.streaming.first_sightings import CsvOrderIngest, HighValueAlerts
from salesloom.streaming.job import Landing
from salesloom.streaming.lines import CategorySales, OrderLineJoin
from salesloom.streaming.orders import ExtractQuality, MonthlyRevenue, OrderUpsert
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    change,
    make_order_csv_line,
    make_df,
    order,
    write_file_atomically,
)

NUM_DELIVERIES = 3


class LandingFileFeed:
    """Writes the shuffled rows of an edge-case table to a landing folder, one file at a time."""

    def __init__(self, folder: Path, table: str):
        rows = generate_edge_case_tables()[table]
        random.Random(1).shuffle(rows)
        self._files = enumerate(
            rows[start::NUM_DELIVERIES] for start in range(NUM_DELIVERIES)
        )
        self._table = table
        self.landing = Landing(str(folder / table))

    def deliver(self) -> None:
        file_index, rows = next(self._files)
        write_file_atomically(
            Path(self.landing.folder, f"{file_index}.parquet"), self._table, rows
        )


def stop_before_checkpoint(job):
    """Fail the job after it fully applies a micro-batch but before Spark commits the checkpoint."""
    original_apply_batch = job.apply_batch

    def apply_and_fail(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.apply_batch = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()


def run_with_restarts(job_factory, *feeds):
    """Restart the job for each file delivery, forcing a replay of the second one."""
    for delivery_index in range(NUM_DELIVERIES):
        for feed in feeds:
            feed.deliver()
        if delivery_index == 1:
            stop_before_checkpoint(job_factory())
        result_df = job_factory().catch_up()
    return result_df


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def extracts(tmp_path):
    return LandingFileFeed(tmp_path, "order_header_changes")


def test_order_upsert(spark, odd_dir, lake, folder, extracts):
    store = open_store(spark, lake, read_table(spark, odd_dir, "order_header"))
    orders_df = run_with_restarts(
        lambda: OrderUpsert(spark, folder, extracts.landing, store), extracts
    )
    current_df = orders_df.select(*streams.ORDER_STATE_COLUMNS)
    assert_matches_sql(current_df, streams.CURRENT_ORDERS_SQL, odd_dir)
    assert store.latest().number == NUM_DELIVERIES


def test_monthly_revenue(spark, odd_dir, folder, extracts):
    orders_df = read_table(spark, odd_dir, "order_header")
    monthly_df = run_with_restarts(
        lambda: MonthlyRevenue(spark, folder, extracts.landing, orders_df), extracts
    )
    assert_matches_sql(monthly_df, streams.CURRENT_MONTHLY_REVENUE_SQL, odd_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(ExtractQuality, streams.EXTRACT_QUALITY_SQL, id="quality"),
        pytest.param(HighValueAlerts, streams.HIGH_VALUE_VERSIONS_SQL, id="alerts"),
    ],
)
def test_extract_monitors(spark, odd_dir, folder, extracts, job, sql):
    result_df = run_with_restarts(
        lambda: job(spark, folder, extracts.landing), extracts
    )
    assert_matches_sql(result_df, sql, odd_dir)


def test_category_sales(spark, odd_dir, tmp_path, folder):
    line_feed = LandingFileFeed(tmp_path, "order_detail")
    tables = SalesTables.in_folder(spark, odd_dir)
    totals_df = run_with_restarts(
        lambda: CategorySales(spark, folder, line_feed.landing, tables), line_feed
    )
    assert_matches_sql(totals_df, categories.SALES_BY_CATEGORY_YEAR_SQL, odd_dir)


def test_order_line_join_handles_out_of_order_arrival(spark, odd_dir, tmp_path, folder):
    order_feed = LandingFileFeed(tmp_path, "order_header")
    line_feed = LandingFileFeed(tmp_path, "order_detail")
    joined_df = run_with_restarts(
        lambda: OrderLineJoin(spark, folder, order_feed.landing, line_feed.landing),
        order_feed,
        line_feed,
    )
    assert_matches_sql(joined_df, lines.ORDER_LINES_SQL, odd_dir)


def test_unmatched_line_is_buffered_only_until_its_order_arrives(
    spark, tmp_path, folder
):
    orders_dir = tmp_path / "orders"
    lines_dir = tmp_path / "lines"
    early_lines = [{"sales_order_detail_id": n, "sales_order_id": n} for n in (1, 2)]
    write_file_atomically(lines_dir / "0.parquet", "order_detail", early_lines)
    job = OrderLineJoin(
        spark, folder, Landing(str(orders_dir)), Landing(str(lines_dir))
    )
    for order_id, expected_ids in ((9, []), (1, [1]), (2, [1, 2])):
        write_file_atomically(
            orders_dir / f"{order_id}.parquet", "order_header", [order(order_id)]
        )
        assert (
            sorted(row.sales_order_id for row in job.catch_up().collect())
            == expected_ids
        )
        if order_id == 1:
            # Corrupt the matched line's state file so that the job fails if it reads it again.
            for file in Path(folder, "lines/state=waiting/batch_id=0").glob(
                "*.parquet"
            ):
                file.write_text("retired")


def test_monthly_revenue_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    full_load = [
        order(1, "2013-01-05", total=10),
        order(2, "2013-01-06"),
        order(3, "2013-05-01"),
    ]
    change_rows = [
        change(n, "2015-01-02", "2015-01-03", date="2013-02-01", total=n)
        for n in (1, 3)
    ]
    write_file_atomically(
        tmp_path / "landing/0.parquet", "order_header_changes", change_rows
    )
    landing = Landing(str(tmp_path / "landing"))
    job = MonthlyRevenue(
        spark, str(tmp_path), landing, make_df(spark, "order_header", full_load)
    )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedTable, "publish")
        job.catch_up()
    assert_same_rows(job.result(), [(2013, 1, 2, 10), (2013, 5, 1, None)])
    assert_same_rows(job.catch_up(), [(2013, 1, 1, None), (2013, 2, 2, 4)])


def test_csv_ingest_deduplicates_resent_lines_and_quarantines_malformed_ones(
    spark, tmp_path, folder
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    landing = Landing(str(landing_dir), files_per_batch=1)
    # The malformed lines are synthetic test data.
    (landing_dir / "a.csv").write_text(
        "\n".join(["sales_order_id,x", make_order_csv_line(), "noise", "noise"])
    )
    stop_before_checkpoint(CsvOrderIngest(spark, folder, landing))
    resent_lines = [
        make_order_csv_line(total_due="10.0"),
        "",
        make_order_csv_line(total_due="11", customer_id="?"),
        "noise",
    ]
    (landing_dir / "b.csv").write_text("\n".join(resent_lines))

    job = CsvOrderIngest(spark, folder, landing)
    assert_same_rows(job.catch_up().drop("order_date"), [(1, 10), (1, 11)])
    assert_same_rows(
        job.quarantined(),
        [("a.csv", "noise", "bad_shape", 2), ("b.csv", "noise", "bad_shape", 1)],
    )


@pytest.mark.parametrize(
    "name", ["order_header_changes", "order_header_changes.parquet"]
)
def test_multi_file_table_can_be_backfilled(spark, odd_dir, tmp_path, name):
    changes_df = read_table(spark, odd_dir, "order_header_changes")
    changes_df.repartition(3).write.parquet(str(tmp_path / name))
    quality_df = streams.stream_extract_quality(spark, str(tmp_path))
    assert_matches_sql(quality_df, streams.EXTRACT_QUALITY_SQL, odd_dir)


def test_processing_time_trigger_keeps_running_and_preserves_session_conf(
    spark, odd_dir, folder, extracts
):
    extracts.deliver()
    job = HighValueAlerts(spark, folder, extracts.landing)
    original_conf = spark.conf.getAll
    query = job.start("100 milliseconds")
    try:
        for _ in range(1, NUM_DELIVERIES):
            query.processAllAvailable()
            extracts.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams.HIGH_VALUE_VERSIONS_SQL, odd_dir)
    assert spark.conf.getAll == original_conf
