"""Tests for the nightly job: published output, failure recovery and idempotent reruns."""

from pathlib import Path

import pytest

from salesloom.jobs import etl, full_run, refresh
from salesloom.jobs.reports import REPORT_SECTIONS
from salesloom.plans.revenue import sales_by_year
from salesloom.settings import Settings
from salesloom.sources.lake import Lake, PublishTransaction
from salesloom.sources.tables import ParquetFolder
from tests.comparing import assert_same_rows
from tests.rows import make_catalogue, change, make_df, lines, order, write_tables


def test_retry_after_failure_matches_full_run_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def build_lake(name, *orders):
        line_rows = lines((1, 7, 10, 1), (2, 8, 20, 2), (3, 8, 40, 4))
        table_rows = {
            "order_header": orders,
            "order_detail": line_rows,
            **make_catalogue(Boats=[7], Tents=[8]),
        }
        source = write_tables(tmp_path / name, **table_rows)
        lake = Lake.under(f"{tmp_path}/{name} lake")
        full_run.run_all(spark, Settings(ParquetFolder(source), lake))
        return lake

    def read_analytics(lake):
        return etl.union_analytics_tables(
            {name: lake.analytics.read(spark, name) for name in REPORT_SECTIONS}
        )

    unchanged_order = order(1, "2013-01-01", 5, 10)
    changed_orders = [order(2, "2014-02-01", 5, 21), order(3, None, 6, 40)]
    lake = build_lake("before", unchanged_order, order(2, "2012-12-31", 6, 20))
    change_rows = [
        change(0, "2015-01-02", "2015-01-03") | row for row in changed_orders
    ]
    extracts_df = make_df(spark, "order_header_changes", change_rows)
    rows_before = read_analytics(lake).collect()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(PublishTransaction, "write_verified")
        refresh.run_nightly(spark, lake, extracts_df, "night")
    assert_same_rows(read_analytics(lake), rows_before)

    refresh.run_nightly(spark, lake, extracts_df, "night")
    expected_lake = build_lake("after", unchanged_order, *changed_orders)
    assert_same_rows(read_analytics(lake), read_analytics(expected_lake))
    assert_same_rows(
        sales_by_year(spark, lake.raw.root),
        sales_by_year(spark, expected_lake.raw.root),
    )
    assert "$71.00" in max(Path(lake.reports.root).glob("*.html")).read_text()

    files_before_rerun = set(tmp_path.rglob("*"))
    refresh.run_nightly(spark, lake, extracts_df, "night")
    assert set(tmp_path.rglob("*")) == files_before_rerun
