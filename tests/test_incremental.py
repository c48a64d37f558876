"""Test incremental loads: out-of-order merges, failures, restarts and the category refresh."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesloom.jobs import incremental, refresh
from salesloom.jobs.etl import CATEGORY_TABLE
from salesloom.plans.incremental import ALL_VERSIONS_SQL, KEEP_LATEST_SQL
from salesloom.sources.order_store import OrderStore
from salesloom.sources.tables import read_table
from salesloom.sources.versioned import VersionedTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    make_catalogue,
    change,
    make_df,
    lines,
    order,
    tables,
    write_file_atomically,
)


def extracts(spark, *rows):
    return make_df(spark, "order_header_changes", rows)


def totals(store):
    return dict(store.read().select("sales_order_id", "total_due").collect())


@pytest.fixture
def store(spark, lake):
    initial_orders = [
        order(1, total=10, modified_date="2015-01-05"),
        order(2, total=20),
    ]
    return incremental.open_store(
        spark, lake, make_df(spark, "order_header", initial_orders)
    )


@pytest.mark.parametrize(
    ("max_patch_share", "max_patches", "patches_left"),
    [(9, 9, 3), (9, 1, 1), (0, 9, 0)],
)
def test_merge_is_idempotent_and_independent_of_arrival_order(
    spark, odd_dir, tmp_path, max_patch_share, max_patches, patches_left
):
    store = OrderStore(spark, str(tmp_path), max_patch_share, max_patches)
    store.load_in_full(read_table(spark, odd_dir, "order_header"))
    changes = generate_edge_case_tables()["order_header_changes"]
    random.Random(patches_left).shuffle(changes)
    for start in range(3):
        batch_df = extracts(spark, *changes[start::3])
        version = store.merge(batch_df.select(batch_df.columns[::-1]))

    assert_matches_sql(
        store.read(), f"FROM ({ALL_VERSIONS_SQL}) {KEEP_LATEST_SQL}", odd_dir
    )
    assert len(version.notes["patches"]) == patches_left
    assert version.notes["rows"] == store.read().count()
    assert store.merge(extracts(spark, *changes)) == version


def test_load_upserts_full_rows_modified_strictly_after_watermark(spark, store):
    delta_df = extracts(
        spark,
        change(1, "2015-01-05", "2015-01-06", total=None),
        change(2, "2015-01-01", "2015-01-06", total=99),
        change(3, "2015-01-02", "2015-01-06", total=30),
    )
    assert incremental.load_modified(store, delta_df, datetime(2015, 1, 1)) == 3
    assert totals(store) == {1: None, 2: 20, 3: 30}


def test_failed_load_leaves_table_unchanged(spark, store):
    failing_df = extracts(spark, change(3, "2015-01-02", "2015-01-03")).withColumn(
        "status", F.raise_error("unreadable extract").cast("int")
    )
    with pytest.raises(Exception, match="unreadable extract"):
        incremental.load_modified(store, failing_df, datetime(2015, 1, 1))
    assert totals(store) == {1: 10, 2: 20}


def test_readers_have_snapshot_isolation(spark, store):
    snapshot_df = store.read()
    store.merge(extracts(spark, change(3, "2015-01-02", "2015-01-03")))
    assert (snapshot_df.count(), store.read().count()) == (2, 3)


def test_runs_resume_from_recorded_progress(spark, store):
    extracts_df = extracts(
        spark,
        change(3, "2015-01-02", "2015-01-03", total=30),
        change(2, "2011-01-01", "2015-01-20", total=21),
    )
    first_version = incremental.load_extracts(
        store, extracts_df, "first", before=datetime(2015, 1, 20)
    )
    incremental.stage_extracts(store, extracts_df, "second")
    assert totals(store) == {1: 10, 2: 20, 3: 30}

    reopened_store = OrderStore(spark, store.path)
    second_version = incremental.load_extracts(reopened_store, extracts_df, "second")
    assert totals(reopened_store) == {1: 10, 2: 21, 3: 30}
    assert (second_version.notes["inserted"], second_version.notes["updated"]) == (0, 1)

    assert (
        incremental.load_extracts(reopened_store, extracts_df, "first") == first_version
    )
    assert reopened_store.latest() == second_version
    noop_version = incremental.load_extracts(reopened_store, extracts_df, "third")
    assert noop_version.notes["updated"] == 0
    assert noop_version.notes["applied_extracts"].keys() == {"2015-01-03", "2015-01-20"}


def test_late_arriving_extract_is_loaded(spark, store):
    newer_changes = [change(3, "2015-01-04", "2015-01-05", total=31)]
    older_changes = [
        change(n, "2015-01-02", "2015-01-03", total=10 * n) for n in (3, 4)
    ]
    incremental.load_extracts(store, extracts(spark, *newer_changes), "first")
    incremental.load_extracts(
        store, extracts(spark, *newer_changes, *older_changes), "second"
    )
    assert totals(store) == {1: 10, 2: 20, 3: 31, 4: 40}


def test_run_lookup_does_not_scan_all_versions(spark, store, monkeypatch):
    first_version = incremental.load_extracts(store, extracts(spark), "first")
    incremental.stage_extracts(store, extracts(spark), "stopped")
    schema = store.read().schema
    for _ in range(20):
        store.commit(
            first_version.folder, schema, store.latest(), **first_version.notes
        )

    versions_read, get_version = [], store.version
    monkeypatch.setattr(
        store,
        "version",
        lambda number: versions_read.append(number) or get_version(number),
    )
    assert incremental.load_extracts(store, extracts(spark), "first") == first_version
    assert versions_read == [first_version.number]
    assert (
        incremental.load_extracts(store, extracts(spark), "stopped").number
        == first_version.number + 21
    )


def test_store_is_reinitialized_when_file_or_in_memory_source_changes(
    spark, lake, tmp_path
):
    for ids in ([1], [7, 8]):
        write_file_atomically(
            tmp_path / "order_header.parquet", "order_header", map(order, ids)
        )
        parquet_df = read_table(spark, str(tmp_path), "order_header")
        assert sorted(totals(incremental.open_store(spark, lake, parquet_df))) == ids
    for ids in ([2], [3]):
        in_memory_df = make_df(spark, "order_header", map(order, ids))
        assert sorted(totals(incremental.open_store(spark, lake, in_memory_df))) == ids


def test_full_reload_returns_diff_and_removes_deleted_orders(spark, lake):
    def make_orders_df(*rows):
        return make_df(spark, "order_header", rows)

    initial_df = make_orders_df(
        order(1), order(2, total=20), order(3, total=30, order_comment="a")
    )
    store = incremental.open_store(spark, lake, initial_df)
    reload_df = make_orders_df(
        order(1), order(3, status=5, order_comment="a "), order(4, total=40)
    )
    with pytest.raises(Exception, match="cut off"):
        failing_df = reload_df.withColumn(
            "status", F.raise_error("cut off").cast("int")
        )
        incremental.reload_in_full(store, failing_df, lake)
    assert totals(store) == {1: None, 2: 20, 3: 30}

    expected = [
        (2, "deleted", None, 20, None),
        (3, "updated", "status,total_due,order_comment", 30, None),
        (4, "inserted", None, None, 40),
    ]
    assert_same_rows(incremental.reload_in_full(store, reload_df, lake), expected)
    assert_same_rows(store.read().drop("extracted_at"), reload_df)


def test_extract_arriving_in_parts_is_fully_loaded(spark, store):
    parts = [change(n, "2015-01-02", "2015-01-03", total=n) for n in (3, 4)]
    incremental.load_extracts(store, extracts(spark, parts[0]), "first")
    second_version = incremental.load_extracts(store, extracts(spark, *parts), "second")
    assert totals(store) == {1: 10, 2: 20, 3: 3, 4: 4}
    assert (second_version.notes["inserted"], second_version.notes["updated"]) == (1, 0)


def test_new_snapshot_supersedes_stored_orders(spark, lake):
    def publish_snapshot(*order_ids):
        orders_df = make_df(
            spark, "order_header", [order(n, f"2013-0{n}-01") for n in order_ids]
        )
        return lake.raw.publish(orders_df, "order_header")

    def get_current_ids():
        return {
            row[0]
            for row in incremental.read_current_tables(spark, lake)[
                "order_header"
            ].collect()
        }

    def refresh_and_get_months(store):
        sales = tables(
            spark,
            order_detail=lines((1, 7), (2, 7), (3, 7)),
            **make_catalogue(Boats=[7]),
        )
        category_df = refresh.refresh_category_table(store, sales, lake)
        return {row.month for row in category_df.collect()}

    store = incremental.open_store(spark, lake, publish_snapshot(1, 2))
    store.merge(
        extracts(spark, change(3, "2015-01-02", "2015-01-03", date="2013-03-01"))
    )
    assert get_current_ids() == refresh_and_get_months(store) == {1, 2, 3}

    new_snapshot_df = publish_snapshot(2, 3)
    assert get_current_ids() == {2, 3}
    assert refresh_and_get_months(
        incremental.open_store(spark, lake, new_snapshot_df)
    ) == {2, 3}


def test_versions_are_sequential_and_stale_commit_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    schema = spark.range(0).schema
    with pytest.raises(FileNotFoundError):
        table.read()
    for number in range(10):
        assert table.commit("data", schema, after=table.latest()).number == number
    with pytest.raises(FileExistsError):
        table.commit("data", schema, after=None)


def test_refresh_reassigns_lines_when_order_month_changes(spark, lake):
    sales = tables(
        spark,
        order_header=[order(1, "2013-01-05"), order(2, "2013-01-06"), order(3)],
        order_detail=lines(
            (1, 7, None, None), (2, 7, 20, 2), (3, 7, 30, 3), (4, 7, -30, -3)
        ),
        **make_catalogue(Boats=[7]),
    )
    store = incremental.open_store(spark, lake, sales["order_header"])

    def upsert_order_date(order_id, modified_date, order_date):
        store.merge(
            extracts(
                spark, change(order_id, modified_date, modified_date, date=order_date)
            )
        )

    def refresh_and_get_metrics():
        refresh.refresh_category_table(store, sales, lake)
        return {
            row.month: row[3:]
            for row in lake.analytics.read(spark, CATEGORY_TABLE).collect()
        }

    assert refresh_and_get_metrics() == {1: (20, 2, 20.0, 2), None: (30, 1, 30.0, 3)}
    upsert_order_date(2, "2015-01-02", "2014-02-01")
    upsert_order_date(2, "2015-01-03", "2014-03-01")
    upsert_order_date(4, "2015-01-04", None)
    expected = {1: (None, 1, None, None), 3: (20, 1, 20.0, 2), None: (0, 2, 0.0, 0)}
    assert refresh_and_get_metrics() == expected
    assert refresh_and_get_metrics() == expected
    upsert_order_date(1, "2015-01-05", "2014-03-31")
    assert refresh_and_get_metrics() == {3: (20, 2, 20.0, 2), None: (0, 2, 0.0, 0)}


def test_refresh_does_not_require_lines_when_order_month_is_unchanged(
    spark, lake, store
):
    sales = tables(spark, order_detail=lines((1, 7, 10)), **make_catalogue(Boats=[7]))
    before = refresh.refresh_category_table(store, sales, lake).collect()
    store.merge(extracts(spark, change(1, "2015-02-01", "2015-02-01", total=11)))
    sales_without_lines = tables(spark, **make_catalogue(Boats=[7]))
    after = refresh.refresh_category_table(store, sales_without_lines, lake).collect()
    assert after == before != []
