"""CLI commands. Each runs a job and returns a DataFrame to print.

Commands that do not read the source use the tables in the lake's raw zone, with all incremental
loads applied to the orders.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import plans
from salesloom.jobs import (
    etl,
    extract,
    full_run,
    incremental,
    layout,
    marts,
    refresh,
    reports,
    validation,
)
from salesloom.jobs.incremental import read_current_tables, open_snapshot_store
from salesloom.jobs.sales_view import publish_sales_view
from salesloom.operators import csv_exports
from salesloom.settings import Settings, SettingsError
from salesloom.sources.database import Database
from salesloom.sources.lake import Lake
from salesloom.sources.tables import conform_to_schema
from salesloom.sources.text_files import read_lines
from salesloom.streaming.first_sightings import CsvOrderIngest, HighValueAlerts
from salesloom.streaming.job import Landing, StreamJob
from salesloom.streaming.lines import CategorySales, OrderLineJoin
from salesloom.streaming.orders import ExtractQuality, MonthlyRevenue, OrderUpsert


class Command(NamedTuple):
    """A handler called as `run(spark, settings, **options)` and its `argparse` argument specs."""

    run: Callable[..., DataFrame]
    arguments: dict[str, dict[str, Any]]


COMMANDS: dict[str, Command] = {}

MARTS = {
    "orders": marts.publish_orders,
    "sales-view": publish_sales_view,
    "dashboard-sales": marts.publish_dashboard_sales,
    "product-performance": marts.publish_product_performance,
    "customer-segments": marts.publish_customer_segments,
    "customer-clusters": marts.publish_customer_clusters,
    "customer-sketches": marts.publish_customer_sketches,
}

_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_EXTRACT_RUN_OPTIONS = {
    "folder": {"help": "Parquet files of order extracts"},
    "run_id": {"help": "a name for this run; a finished run is not repeated"},
    "--before": {
        **_TIME_OPTION,
        "help": "leave extracts from this time on to a later run",
    },
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in `salesloom.plans`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _format_query_list() -> str:
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_named_queries().items()
    )


def _command(name: str, arguments: dict[str, dict[str, Any]] | None = None) -> Callable:
    def register(handler: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        COMMANDS[name] = Command(handler, arguments or {})
        return handler

    return register


def _stream_command(name: str, *source_names: str) -> Callable:
    """Register a streaming job factory as a command with one landing folder argument per source."""
    arguments = {
        source: {"help": "the folder in which they land"} for source in source_names
    }
    arguments["--interval"] = {
        "help": "keep looking for files this often, as in '5 minutes'"
    }

    def register(build_job: Callable[..., StreamJob]) -> Callable[..., DataFrame]:
        @wraps(build_job)
        def run(
            spark: SparkSession,
            settings: Settings,
            interval: str | None,
            **source_paths: str,
        ) -> DataFrame:
            sources = [Landing(source_paths[source]) for source in source_names]
            job = build_job(
                spark, settings.lake, settings.lake.streams.path(name), *sources
            )
            job.start(interval).awaitTermination()
            return job.result()

        return _command(name, arguments)(run)

    return register


@_command("run")
def _run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the full pipeline: snapshot the source, publish analytics tables and write reports."""
    return full_run.run_all(spark, settings)


@_command("snapshot")
def _snapshot(spark: SparkSession, settings: Settings) -> DataFrame:
    """Copy the source tables to the raw zone."""
    return extract.describe_tables(extract.copy_sources(spark, settings))


@_command(
    "extract",
    {
        "table": {"help": "its name in the database"},
        "--since": {
            **_TIME_OPTION,
            "help": "take only the rows modified after this time",
        },
    },
)
def _extract(
    spark: SparkSession, settings: Settings, table: str, since: datetime | None
) -> DataFrame:
    """Copy a single source database table to the raw zone, keeping its source schema."""
    if not isinstance(settings.source, Database):
        raise SettingsError("This command needs a url in [source]")
    return extract.extract_table(spark, settings.source, table, settings.lake, since)


@_command("validate")
def _validate(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run all data quality checks on the source tables; fail if any table is empty."""
    results_df = validation.validate(
        extract.open_sources(spark, settings).pick(settings.tables)
    )
    validation.raise_on_errors(results_df)
    return results_df.filter(F.col("violations") > 0)


@_command("etl")
def _etl(spark: SparkSession, settings: Settings) -> DataFrame:
    """Publish the three analytics tables from the source."""
    return etl.describe_analytics(etl.run_etl(spark, settings))


@_command("category-etl")
def _category_etl(spark: SparkSession, settings: Settings) -> DataFrame:
    """Publish only the revenue per year and category from the source."""
    return etl.run_category_year_etl(spark, settings).orderBy(
        "year", F.desc("total_revenue")
    )


@_command("reports")
def _reports(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write CSV, JSON and HTML reports from the stored analytics tables."""
    return reports.run_reports(spark, settings.lake).figures


@_command("publish", {"mart": {"choices": MARTS}})
def _publish(spark: SparkSession, settings: Settings, mart: str) -> DataFrame:
    """Publish a data mart."""
    return MARTS[mart](read_current_tables(spark, settings.lake), settings.lake)


@_command(
    "load-modified", {"last_load": {**_TIME_OPTION, "help": "time of the last load"}}
)
def _load_modified(
    spark: SparkSession, settings: Settings, last_load: datetime
) -> DataFrame:
    """Upsert the orders modified in the source since the last load."""
    store = open_snapshot_store(spark, settings.lake)
    modified_df = extract.extract_modified_orders(spark, settings, last_load)
    incremental.load_modified(store, modified_df, last_load)
    return incremental.describe_version(store, store.require_latest())


@_command("load-extracts", _EXTRACT_RUN_OPTIONS)
def _load_extracts(
    spark: SparkSession,
    settings: Settings,
    folder: str,
    run_id: str,
    before: datetime | None,
) -> DataFrame:
    """Upsert the order extracts that have not been applied yet."""
    store = open_snapshot_store(spark, settings.lake)
    version = incremental.load_extracts(store, _extracts(spark, folder), run_id, before)
    return incremental.describe_version(store, version)


@_command("reload-orders")
def _reload_orders(spark: SparkSession, settings: Settings) -> DataFrame:
    """Fully reload the stored orders from the source and show the diff."""
    store = open_snapshot_store(spark, settings.lake)
    orders = extract.source_orders(spark, settings)
    return incremental.reload_in_full(store, orders, settings.lake)


@_command("refresh")
def _refresh(spark: SparkSession, settings: Settings) -> DataFrame:
    """Refresh the three analytics tables from the loaded orders."""
    store = open_snapshot_store(spark, settings.lake)
    tables = read_current_tables(spark, settings.lake)
    return etl.describe_analytics(
        refresh.refresh_analytics(store, tables, settings.lake)
    )


@_command("nightly", _EXTRACT_RUN_OPTIONS)
def _nightly(
    spark: SparkSession,
    settings: Settings,
    folder: str,
    run_id: str,
    before: datetime | None,
) -> DataFrame:
    """Run the nightly job: load new extracts, refresh analytics tables and write reports."""
    published = refresh.run_nightly(
        spark, settings.lake, _extracts(spark, folder), run_id, before
    )
    return etl.describe_analytics(published)


@_command("ingest-csv", {"folder": {"help": "CSV files of orders"}})
def _ingest_csv(spark: SparkSession, settings: Settings, folder: str) -> DataFrame:
    """Load a CSV export of orders and quarantine its malformed lines."""
    lines = read_lines(spark.read, folder).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    return extract.ingest_order_lines(lines, settings.lake).groupBy("outcome").count()


@_command(
    "csv-revenue",
    {
        "folder": {"help": "CSV files of orders"},
        "--year": {
            "type": int,
            "help": "set this year against the overall total instead",
        },
    },
)
def _csv_revenue(
    spark: SparkSession, _: Settings, folder: str, year: int | None
) -> DataFrame:
    """Aggregate revenue by year directly from a CSV export of orders."""
    lines = read_lines(spark.read, folder)
    if year is None:
        return csv_exports.revenue_by_year(lines).orderBy("year")
    return csv_exports.compare_year_to_total(lines, year)


@_command(
    "csv-units",
    {
        "lines": {"help": "CSV files of order lines"},
        "products": {"help": "CSV files of products"},
    },
)
def _csv_units(
    spark: SparkSession, _: Settings, lines: str, products: str
) -> DataFrame:
    """Aggregate units sold by product name directly from CSV exports."""
    export_dfs = read_lines(spark.read, lines), read_lines(spark.read, products)
    return csv_exports.product_units(*export_dfs).orderBy(
        F.desc("total_quantity"), "product_name"
    )


@_command("bucket-orders", {"--buckets": {"type": int, "default": 10}})
def _bucket_orders(spark: SparkSession, settings: Settings, buckets: int) -> DataFrame:
    """Save the orders as a catalog table bucketed by customer."""
    orders = read_current_tables(spark, settings.lake)["order_header"]
    return layout.bucket_by_customer(orders, settings.lake, buckets)


@_command("group-orders", {"--files": {"type": int, "default": 10}})
def _group_orders(spark: SparkSession, settings: Settings, files: int) -> DataFrame:
    """Repartition the orders by customer into at most the given number of files."""
    orders = read_current_tables(spark, settings.lake)["order_header"]
    return layout.group_files_by_customer(orders, settings.lake, files)


@_command("export-csv", {"table": {"help": "a table of the raw zone"}})
def _export_csv(spark: SparkSession, settings: Settings, table: str) -> DataFrame:
    """Export a full table as CSV files that round-trip losslessly."""
    return layout.export_csv(
        read_current_tables(spark, settings.lake)[table], table, settings.lake
    )


@_stream_command("stream-orders", "extracts")
def _stream_orders(
    spark: SparkSession, lake: Lake, folder: str, extracts: Landing
) -> StreamJob:
    """Upsert incoming extracts into the order store."""
    return OrderUpsert(spark, folder, extracts, open_snapshot_store(spark, lake))


@_stream_command("stream-revenue", "extracts")
def _stream_revenue(
    spark: SparkSession, lake: Lake, folder: str, extracts: Landing
) -> StreamJob:
    """Incrementally update monthly revenue from order changes in incoming extracts."""
    return MonthlyRevenue(
        spark, folder, extracts, read_current_tables(spark, lake)["order_header"]
    )


@_stream_command("stream-quality", "extracts")
def _stream_quality(
    spark: SparkSession, _: Lake, folder: str, extracts: Landing
) -> StreamJob:
    """Count duplicate, incomplete, negative and late rows in incoming extracts."""
    return ExtractQuality(spark, folder, extracts)


@_stream_command("stream-alerts", "extracts")
def _stream_alerts(
    spark: SparkSession, _: Lake, folder: str, extracts: Landing
) -> StreamJob:
    """Emit one alert per high-value order version in incoming extracts."""
    return HighValueAlerts(spark, folder, extracts)


@_stream_command("stream-csv", "files")
def _stream_csv(spark: SparkSession, _: Lake, folder: str, files: Landing) -> StreamJob:
    """Ingest incoming order CSV files, excluding duplicate and malformed lines."""
    return CsvOrderIngest(spark, folder, files)


@_stream_command("stream-categories", "lines")
def _stream_categories(
    spark: SparkSession, lake: Lake, folder: str, lines: Landing
) -> StreamJob:
    """Incrementally update monthly category sales from incoming order lines."""
    return CategorySales(spark, folder, lines, read_current_tables(spark, lake))


@_stream_command("stream-lines", "orders", "lines")
def _stream_lines(
    spark: SparkSession, _: Lake, folder: str, orders: Landing, lines: Landing
) -> StreamJob:
    """Join the order line stream with the order stream."""
    return OrderLineJoin(spark, folder, orders, lines)


@_command(
    "query",
    {
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "NAME",
            "help": _format_query_list(),
        },
        "--folder": {"help": "Parquet tables to read instead of the raw zone"},
    },
)
def _query(
    spark: SparkSession, settings: Settings, name: str, folder: str | None
) -> DataFrame:
    """Run a predefined query by name."""
    return get_named_queries()[name](spark, folder or settings.lake.raw.root)


@_command("sql", {"text": {"help": "Spark SQL over the configured tables"}})
def _sql(spark: SparkSession, settings: Settings, text: str) -> DataFrame:
    """Run an ad hoc Spark SQL query."""
    read_current_tables(spark, settings.lake).register_views(settings.tables)
    return spark.sql(text)


def _extracts(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(folder, mergeSchema=True), "order_header_changes"
    )
