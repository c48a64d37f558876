"""Reports on the stored analytics tables: CSV and JSON exports, and an HTML summary.

These tables have one row per year, per top product, or per month and category. They stay small
regardless of sales volume, so each can be exported as a single file.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions.display import format_amount, format_for_display
from salesloom.jobs import summary_page
from salesloom.jobs.etl import CATEGORY_TABLE, PRODUCT_TABLE, YEAR_TABLE
from salesloom.jobs.steps import step
from salesloom.operators import products, revenue
from salesloom.operators.sets import union_all
from salesloom.session import map_concurrently, run_concurrently
from salesloom.sources import text_files
from salesloom.sources.files import FilePath
from salesloom.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportSection:
    """Report settings for an analytics table. Stored files are unordered, so each needs a sort."""

    title: str
    excerpt_rows: int
    order_by: Callable[[], list[Column | str]]


REPORT_SECTIONS = {
    YEAR_TABLE: ReportSection("Years", 10, lambda: ["year"]),
    PRODUCT_TABLE: ReportSection(
        "Best-selling products", 20, products.best_seller_order
    ),
    CATEGORY_TABLE: ReportSection(
        "Categories by month",
        30,
        lambda: ["year", "month", F.desc_nulls_last("total_revenue"), "category_name"],
    ),
}

REPORT_FORMATS = {
    "csv": (text_files.write_csv, text_files.read_csv),
    "json": (text_files.write_json, text_files.read_json),
}


@dataclass(frozen=True)
class Reports:
    """Outputs of a report run. `exports` maps (table, format) to a DataFrame reading that file."""

    figures: DataFrame
    excerpts: dict[str, DataFrame]
    exports: dict[tuple[str, str], DataFrame]
    page_path: str

    def cells(self) -> DataFrame:
        """Unpivot the summary page's tables into one row per cell, with its display text."""
        return union_all(
            preview_df.unpivot("row_no", None, "column_name", "cell").select(
                F.lit(name).alias("section"), "*"
            )
            for name, preview_df in self.excerpts.items()
        )


@step("Reports")
def run_reports(
    spark: SparkSession, lake: Lake, run_time: datetime | None = None
) -> Reports:
    """Export the analytics tables and write the summary page, with timestamped file names."""
    run_time = run_time or datetime.now()
    tables = map_concurrently(
        spark, lambda name: lake.analytics.read(spark, name), REPORT_SECTIONS
    )

    def export_table(target: tuple[str, str]) -> DataFrame:
        name, file_format = target
        return export(tables[name], name, file_format, lake, run_time)

    exports = map_concurrently(
        spark, export_table, product(REPORT_SECTIONS, REPORT_FORMATS)
    )

    metrics_df = revenue.headline_metrics(tables[YEAR_TABLE])
    previews = {
        name: build_table_preview(tables[name], section)
        for name, section in REPORT_SECTIONS.items()
    }
    page_path = lake.reports.path(
        f"{_add_timestamp_suffix('sales_report', run_time)}.html"
    )
    FilePath(spark, page_path).write_text(_page(metrics_df, previews, run_time))
    log.info("Summary page: %s", page_path)
    return Reports(metrics_df, previews, exports, page_path)


def export(
    df: DataFrame,
    name: str,
    file_format: str,
    lake: Lake,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the analytics table `name` as one sorted file and return a DataFrame that reads it."""
    write, read = REPORT_FORMATS[file_format]
    stem = _add_timestamp_suffix(name, run_time) if run_time else name
    sorted_df = text_files.to_single_partition(df, REPORT_SECTIONS[name].order_by())
    path = lake.reports.publish_as(sorted_df, f"{stem}.{file_format}", write)
    log.info("Exported %s", path)
    return read(df.sparkSession, path, df.schema)


def build_table_preview(df: DataFrame, section: ReportSection) -> DataFrame:
    """Return the table's top rows formatted for display and numbered in `row_no`."""
    sort_cols = section.order_by()
    return (
        df.orderBy(sort_cols)
        .limit(section.excerpt_rows)
        .withColumn("row_no", F.row_number().over(Window.orderBy(sort_cols)))
        .select(
            "row_no",
            *[format_for_display(field).alias(field.name) for field in df.schema],
        )
    )


def _page(
    metrics_df: DataFrame, previews: dict[str, DataFrame], run_time: datetime
) -> str:
    formatted_df = metrics_df.withColumns(
        {field.name: format_for_display(field) for field in metrics_df.schema}
        | {"avg_order_value": format_amount(F.col("avg_order_value"), currency=True)}
    )
    (metrics_row,), *preview_rows = run_concurrently(
        metrics_df.sparkSession,
        formatted_df.collect,
        *[df.collect for df in previews.values()],
    )
    log.info("Headline figures: %s", metrics_row.asDict())
    sections = [
        summary_page.Table(
            REPORT_SECTIONS[name].title, df.columns[1:], [r[1:] for r in sorted(rows)]
        )
        for (name, df), rows in zip(previews.items(), preview_rows, strict=True)
    ]
    return summary_page.render_summary_page(metrics_row.asDict(), sections, run_time)


def _add_timestamp_suffix(name: str, run_time: datetime) -> str:
    return f"{name}_{run_time:%Y%m%d_%H%M%S}"
