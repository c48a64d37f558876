"""Publish the full sales view and reconcile the written data against its input."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from salesloom.functions.amounts import sum_or_zero
from salesloom.functions.periods import order_year
from salesloom.jobs.steps import step
from salesloom.operators.lines import sales_view
from salesloom.scratch import materialize
from salesloom.sources.lake import Lake, PublishTransaction, VerificationError
from salesloom.sources.tables import SalesTables


@step("Sales view")
def publish_sales_view(tables: SalesTables, lake: Lake) -> DataFrame:
    """Write the sales view partitioned by year; return yearly input and output rows and revenue.

    If the totals differ for any year, the job fails and the previous view is left in place.
    """
    with PublishTransaction(
        tables["order_header"].sparkSession, lake.processed
    ) as transaction:
        input_totals_df, written_df = _write_with_metrics(tables, transaction)
        reconciliation_df = materialize(
            input_totals_df.unionByName(
                _aggregate_yearly_totals(written_df, "out"), allowMissingColumns=True
            )
            .groupBy("year")
            .agg(
                *[sum_or_zero(name).alias(name) for name in ("rows_in", "rows_out")],
                *[F.sum(name).alias(name) for name in ("revenue_in", "revenue_out")],
            )
            .filter("rows_in > 0 OR rows_out > 0")
            .withColumn(
                "verified", F.expr("rows_in = rows_out AND revenue_in <=> revenue_out")
            )
        )
        if mismatches := reconciliation_df.filter("NOT verified").collect():
            raise VerificationError(
                f"The stored sales view differs from its input: {mismatches}"
            )
    return reconciliation_df


def _write_with_metrics(
    tables: SalesTables, transaction: PublishTransaction
) -> tuple[DataFrame, DataFrame]:
    """Write the view and return its yearly input totals and a DataFrame that reads the output.

    The totals are collected by an `Observation` during the write, so the large join runs only once.
    """
    # Each write task sorts all of its rows by year.
    view_df = sales_view(tables, prefer_broadcast=False).select("*", order_year())
    order_years = tables["order_header"].agg(F.collect_set(order_year())).first()[0]
    observation = Observation()
    totals_json = F.to_json(
        F.array([_build_year_metrics(year) for year in [None, *order_years]])
    )
    written_df = transaction.write(
        view_df.observe(observation, totals_json.alias("totals")),
        "sales_view",
        ["year"],
    )
    schema = ArrayType(_aggregate_yearly_totals(view_df, "in").schema)
    return (
        view_df.sparkSession.tvf.inline(
            F.from_json(F.lit(observation.get["totals"]), schema)
        ),
        written_df,
    )


def _aggregate_yearly_totals(lines_df: DataFrame, suffix: str) -> DataFrame:
    return lines_df.groupBy("year").agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.sum("line_total").alias(f"revenue_{suffix}"),
    )


def _build_year_metrics(year: int | None) -> Column:
    in_year = F.col("year").eqNullSafe(year)
    return F.struct(
        F.lit(year).cast("int").alias("year"),
        F.count_if(in_year).alias("rows_in"),
        F.sum(F.when(in_year, F.col("line_total"))).alias("revenue_in"),
    )
