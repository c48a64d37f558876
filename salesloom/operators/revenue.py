"""Revenue over time, from order totals. Orders count whatever their status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.amounts import growth_percent, mean, mean_from_total
from salesloom.functions.periods import day_index, order_month, order_year
from salesloom.schemas import MONEY_SUM


def yearly_totals(orders: DataFrame) -> DataFrame:
    """Revenue, mean order value and orders per year. Undated orders form a null year."""
    return orders.groupBy(order_year()).agg(
        F.sum("total_due").alias("total_revenue"),
        mean("total_due").alias("avg_order_value"),
        F.count("*").alias("order_count"),
    )


def yearly_overview(orders: DataFrame) -> DataFrame:
    """The yearly totals with each year's exact number of customers."""
    return _totals_with_customers(orders.select("*", order_year()), "year")


def headline_metrics(overview: DataFrame) -> DataFrame:
    """The summary report's four figures, from nothing but the yearly overview.

    `unique_customers` is that of the best year, and `avg_order_value` gives every year the same
    weight. `exact_headline_figures` has the values over all orders.
    """
    return overview.agg(
        _metric_or_zero(F.sum("total_revenue").cast(MONEY_SUM), "total_revenue"),
        _metric_or_zero(F.sum("order_count"), "total_orders"),
        _metric_or_zero(F.max("unique_customers"), "unique_customers"),
        _metric_or_zero(F.avg("avg_order_value"), "avg_order_value"),
    )


def exact_headline_metrics(orders: DataFrame) -> DataFrame:
    """The four figures with all orders as one period: each customer and order counts once."""
    return headline_metrics(_totals_with_customers(orders))


def monthly(orders: DataFrame) -> DataFrame:
    """Revenue of each calendar month that has orders."""
    return (
        orders.filter(F.isnotnull("order_date"))
        .groupBy(order_year(), order_month())
        .agg(F.sum("total_due").alias("monthly_revenue"))
    )


def with_monthly_growth(months: DataFrame, *series: str) -> DataFrame:
    """Compare each month's revenue with the nearest earlier month present in its series.

    The input has one row per series and month, so the calendar bounds the window.
    """
    window = Window.partitionBy(*series).orderBy("year", "month")
    return months.withColumn(
        "prev_month_revenue", F.lag("monthly_revenue").over(window)
    ).withColumn("mom_growth", growth_percent("monthly_revenue", "prev_month_revenue"))


def salesperson_yearly_revenue(orders: DataFrame) -> DataFrame:
    """Each salesperson's yearly revenue, rank among colleagues and growth over the year before.

    A year without orders breaks the comparison: the year after it has no growth figure. Orders are
    totalled first, so the windows see one row per member of staff and year.
    """
    totals = (
        orders.filter(F.isnotnull("sales_person_id") & F.isnotnull("order_date"))
        .groupBy("sales_person_id", order_year())
        .agg(
            F.sum("total_due").alias("total_revenue"), F.count("*").alias("order_count")
        )
    )
    colleagues = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_revenue"))
    year_before = (
        Window.partitionBy("sales_person_id").orderBy("year").rangeBetween(-1, -1)
    )
    return totals.withColumns(
        {
            "rank": F.rank().over(colleagues),
            "prev_year_revenue": F.first("total_revenue").over(year_before),
        }
    ).withColumn("yoy_growth", growth_percent("total_revenue", "prev_year_revenue"))


def daily_rolling_metrics(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Orders and revenue of every day, with revenue and exact customers over the trailing window.

    A customer's order day adds one active customer, and takes it away again when the window has
    passed or the next order day takes over. Active customers are the running sum of these steps,
    so no order is copied once per window. The calendar bounds all three windows.
    """
    if window_days < 1:
        raise ValueError("The window must hold at least one day")
    day = F.col("day")
    next_day = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    steps = (
        orders.dropna(subset=["order_date"])
        .groupBy("customer_id", day_index("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("total_due").alias("revenue"))
        .withColumn("last", F.least(next_day, day + window_days))
        .withColumn("known", F.isnotnull("customer_id").cast("long"))
        .selectExpr("stack(2, day, orders, revenue, known, last, NULL, NULL, -known)")
        .toDF("day", "orders", "revenue", "step")
        .groupBy(day)
        .agg(*[F.sum(name).alias(name) for name in ("orders", "revenue", "step")])
    )
    span = F.sequence(day_index(F.min("order_date")), day_index(F.max("order_date")))
    calendar = orders.agg(span.alias("days")).select(F.explode("days").alias("day"))
    so_far = Window.orderBy(day)
    trailing = F.coalesce(
        F.sum("revenue").over(so_far.rowsBetween(1 - window_days, 0)), F.lit(0)
    )
    return calendar.join(steps, "day", "left").select(
        F.date_from_unix_date(day).alias("sales_date"),
        F.coalesce("orders", F.lit(0)).alias("order_count"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        trailing.cast(MONEY_SUM).alias("rolling_revenue"),
        F.sum("step").over(so_far).alias("active_customers"),
    )


def _totals_with_customers(orders: DataFrame, *period: str) -> DataFrame:
    per_customer = orders.groupBy(*period, "customer_id").agg(
        F.sum("total_due").alias("revenue"),
        F.count("total_due").alias("priced_orders"),
        F.count("*").alias("orders"),
    )
    return per_customer.groupBy(*period).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        mean_from_total(F.sum("revenue"), F.sum("priced_orders")).alias(
            "avg_order_value"
        ),
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("unique_customers"),
    )


def _metric_or_zero(value: Column, name: str) -> Column:
    return F.coalesce(value, F.lit(0)).alias(name)
