"""Delivered revenue over time. Orders without a valid purchase timestamp are excluded.

Window functions run on daily or monthly aggregates, so the date range bounds each partition's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import round_to_cents
from cartlake.functions.values import utc_date, utc_month
from cartlake.reports.lines import (
    select_categories,
    filter_delivered,
    aggregate_order_lines,
    with_customer_state,
)
from cartlake.sources.loads import Load


def growth_by_month(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue and month-over-month growth by category and purchase month."""
    orders_with_month = filter_delivered(orders).withColumn(
        "purchase_month", utc_month("order_purchase_timestamp")
    )
    totals = aggregate_order_lines(
        orders_with_month.filter(F.col("purchase_month").isNotNull()),
        items,
        order_columns=["purchase_month"],
        item_attribute=select_categories(products),
    ).select(
        "product_category_name",
        "purchase_month",
        round_to_cents("revenue").alias("sales_total"),
    )

    category_window = Window.partitionBy("product_category_name").orderBy(
        "purchase_month"
    )
    is_consecutive_month = F.lag("purchase_month").over(
        category_window
    ) == F.add_months("purchase_month", -1)
    revenue_change = (F.col("sales_total") - F.col("previous_total")).cast("double")
    return totals.withColumn(
        "previous_total",
        F.when(is_consecutive_month, F.lag("sales_total").over(category_window)),
    ).withColumn(
        "growth", F.try_divide(revenue_change, F.col("previous_total").cast("double"))
    )


def monthly_sales_growth(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report each category's monthly revenue and its growth."""
    load = Load(spark, source, load_date)
    return growth_by_month(load.orders, load.items, load.products)


def rolling_totals_by_day(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute daily, rolling seven-calendar-day and cumulative revenue by state and purchase date."""
    orders_with_date = filter_delivered(orders).withColumn(
        "purchase_date", utc_date("order_purchase_timestamp")
    )
    orders_with_state = with_customer_state(
        orders_with_date.filter(F.col("purchase_date").isNotNull()), customers
    )
    state_window = Window.partitionBy("customer_state").orderBy("day_number")
    seven_day_window = state_window.rangeBetween(-6, Window.currentRow)
    cumulative_window = state_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        aggregate_order_lines(
            orders_with_state, items, ["customer_state", "purchase_date"]
        )
        .withColumn("day_number", F.unix_date("purchase_date"))
        .select(
            "customer_state",
            "purchase_date",
            round_to_cents("revenue").alias("day_total"),
            round_to_cents(F.try_sum("revenue").over(seven_day_window)).alias(
                "week_total"
            ),
            round_to_cents(F.try_sum("revenue").over(cumulative_window)).alias(
                "running_total"
            ),
        )
    )


def daily_sales_rolling(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report each state's daily revenue with seven-day and running totals."""
    load = Load(spark, source, load_date)
    return rolling_totals_by_day(load.orders, load.items, load.customers)
