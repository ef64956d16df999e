"""Delivery performance and open order backlog reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, date_range
from cartlake.functions.values import seconds_between, utc_date, utc_month, utc_time
from cartlake.operators.ranking import rank_values, value_at_quantile
from cartlake.operators.weights import WEIGHT_COLUMN
from cartlake.reports.lines import filter_delivered, with_customer_state
from cartlake.sources.loads import Load

SECONDS_PER_DAY = 86_400
ABANDONED_STATUSES = ("canceled", "out_of_stock")


def is_late() -> Column:
    """Return whether the delivery date is after the estimated date, or null if either is unknown."""
    return utc_date("order_delivered_customer_date") > utc_date(
        "order_estimated_delivery_date"
    )


def delivery_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute delivery days (mean, exact median, p90) and late counts by state and purchase month."""
    delivery_seconds = seconds_between(
        utc_time("order_purchase_timestamp"), utc_time("order_delivered_customer_date")
    )
    deliveries = filter_delivered(orders).select(
        "customer_id",
        utc_month("order_purchase_timestamp").alias("purchase_month"),
        delivery_seconds.alias("seconds"),
        is_late().alias("is_late"),
    )
    group_columns = ["customer_state", "purchase_month"]
    durations = (
        with_customer_state(deliveries.filter(F.col("seconds") >= 0), customers)
        .groupBy(*group_columns, "seconds")
        .agg(
            F.sum(F.when(F.col("is_late"), F.col(WEIGHT_COLUMN)).otherwise(0)).alias(
                "late"
            ),
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
        )
    )
    total_seconds = F.sum(
        F.col("seconds").cast("decimal(18,0)") * F.col(WEIGHT_COLUMN)
    ).cast("double")
    return (
        rank_values(durations, group_columns, "seconds")
        .groupBy(*group_columns)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("delivery_count"),
            (total_seconds / F.sum(WEIGHT_COLUMN) / SECONDS_PER_DAY).alias("mean_days"),
            (value_at_quantile("seconds", 0.5) / SECONDS_PER_DAY).alias("median_days"),
            (value_at_quantile("seconds", 0.9) / SECONDS_PER_DAY).alias("p90_days"),
            F.sum("late").alias("late_count"),
        )
    )


def delivery_performance(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report delivery times and late deliveries by customer state and purchase month."""
    load = Load(spark, source, load_date)
    return delivery_times(load.orders, load.customers)


def backlog_by_day(
    orders: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Count the open orders that are ``waiting`` for the carrier or ``in_transit`` on each day.

    To avoid joining orders to the calendar, each order emits +1 on the day it enters a stage and
    -1 on the day it leaves. The backlog is the running total of these deltas.
    """
    days = date_range(first_day, last_day)
    milestones = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(utc_date("order_purchase_timestamp")).alias("bought"),
            F.min(utc_date("order_delivered_carrier_date")).alias("handed_over"),
            F.min(utc_date("order_delivered_customer_date")).alias("arrived"),
            F.count_if(F.col("order_status").isin(*ABANDONED_STATUSES)).alias(
                "abandoned"
            ),
        )
        .filter((F.col("abandoned") == 0) & F.col("bought").isNotNull())
    )

    # Milestones may be missing or out of order; clamp them so no stage has a negative duration.
    sentinel_date = F.date_add(F.lit(days[-1]), 1)
    closed_date = F.greatest("bought", F.coalesce("arrived", sentinel_date))
    shipped_date = F.least(
        closed_date, F.greatest("bought", F.coalesce("handed_over", sentinel_date))
    )
    deltas = milestones.select(
        _explode_backlog_deltas(
            ("waiting", F.col("bought"), 1),
            ("waiting", shipped_date, -1),
            ("in_transit", shipped_date, 1),
            ("in_transit", closed_date, -1),
        )
    )
    calendar_date = F.date_add(F.lit(days[0]), F.col("id").cast("int"))
    calendar = orders.sparkSession.range(len(days), numPartitions=1).select(
        _explode_backlog_deltas(
            ("waiting", calendar_date, 0), ("in_transit", calendar_date, 0)
        )
    )

    cumulative_window = Window.partitionBy("stage").orderBy("backlog_date")
    return (
        deltas.unionByName(calendar)
        .filter(F.col("day") <= days[-1])
        .groupBy("stage", F.greatest("day", F.lit(days[0])).alias("backlog_date"))
        .agg(F.sum("change").alias("change"))
        .withColumn("orders", F.sum("change").over(cumulative_window))
        .groupBy("backlog_date")
        .pivot("stage", ["waiting", "in_transit"])
        .sum("orders")
    )


def open_order_backlog(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    first_day: DateLike | None = None,
) -> DataFrame:
    """Reconstruct how many orders were waiting or in transit on each day up to the load date.

    ``first_day`` defaults to January 1 of the year before the load date.
    """
    load = Load(spark, source, load_date)
    return backlog_by_day(
        load.orders, first_day or date(load.date.year - 1, 1, 1), load.date
    )


def _explode_backlog_deltas(*deltas: tuple[str, Column, int]) -> Column:
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(stage).alias("stage"),
                    day.alias("day"),
                    F.lit(delta).alias("change"),
                )
                for stage, day, delta in deltas
            )
        )
    )
