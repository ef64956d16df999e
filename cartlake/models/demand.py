"""Forecast weekly orders per state with a linear trend.

The trend is fitted twice: weeks with large residuals from the first fit, such as sales events, are
clipped before the second. Both fits run on data already aggregated to one row per state and week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, as_date, week_start
from cartlake.functions.values import utc_date
from cartlake.reports.lines import with_customer_state
from cartlake.sources.loads import Load

TRAINING_WEEKS = 65
HORIZON_WEEKS = 4
# Orders can arrive late in the exports, so the most recent weeks are excluded from evaluation.
SETTLING_WEEKS = 3

_MAX_DEVIATIONS = 2


def count_weekly_orders(
    orders: DataFrame, customers: DataFrame, start_date: DateLike, num_weeks: int
) -> DataFrame:
    """Count distinct orders of any status per non-null state and 0-based ``week``, zero-filled."""
    week = F.floor(
        F.datediff(utc_date("order_purchase_timestamp"), F.lit(as_date(start_date))) / 7
    )
    order_weeks = orders.select(
        "order_id", "customer_id", week.cast("int").alias("week")
    ).dropna()
    return (
        with_customer_state(
            order_weeks.filter(F.col("week").between(0, num_weeks - 1)), customers
        )
        .filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state", "week")
        .agg(F.count_distinct("order_id").alias("orders"))
        .groupBy("customer_state")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "orders"))).alias(
                "by_week"
            )
        )
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(num_weeks - 1))))
        .select(
            "customer_state",
            "week",
            F.zeroifnull(F.try_element_at("by_week", "week")).alias("actual_orders"),
        )
    )


def forecast_weeks(weekly_orders: DataFrame, training_weeks: int) -> DataFrame:
    """Return post-training weeks with ``forecast_orders``, for states with orders in training."""
    state_window = Window.partitionBy("customer_state")
    is_training = F.col("week") < training_weeks

    def fit_trend(column: str) -> Column:
        slope = F.zeroifnull(F.regr_slope(column, "week").over(state_window))
        mean_week = F.regr_avgx(column, "week").over(state_window)
        return F.avg(column).over(state_window) + slope * (F.col("week") - mean_week)

    observed, trend = F.col("known"), F.col("trend")
    margin = F.stddev_pop(observed - trend).over(state_window) * _MAX_DEVIATIONS
    clipped = F.when(
        is_training, F.least(F.greatest(observed, trend - margin), trend + margin)
    )
    return (
        weekly_orders.withColumn("known", F.when(is_training, F.col("actual_orders")))
        .withColumns(
            {
                "trend": fit_trend("known"),
                "ever_ordered": F.max(observed).over(state_window) > 0,
            }
        )
        .withColumn("calmed", clipped)
        .withColumn("forecast_orders", F.greatest(fit_trend("calmed"), F.lit(0.0)))
        .filter(F.col("ever_ordered") & ~is_training)
        .select(*weekly_orders.columns, "forecast_orders")
    )


def state_demand_forecast(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    first_monday: DateLike | None = None,
    training_weeks: int = TRAINING_WEEKS,
    horizon_weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return forecast and actual orders per state for each week of the forecast horizon.

    By default, ``first_monday`` is chosen so the horizon ends with the load's last week outside
    the late-arrival window (``SETTLING_WEEKS``).
    """
    load = Load(spark, source, load_date)
    num_weeks = training_weeks + horizon_weeks
    first_monday = first_monday or week_start(load.date, num_weeks + SETTLING_WEEKS)
    weekly_orders = count_weekly_orders(
        load.orders, load.customers, first_monday, num_weeks
    )
    week_start_date = F.date_add(F.lit(as_date(first_monday)), F.col("week") * 7)
    return forecast_weeks(weekly_orders, training_weeks).select(
        "customer_state",
        week_start_date.alias("week_start"),
        "actual_orders",
        "forecast_orders",
    )
