"""Seller reports: sales totals, dispatch delays and trade flows between states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import sum_money, round_to_cents
from cartlake.functions.values import amount, seconds_between, utc_time
from cartlake.operators.joins import lookup
from cartlake.reports.lines import (
    filter_delivered,
    aggregate_order_lines,
    filter_delivered_items,
    with_customer_state,
)
from cartlake.sources.curated import publish
from cartlake.sources.loads import Load


def seller_totals(sellers: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, products, items, revenue and freight per seller, even with no sales."""
    unique_sellers = (
        sellers.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.min("seller_state").alias("seller_state"))
    )
    sales = (
        filter_delivered_items(orders, items)
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.count("price").alias("items_sold"),
            sum_money(amount("price")).alias("sales_total"),
            sum_money(amount("freight_value")).alias("freight_total"),
        )
    )
    count_columns = ["order_count", "product_count", "items_sold"]
    return unique_sellers.join(sales, "seller_id", "left").fillna(0, count_columns)


def seller_report(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    target: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Publish each seller's delivered revenue, freight, order count and distinct product count."""
    load = Load(spark, source, load_date)
    return publish(
        seller_totals(load.sellers, load.items, load.orders), target, file_format, table
    )


def dispatch_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each seller's dispatched item count, late item count and mean hours late.

    Each order uses its earliest valid carrier handover time. Items without a valid handover time
    or shipping deadline cannot be evaluated and are excluded.
    """
    handovers = orders.groupBy("order_id").agg(
        F.min(utc_time("order_delivered_carrier_date")).alias("handed_over")
    )
    deadline = utc_time("shipping_limit_date")
    seconds_overdue = F.col("seconds_overdue")
    return (
        lookup(
            items.filter(F.col("seller_id").isNotNull()),
            handovers,
            ["order_id"],
            "inner",
        )
        .withColumn("seconds_overdue", seconds_between(deadline, "handed_over"))
        .groupBy("seller_id")
        .agg(
            F.count(seconds_overdue).alias("dispatched_items"),
            F.count_if(seconds_overdue > 0).alias("late_items"),
            (F.avg(F.when(seconds_overdue > 0, seconds_overdue)) / 3600).alias(
                "mean_hours_late"
            ),
        )
        .filter(F.col("dispatched_items") > 0)
    )


def seller_dispatch_delays(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report how often each seller misses the shipping deadline."""
    load = Load(spark, source, load_date)
    return dispatch_delays(load.items, load.orders)


def flows_between_states(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate delivered line counts, revenue and freight by seller state and customer state."""
    return aggregate_order_lines(
        with_customer_state(filter_delivered(orders), customers),
        items,
        order_columns=["customer_state"],
        item_attribute=sellers.select("seller_id", "seller_state"),
        keep_empty_orders=False,
    ).select(
        "seller_state",
        "customer_state",
        F.col("item_count").alias("line_count"),
        round_to_cents("revenue").alias("sales_total"),
        round_to_cents("freight").alias("freight_total"),
    )


def state_trade_flows(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report sales and freight from each seller state to each customer state."""
    load = Load(spark, source, load_date)
    return flows_between_states(load.orders, load.items, load.sellers, load.customers)
