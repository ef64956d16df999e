"""Rank products by revenue from delivered orders. Ties are broken by product ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import sum_money
from cartlake.functions.values import amount
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import running_sums, top_k
from cartlake.operators.weights import WEIGHT_COLUMN, aggregate_weights
from cartlake.reports.lines import (
    filter_delivered,
    filter_delivered_items,
    with_customer_state,
)
from cartlake.sources.loads import Load


def bestsellers_by_state(
    orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue in each customer state."""
    order_states_df = aggregate_weights(
        with_customer_state(filter_delivered(orders), customers),
        "order_id",
        "customer_state",
    )
    priced_df = items.filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    totals_df = (
        lookup(priced_df, order_states_df, ["order_id"], "inner")
        .groupBy("customer_state", "product_id")
        .agg(
            sum_money(amount("price") * F.col(WEIGHT_COLUMN)).alias("sales_total"),
            F.sum(WEIGHT_COLUMN).alias("items_sold"),
        )
        .filter(F.col("sales_total").isNotNull())
    )
    return top_k(
        totals_df, ["customer_state"], _revenue_sort_order(), k, rank="sales_rank"
    ).select("customer_state", "sales_rank", "product_id", "sales_total", "items_sold")


def top_products_per_state(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the ten best-selling products in each customer state."""
    load = Load(spark, source, load_date)
    return bestsellers_by_state(load.orders, load.items, load.customers)


def cumulative_revenue_shares(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the rank and cumulative revenue share of each product with positive revenue."""
    totals_df = (
        filter_delivered_items(orders, items.filter(F.col("product_id").isNotNull()))
        .groupBy("product_id")
        .agg(sum_money(amount("price")).alias("sales_total"))
        .filter(F.col("sales_total") > 0)
    )
    measures = {"sales_rank": F.lit(1), "revenue": F.col("sales_total")}
    cumulative_share = F.col("revenue").cast("double") / F.col("revenue_total").cast(
        "double"
    )
    return running_sums(totals_df, [], _revenue_sort_order(), measures).select(
        "product_id",
        "sales_total",
        "sales_rank",
        cumulative_share.alias("cumulative_share"),
    )


def product_revenue_concentration(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Rank products by revenue to measure revenue concentration (Pareto analysis)."""
    load = Load(spark, source, load_date)
    return cumulative_revenue_shares(load.orders, load.items)


def _revenue_sort_order() -> list[Column]:
    return [F.desc("sales_total"), F.asc("product_id")]
