"""Delivered revenue by customer state and product category.

Revenue is the sum of item prices, excluding freight. Rows with no matching customer, item or
product are retained and reported under a null state or category.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import sum_money, round_to_cents
from cartlake.functions.values import amount, empty_to_null
from cartlake.operators.joins import (
    SkewedKeys,
    join_one_to_many,
    lookup,
    sample_skew_concurrently,
)
from cartlake.operators.rows import deduplicate_by_key
from cartlake.reports.lines import (
    select_categories,
    filter_delivered,
    join_keys,
    aggregate_order_lines,
    load_columns,
    with_customer_state,
)
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.curated import publish
from cartlake.sources.loads import Load

# Input tables of ``revenue_by_state``, in argument order.
STATE_REPORT_TABLES = ("shop_orders", "order_items", "customers")

# Maps the consolidated report's grouping columns to their output names.
_GROUP_COLUMN_RENAMES = {
    "customer_state": "sales_state",
    "product_category_name": "sales_product_category",
}


class SalesSkewSamples(NamedTuple):
    """Skewed keys sampled from delivered orders and from customers."""

    orders: SkewedKeys
    customers: SkewedKeys


def sample_sales_skew(orders: DataFrame, customers: DataFrame) -> SalesSkewSamples:
    """Sample skewed keys once so the state and consolidated reports can share them via ``hot``."""
    order_keys = join_keys(orders, "order_id")
    customer_keys = join_keys(orders, "customer_id")
    samples = sample_skew_concurrently(
        (filter_delivered(orders), order_keys, customer_keys),
        (customers, customer_keys),
    )
    return SalesSkewSamples(*samples)


def revenue_by_state(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    *,
    hot: SalesSkewSamples | None = None,
) -> DataFrame:
    """Aggregate delivered revenue by customer state, and by ``load_date`` if present.

    Revenue is pre-aggregated before each join, first by order and then by customer. One side of
    every join therefore has unique keys, so no join outputs more rows than it reads.
    """
    order_keys = join_keys(orders, "order_id")
    customer_keys = join_keys(orders, "customer_id")
    revenue_sum = F.try_sum("revenue").alias("revenue")
    order_revenue = (
        items.withColumn("revenue", amount("price"))
        .groupBy(*order_keys)
        .agg(revenue_sum)
    )
    order_skew, customer_skew = hot or sample_skew_concurrently(
        (filter_delivered(orders), order_keys), (customers, customer_keys)
    )
    orders_with_revenue = lookup(
        filter_delivered(orders), order_revenue, order_keys, hot=order_skew
    )
    return (
        join_one_to_many(
            orders_with_revenue.groupBy(*customer_keys).agg(revenue_sum),
            customers,
            customer_keys,
            hot=customer_skew,
        )
        .groupBy(*load_columns(orders), "customer_state")
        .agg(sum_money("revenue").alias("sales_total"))
        .withColumnRenamed("customer_state", "sales_customer_state")
    )


def sales_per_state(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    target: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
    *,
    hot: SalesSkewSamples | None = None,
) -> DataFrame:
    """Publish the revenue of delivered orders by customer state."""
    load = Load(spark, source, load_date)
    load.protect(target, table)
    report = revenue_by_state(load.orders, load.items, load.customers, hot=hot)
    return publish(report, target, file_format, table)


def revenue_by_state_and_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    *,
    hot: SalesSkewSamples | None = None,
) -> DataFrame:
    """Build the consolidated report. Any non-null price counts as an item sold, even if invalid."""
    return _group_totals(orders, items, products, customers, hot).select(
        *_GROUP_COLUMN_RENAMES.values(),
        round_to_cents("revenue").alias("sales_total"),
        F.col("items_sold").alias("sales_qty_items_sold"),
    )


def sales_consolidated(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    target: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
    *,
    hot: SalesSkewSamples | None = None,
) -> DataFrame:
    """Publish delivered revenue and items sold by customer state and product category."""
    load = Load(spark, source, load_date)
    load.protect(target, table)
    report = revenue_by_state_and_category(
        load.orders, load.items, load.products, load.customers, hot=hot
    )
    return publish(report, target, file_format, table)


def revenue_with_subtotals(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the consolidated report at four grains by cubing unrounded group totals, not lines."""
    grains = F.lit(["state_category", "state", "category", "all"])
    return (
        _group_totals(orders, items, products, customers)
        .cube(*_GROUP_COLUMN_RENAMES.values())
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            sum_money("revenue").alias("sales_total"),
            F.sum("items_sold").alias("sales_qty_items_sold"),
        )
        .select(
            "grain",
            *_GROUP_COLUMN_RENAMES.values(),
            "sales_total",
            "sales_qty_items_sold",
        )
    )


def sales_subtotals(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report revenue by state and category with both subtotals and the grand total."""
    load = Load(spark, source, load_date)
    return revenue_with_subtotals(
        load.orders, load.items, load.products, load.customers
    )


def revenue_from_cleaned_tables(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the consolidated report after normalizing text and deduplicating by key.

    Only items with a valid price count as sold. Deduplication compares columns in schema order, so
    the trailing columns of orders and products cannot affect the report and are dropped first.
    """
    item_key = SHOP_TABLES["order_items"].key
    items = items.dropna(subset=item_key)
    orders = orders.select(
        "order_id", "customer_id", _normalize_text(F.lower, "order_status")
    )
    products = products.select(
        "product_id", _normalize_text(F.lower, "product_category_name")
    )
    customers = customers.withColumn(
        "customer_state", _normalize_text(F.upper, "customer_state")
    )
    orders_with_state = lookup(
        filter_delivered(deduplicate_by_key(orders, ["order_id"])),
        deduplicate_by_key(customers, ["customer_id"]),
        ["customer_id"],
    )
    items_with_category = lookup(
        deduplicate_by_key(items, item_key).select(
            "order_id", "order_item_id", "product_id", "price"
        ),
        deduplicate_by_key(products, ["product_id"]),
        ["product_id"],
    )
    return (
        join_one_to_many(
            orders_with_state,
            items_with_category,
            ["order_id"],
            hot=SkewedKeys(items, ["order_id"]),
        )
        .groupBy(*_GROUP_COLUMN_RENAMES)
        .agg(
            sum_money(amount("price")).alias("sales_total"),
            F.count(amount("price")).alias("sales_qty_items_sold"),
        )
        .withColumnsRenamed(_GROUP_COLUMN_RENAMES)
    )


def sales_deduplicated(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report revenue by state and category from normalized, deduplicated tables."""
    load = Load(spark, source, load_date)
    return revenue_from_cleaned_tables(
        load.orders, load.items, load.products, load.customers
    )


def _group_totals(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    hot: SalesSkewSamples | None = None,
) -> DataFrame:
    orders_with_state = with_customer_state(
        filter_delivered(orders), customers, hot=hot.orders if hot else None
    )
    totals = aggregate_order_lines(
        orders_with_state, items, ["customer_state"], select_categories(products)
    )
    return totals.withColumnsRenamed(_GROUP_COLUMN_RENAMES)


def _normalize_text(change_case: Callable[[str], Column], column_name: str) -> Column:
    return empty_to_null(F.trim(change_case(column_name))).alias(column_name)
