"""Shared filters, joins and aggregations for delivered order lines.

A *line* is a delivered order row joined to an item row. Inputs are not cleaned: strings are
compared exactly, null join keys never match, and duplicate keys fan out. Most reports only need
aggregates over lines, so duplicates are tracked as row weights instead of being expanded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.values import amount
from cartlake.operators.joins import (
    SkewedKeys,
    lookup,
    sample_skew_concurrently,
    skew_join,
)
from cartlake.operators.weights import (
    WEIGHT_COLUMN,
    join_dimension,
    row_weight,
    aggregate_weights,
)
from cartlake.sources.loads import Load

DELIVERED = "delivered"

_AMOUNT_COLUMNS = {"revenue": "price", "freight": "freight_value"}


def is_delivered() -> Column:
    """Return whether the status is exactly ``delivered``. A null status yields false."""
    return F.col("order_status").eqNullSafe(DELIVERED)


def filter_delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status") == DELIVERED)


def load_columns(df: DataFrame) -> list[str]:
    """Return ``["load_date"]`` if the column exists, to keep loads separate; otherwise ``[]``."""
    return ["load_date"] if "load_date" in df.columns else []


def join_keys(df: DataFrame, key: str) -> list[str]:
    return [*load_columns(df), key]


def with_customer_state(
    orders: DataFrame, customers: DataFrame, *, hot: SkewedKeys | None = None
) -> DataFrame:
    return join_dimension(
        orders, customers, join_keys(orders, "customer_id"), "customer_state", hot=hot
    )


def select_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_category_name")


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    return join_dimension(
        items, products, join_keys(items, "product_id"), "product_category_name"
    )


def aggregate_order_lines(
    orders: DataFrame,
    items: DataFrame,
    order_columns: Sequence[str],
    item_attribute: DataFrame | None = None,
    keep_empty_orders: bool = True,
) -> DataFrame:
    """Aggregate the lines of ``orders`` and ``items`` by low-cardinality attributes.

    Args:
        order_columns: The columns of ``orders`` to group by.
        item_attribute: A two-column dimension: a join key for items and an attribute to group by.
        keep_empty_orders: Whether to include orders that have no items.

    Returns:
        One row per group with unrounded ``revenue`` and ``freight`` (null without amounts), and
        counts of lines with an item (``item_count``) and with a non-null price string
        (``items_sold``). Measures that the caller does not select are never computed.
    """
    keys = join_keys(orders, "order_id")
    lines, item_columns = items, []
    if item_attribute is not None:
        dimension_key, *item_columns = item_attribute.columns
        item_skew = SkewedKeys(items, [dimension_key], keys)
        lines = join_dimension(
            items, item_attribute, [dimension_key], *item_columns, hot=item_skew
        )

    weight = row_weight(lines)
    amounts = {
        name: amount(column) * weight
        for name, column in _AMOUNT_COLUMNS.items()
        if column in items.columns
    }
    counts = {
        "item_count": weight,
        "items_sold": F.when(F.col("price").isNotNull(), weight),
    }
    lines = lines.withColumns(amounts | counts)
    # Orders are always pre-aggregated to avoid fan-out when both sides have duplicates. For items,
    # pre-aggregation is free when grouping by order alone; otherwise it only helps skewed orders.
    if not item_columns or item_skew.of(keys) is not None:
        sums = [F.sum(name).alias(name) for name in amounts | counts]
        lines = lines.groupBy(*keys, *item_columns).agg(*sums)
    return (
        aggregate_weights(orders, *keys, *order_columns)
        .join(lines.drop(WEIGHT_COLUMN), keys, "left" if keep_empty_orders else "inner")
        .groupBy(*load_columns(orders), *order_columns, *item_columns)
        .agg(
            *(
                F.try_sum(F.col(name) * F.col(WEIGHT_COLUMN)).alias(name)
                for name in amounts
            ),
            *(
                F.zeroifnull(F.sum(F.col(name) * F.col(WEIGHT_COLUMN))).alias(name)
                for name in counts
            ),
        )
    )


def filter_delivered_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return items whose order has a delivered row, without fan-out from duplicate orders."""
    keys = join_keys(items, "order_id")
    return lookup(
        items, filter_delivered(orders).select(*keys).distinct(), keys, "inner"
    )


def build_sales_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per line with price, category and state, using nulls where unmatched.

    Customer states are joined to orders and categories to items before the final join, so the
    wide output rows are never shuffled.
    """
    orders = filter_delivered(orders).select("order_id", "customer_id")
    items = items.select(
        "order_id", "order_item_id", "product_id", amount("price").alias("price")
    )
    customers = customers.select("customer_id", "customer_state")
    products = select_categories(products)
    order_keys = ["order_id"]
    customer_keys = ["customer_id"]
    product_keys = ["product_id"]
    order_skew, item_skew, customer_skew, product_skew = sample_skew_concurrently(
        (orders, customer_keys, order_keys),
        (items, product_keys, order_keys),
        (customers, customer_keys),
        (products, product_keys),
    )
    orders_with_state = skew_join(
        orders, customers, customer_keys, hot=(order_skew, customer_skew)
    )
    items_with_category = skew_join(
        items, products, product_keys, hot=(item_skew, product_skew)
    )
    return skew_join(
        orders_with_state, items_with_category, order_keys, hot=(order_skew, item_skew)
    ).select(
        "order_id",
        "customer_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        "customer_state",
        "price",
    )


def delivered_sales_lines(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the item-level fact table behind the sales reports."""
    load = Load(spark, source, load_date)
    return build_sales_lines(load.orders, load.items, load.products, load.customers)
