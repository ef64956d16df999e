"""Detect per-product price outliers that distort averages and price tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.values import amount
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import exact_quantiles
from cartlake.sources.loads import Load


def find_price_outliers(
    items: DataFrame, factor: int = 5, min_price_count: int = 5
) -> DataFrame:
    """Return items priced above ``median * factor`` or below ``median / factor``.

    Uses each product's exact median. Only products with at least ``min_price_count`` prices and a
    positive median are checked.
    """
    priced_df = items.select(
        "order_id", "order_item_id", "product_id", amount("price").alias("price")
    ).dropna(subset=["product_id", "price"])
    price = F.col("price")
    median = F.col("median_price")
    medians_df = exact_quantiles(
        priced_df, ["product_id"], "price", {"median_price": 0.5}
    ).filter((F.col("value_count") >= min_price_count) & (median > 0))
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(priced_df, medians_df, ["product_id"], "inner")
        .select(*priced_df.columns, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def price_outliers(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Flag the item prices that are far from their product's median."""
    return find_price_outliers(Load(spark, source, load_date).items)
