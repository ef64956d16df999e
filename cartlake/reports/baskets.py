"""Market basket analysis. A basket is the set of products in an order, regardless of its status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.operators.components import connected_components
from cartlake.operators.pairs import repeated_pairs, stand_ins, twin_items
from cartlake.sources.loads import Load
from cartlake.sources.scratch import materialize

FAMILY_MIN_SHARE = 0.05


def product_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets.

    A ``lift`` above 1 means the pair co-occurs more often than expected by chance.
    """
    baskets_df = _select_basket_items(items)
    basket_count = baskets_df.select("order_id").distinct().count()
    pairs_df = repeated_pairs(baskets_df).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs_df.withColumn(
        "lift", F.col("pair_orders") * float(basket_count) / lift_denominator
    )


def products_bought_together(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Find co-purchased product pairs and compute their lift."""
    return product_pairs(Load(spark, source, load_date).items)


def product_families(
    items: DataFrame, min_share: float = FAMILY_MIN_SHARE
) -> DataFrame:
    """Group products into families (connected components) identified by their smallest product ID.

    Two products share an edge if they co-occur in at least two baskets and in at least ``min_share``
    of each product's baskets. This threshold stops a bestseller from connecting unrelated products.
    Products with identical basket sets are linked to one representative, and only the
    representative is used for pair generation.
    """
    baskets_df = materialize(_select_basket_items(items).distinct())
    equivalent_items_df = twin_items(baskets_df)
    pairs_df = repeated_pairs(stand_ins(baskets_df, equivalent_items_df), min_share)
    edges_df = pairs_df.select("item_a", "item_b").union(equivalent_items_df)
    components_df = connected_components(
        baskets_df.select("product_id").distinct(), edges_df
    )
    return components_df.toDF("product_id", "family_id", "family_size")


def copurchase_groups(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Group products into families that are regularly bought together."""
    return product_families(Load(spark, source, load_date).items)


def _select_basket_items(items: DataFrame) -> DataFrame:
    return items.select("order_id", "product_id").dropna()
