"""Mean selling prices of products and the price tiers derived from them.

Items are included regardless of order status. Every sold product has equal weight in the cut
points, even if it is missing from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import rounded_mean, round_to_cents
from cartlake.functions.tiers import STANDARD_TIERS, TierSpec
from cartlake.functions.values import amount
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import (
    exact_cut_points,
    exact_quantiles,
    approx_cut_points,
    approx_quantiles,
)
from cartlake.reports.lines import (
    filter_delivered,
    join_keys,
    aggregate_order_lines,
    with_category,
    with_customer_state,
)
from cartlake.sources.curated import publish
from cartlake.sources.loads import Load, read_loads
from cartlake.sources.scratch import materialize
from cartlake.sources.snapshots import add_date_partitions

RANK_ERROR = 0.01
CUT_QUANTILES = dict(
    zip(("low_cut", "high_cut"), STANDARD_TIERS.quantiles, strict=True)
)
PRICE_QUANTILES = {"p33": 0.33, "p50": 0.5, "p66": 0.66, "p95": 0.95}

# Product columns included in the published catalog. product_width_cm is excluded.
CATALOG_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
)


def mean_prices(items: DataFrame) -> DataFrame:
    """Return each product's item count, valid price count and mean price as a double."""
    priced_count = F.count(amount("price"))
    return items.groupBy(*join_keys(items, "product_id")).agg(
        F.count("*").alias("line_count"),
        priced_count.alias("priced_count"),
        F.try_divide(F.sum(amount("price")).cast("double"), priced_count).alias(
            "avg_price"
        ),
    )


def exact_mean_prices(items: DataFrame) -> DataFrame:
    """Return each product's mean price as a decimal to avoid floating-point comparison errors."""
    avg_price = rounded_mean(F.sum(amount("price")), F.count(amount("price")))
    return items.groupBy(*join_keys(items, "product_id")).agg(
        avg_price.alias("avg_price")
    )


def product_mean_price(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Compute each product's mean selling price."""
    return mean_prices(Load(spark, source, load_date).items)


def approx_price_tiers(
    items: DataFrame, tiers: TierSpec = STANDARD_TIERS, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return ``avg_price`` and ``price_category`` per sold product using approximate cut points.

    Cut points are computed before tiers are assigned, so retried tasks use the same values.
    """
    avg_prices = materialize(mean_prices(items).select("product_id", "avg_price"))
    cut_points = approx_cut_points(avg_prices, "avg_price", tiers.quantiles, rank_error)
    return avg_prices.withColumn("price_category", tiers.label("avg_price", cut_points))


def exact_tiers(items: DataFrame, tiers: TierSpec = STANDARD_TIERS) -> DataFrame:
    """Like ``approx_price_tiers``, but exact and independent of row order and partitioning."""
    avg_prices = materialize(exact_mean_prices(items))
    cut_points = exact_cut_points(avg_prices, "avg_price", tiers.quantiles)
    return avg_prices.withColumn("price_category", tiers.label("avg_price", cut_points))


def catalog_with_tiers(products: DataFrame, product_tiers: DataFrame) -> DataFrame:
    """Add the price tier to each catalog row. Unsold products get a null tier."""
    products_with_tiers = lookup(products, product_tiers, ["product_id"])
    return products_with_tiers.select(*CATALOG_COLUMNS, "price_category")


def product_price_tiers(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    target: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Publish the product catalog with a low, medium or high price tier."""
    load = Load(spark, source, load_date)
    load.protect(target, table)
    catalog = catalog_with_tiers(load.products, approx_price_tiers(load.items))
    return publish(add_date_partitions(catalog, load.date), target, file_format, table)


def product_price_tiers_exact(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the mean price and a deterministic tier for each catalog product."""
    load = Load(spark, source, load_date)
    product_ids = load.products.select("product_id").dropna().distinct()
    return product_ids.join(exact_tiers(load.items), "product_id", "left")


def cut_points_by_load(items: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Return the priced product count and approximate cut points for each ``load_date``."""
    cut_points = approx_quantiles("avg_price", list(CUT_QUANTILES.values()), rank_error)
    return (
        mean_prices(items)
        .groupBy("load_date")
        .agg(
            F.count("avg_price").alias("product_count"),
            *(
                cut_points[index].alias(name)
                for index, name in enumerate(CUT_QUANTILES)
            ),
        )
    )


def price_cuts_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute the two approximate price tier cut points for each load."""
    return cut_points_by_load(read_loads(spark, source, "order_items"))


def price_cuts_exact(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact price tier cut points for each load, for auditing the approximate ones."""
    avg_prices = materialize(
        exact_mean_prices(read_loads(spark, source, "order_items"))
    )
    cut_points = exact_quantiles(avg_prices, ["load_date"], "avg_price", CUT_QUANTILES)
    load_dates = avg_prices.select("load_date").distinct()
    return load_dates.join(cut_points, "load_date", "left").select(
        "load_date", F.zeroifnull("value_count").alias("product_count"), *CUT_QUANTILES
    )


def with_group_tiers(avg_prices: DataFrame, group_column: str) -> DataFrame:
    """Add each group's exact ``low_cut`` and ``high_cut``, and each row's resulting tier."""
    # Wrap the group key in a struct to make the join null-safe.
    avg_prices = materialize(avg_prices).withColumn("peers", F.struct(group_column))
    cut_points = exact_quantiles(avg_prices, ["peers"], "avg_price", CUT_QUANTILES)
    tier = STANDARD_TIERS.label("avg_price", [F.col(name) for name in CUT_QUANTILES])
    return (
        lookup(avg_prices, cut_points.drop("value_count"), ["peers"])
        .withColumn("price_category", tier)
        .drop("peers")
    )


def tiers_within_categories(products: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each priced product a tier within every category it belongs to."""
    product_categories = products.select(
        "product_id", "product_category_name"
    ).distinct()
    avg_prices = exact_mean_prices(items).filter(F.col("avg_price").isNotNull())
    return with_group_tiers(
        product_categories.join(avg_prices, "product_id"), "product_category_name"
    )


def category_price_tiers(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Assign price tiers within each category instead of across the whole catalog."""
    load = Load(spark, source, load_date)
    return tiers_within_categories(load.products, load.items)


def price_distribution_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the priced item count and price quantiles for each category.

    Quantile sketches do not support weights, so they would require expanding items for every
    duplicate product row. Since prices repeat, value counts are used instead, which is also exact.
    """
    prices = items.select("product_id", amount("price").alias("price"))
    return exact_quantiles(
        with_category(prices, products),
        ["product_category_name"],
        "price",
        PRICE_QUANTILES,
    ).withColumnRenamed("value_count", "price_count")


def category_price_quantiles_approx(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report the distribution of item prices in each category."""
    load = Load(spark, source, load_date)
    return price_distribution_by_category(load.items, load.products)


def revenue_by_state_and_tier(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate delivered revenue by customer state and exact product price tier."""
    return aggregate_order_lines(
        with_customer_state(filter_delivered(orders), customers),
        items,
        order_columns=["customer_state"],
        item_attribute=exact_tiers(items).select("product_id", "price_category"),
    ).select(
        "customer_state",
        "price_category",
        round_to_cents("revenue").alias("sales_total"),
    )


def sales_by_price_tier(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report each state's revenue from the low, medium and high price tiers."""
    load = Load(spark, source, load_date)
    return revenue_by_state_and_tier(load.orders, load.items, load.customers)
