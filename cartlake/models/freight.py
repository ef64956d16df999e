"""Predict freight cost per order item from product and route features.

Tariffs multiply a weight-based charge by a route factor, so the model is a linear regression on
log freight. This also limits the influence of mistyped amounts, and it trains in a single pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, as_date, month_start
from cartlake.functions.values import amount, utc_date, whole_number
from cartlake.models.training import (
    hash_encode,
    fit_and_reload,
    build_target_encoder,
    positive_log,
)
from cartlake.operators.joins import lookup
from cartlake.operators.rows import deduplicate_by_key, filter_unique_keys
from cartlake.sources.loads import Load
from cartlake.sources.scratch import materialize

# By default, the load month and this many preceding months are held out from training.
HOLDOUT_MONTHS = 2

_LOCATION_COLUMNS = ("origin", "destination")
_NUMERIC_COLUMNS = ("weight", "volume", "price", "postal_distance")
_FEATURES = (
    *(f"{prefix}_{name}" for name in _NUMERIC_COLUMNS for prefix in ("log", "unknown")),
    "log_weight_squared",
    "same_state",
)
# Keeps predictions finite for extreme inputs: e^40 is close to the largest representable amount.
_MAX_LOG_FREIGHT = 40.0


def build_freight_features(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Build features for items whose key occurs once, even if lookups are missing or duplicated."""
    area = F.col("product_length_cm").cast("double") * F.col("product_height_cm")
    product_sizes = products.select(
        "product_id",
        F.col("product_weight_g").alias("weight"),
        (area * F.col("product_width_cm")).alias("volume"),
    )
    destinations = lookup(
        deduplicate_by_key(orders.select("order_id", "customer_id"), ["order_id"]),
        _build_address_lookup(customers, "customer"),
        ["customer_id"],
    )
    enriched = filter_unique_keys(items, ["order_id", "order_item_id"])
    for join_key, dimension in (
        ("order_id", destinations),
        ("product_id", deduplicate_by_key(product_sizes, ["product_id"])),
        ("seller_id", _build_address_lookup(sellers, "seller")),
    ):
        enriched = lookup(enriched, dimension, [join_key])

    log_features = {
        "weight": positive_log("weight"),
        "volume": positive_log("volume"),
        "price": positive_log(amount("price")),
        "postal_distance": F.log1p(F.abs(F.col("seller_zip") - F.col("customer_zip"))),
    }
    return enriched.select(
        "order_id",
        "order_item_id",
        amount("freight_value").alias("freight_value"),
        utc_date("shipping_limit_date").alias("shipping_date"),
        *(
            F.zeroifnull(value).alias(f"log_{name}")
            for name, value in log_features.items()
        ),
        *(
            value.isNull().alias(f"unknown_{name}")
            for name, value in log_features.items()
        ),
        (F.zeroifnull(log_features["weight"]) ** 2).alias("log_weight_squared"),
        hash_encode("seller_state").alias("origin"),
        hash_encode("customer_state").alias("destination"),
    ).withColumn("same_state", F.col("origin") == F.col("destination"))


def train(train_df: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit and save the model. Training rows must have a positive ``freight_value``."""
    feature_columns = [*_FEATURES, *(f"{name}_mean" for name in _LOCATION_COLUMNS)]
    stages = [
        build_target_encoder(_LOCATION_COLUMNS, "label", smoothing=20.0),
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-5),
    ]
    labelled = train_df.withColumn("label", positive_log("freight_value"))
    return fit_and_reload(Pipeline(stages=stages), labelled, model_path)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a ``predicted_freight`` column."""
    freight = F.exp(F.least("prediction", F.lit(_MAX_LOG_FREIGHT))).alias(
        "predicted_freight"
    )
    return model.transform(features_df).select(*features_df.columns, freight)


def freight_model(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    model_path: str | None = None,
    train_before: DateLike | None = None,
) -> DataFrame:
    """Train on shipments before the cutoff and return predicted and actual freight for the holdout.

    If the training set is empty, every prediction is zero.
    """
    load = Load(spark, source, load_date)
    features_df = build_freight_features(
        load.items, load.products, load.orders, load.customers, load.sellers
    )
    features_df = materialize(features_df.filter(F.col("freight_value") > 0))
    train_before = train_before or month_start(load.date, HOLDOUT_MONTHS)
    is_training = F.col("shipping_date") < as_date(train_before)
    train_df = features_df.filter(is_training)
    holdout_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        scored = holdout_df.withColumn("predicted_freight", F.lit(0.0))
    else:
        scored = score(train(train_df, model_path), holdout_df)
    return scored.select(
        "order_id", "order_item_id", "freight_value", "predicted_freight"
    )


def _build_address_lookup(df: DataFrame, entity: str) -> DataFrame:
    zip_prefix = (
        whole_number(f"{entity}_zip_code_prefix").cast("double").alias(f"{entity}_zip")
    )
    addresses = df.select(f"{entity}_id", f"{entity}_state", zip_prefix)
    return deduplicate_by_key(addresses, [f"{entity}_id"])
