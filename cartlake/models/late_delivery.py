"""Predict at purchase time whether an order will miss its estimated delivery date.

Orders are late when the promised lead time is too short for the destination. The model first
target-encodes state and postal region by delivery time, which needs far fewer orders than learning
from the rare late labels alone. A logistic regression then combines these encodings with the
promised lead time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, as_date, month_start
from cartlake.functions.values import seconds_between, utc_date, utc_time
from cartlake.models.training import hash_encode, fit_and_reload, build_target_encoder
from cartlake.operators.joins import lookup
from cartlake.operators.rows import deduplicate_by_key, filter_unique_keys
from cartlake.reports.logistics import SECONDS_PER_DAY, is_late
from cartlake.sources.loads import Load
from cartlake.sources.scratch import materialize

# By default, the load month and this many preceding months are held out from training.
HOLDOUT_MONTHS = 3

# Durations are clipped to this range so that a mistyped year cannot dominate the fit.
_SHORTEST_DAYS, _LONGEST_DAYS = 1.0, 365.0
_LOCATION_COLUMNS = ("state", "postal_region")


def build_delivery_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build features for orders whose ID occurs once. Labels are null until delivery."""
    addresses = deduplicate_by_key(
        customers.select("customer_id", "customer_state", "customer_zip_code_prefix"),
        ["customer_id"],
    )
    purchased_at = utc_time("order_purchase_timestamp")
    deadline = F.date_add(utc_date("order_estimated_delivery_date"), 1).cast(
        "timestamp_ntz"
    )
    delivered_at = utc_time("order_delivered_customer_date")
    valid_orders = filter_unique_keys(orders, ["order_id"]).filter(
        purchased_at.isNotNull() & deadline.isNotNull()
    )
    return lookup(valid_orders, addresses, ["customer_id"]).select(
        "order_id",
        purchased_at.cast("date").alias("purchase_date"),
        hash_encode("customer_state").alias("state"),
        hash_encode(F.substring("customer_zip_code_prefix", 1, 2)).alias(
            "postal_region"
        ),
        _log_days(purchased_at, deadline).alias("log_days_promised"),
        _log_days(purchased_at, delivered_at).alias("log_days_taken"),
        is_late().alias("is_late"),
    )


def train(train_df: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit and save the model. Training rows must be delivered orders."""
    feature_columns = [
        "log_days_promised",
        *(f"{name}_mean" for name in _LOCATION_COLUMNS),
    ]
    stages = [
        build_target_encoder(_LOCATION_COLUMNS, "log_days_taken", smoothing=2.0),
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(family="binomial", regParam=1e-4, maxIter=50, tol=1e-7),
    ]
    labelled = train_df.withColumn("label", F.col("is_late").cast("double"))
    return fit_and_reload(Pipeline(stages=stages), labelled, model_path)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a ``late_probability`` column for both delivered and undelivered orders."""
    probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
    return model.transform(features_df).select(*features_df.columns, probability)


def late_delivery_model(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    model_path: str | None = None,
    train_before: DateLike | None = None,
) -> DataFrame:
    """Train on purchases before the cutoff and return probabilities and labels for the holdout.

    If the training set is empty, every probability is 0.5.
    """
    load = Load(spark, source, load_date)
    features_df = materialize(
        build_delivery_features(load.orders, load.customers).dropna(subset=["is_late"])
    )
    train_before = train_before or month_start(load.date, HOLDOUT_MONTHS)
    is_training = F.col("purchase_date") < as_date(train_before)
    train_df = features_df.filter(is_training)
    holdout_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        scored = holdout_df.withColumn("late_probability", F.lit(0.5))
    else:
        scored = score(train(train_df, model_path), holdout_df)
    return scored.select("order_id", "is_late", "late_probability")


def _log_days(start: Column, end: Column) -> Column:
    days = seconds_between(start, end) / SECONDS_PER_DAY
    clipped = F.least(F.greatest(days, F.lit(_SHORTEST_DAYS)), F.lit(_LONGEST_DAYS))
    return F.when(end.isNotNull(), F.log(clipped))
