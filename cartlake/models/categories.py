"""Predict missing product categories from size, weight and listing features.

The features are roughly log-normal within a category, so Gaussian naive Bayes fits the
log-transformed values well and trains in a single aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.models.training import fit_and_reload, positive_log
from cartlake.operators.rows import filter_unique_keys
from cartlake.schemas import PRODUCT_MEASURES
from cartlake.sources.loads import Load
from cartlake.sources.scratch import materialize

# Products whose ID ends in one of these suffixes are held out for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")
# The model stores a label and statistics per category. Higher cardinality indicates free text.
MAX_CATEGORIES = 100_000


def build_category_features(products: DataFrame) -> DataFrame:
    """Return the split (``case_role``) and log features for products whose ID occurs once."""
    split = (
        F.when(F.col("product_category_name").isNull(), "missing")
        .when(F.substring("product_id", -1, 1).isin(*HOLDOUT_SUFFIXES), "holdout")
        .otherwise("training")
    )
    return filter_unique_keys(products, ["product_id"]).select(
        "product_id",
        split.alias("case_role"),
        "product_category_name",
        *(positive_log(name).alias(name) for name in PRODUCT_MEASURES),
    )


def train(train_df: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit and save a model that adds ``predicted_category``. Null features are mean-imputed."""
    n_categories, *means = train_df.agg(
        F.approx_count_distinct("product_category_name"),
        *(F.zeroifnull(F.avg(name)) for name in PRODUCT_MEASURES),
    ).first()
    if n_categories > MAX_CATEGORIES:
        raise ValueError(f"about {n_categories} categories are too many to tell apart")
    imputed = {
        f"filled_{name}": f"coalesce({name}, {mean!r}D)"
        for name, mean in zip(PRODUCT_MEASURES, means, strict=True)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in imputed.items())
    indexer = StringIndexer(inputCol="product_category_name", outputCol="label").fit(
        train_df
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(imputed), outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return fit_and_reload(
        Pipeline(stages=stages), indexer.transform(train_df), model_path
    )


def product_category_model(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Predict categories for uncategorised products and, for evaluation, the holdout set."""
    features_df = materialize(
        build_category_features(Load(spark, source, load_date).products)
    )
    is_training = F.col("case_role") == "training"
    train_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        scored = scoring_df.withColumn("predicted_category", F.lit(None).cast("string"))
    else:
        scored = train(train_df, model_path).transform(scoring_df)
    return scored.select(
        "product_id", "case_role", "product_category_name", "predicted_category"
    )
