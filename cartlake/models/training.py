"""Shared helpers for bounded-size feature encoding and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import TargetEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.values import as_column
from cartlake.sources.scratch import scratch_path

# Hashing text features into a fixed number of buckets bounds model size, even on dirty data.
_NUM_HASH_BUCKETS = 1 << 16


def hash_encode(column: Column | str) -> Column:
    """Hash a string column to a bucket index, ignoring case and surrounding spaces."""
    return F.pmod(
        F.xxhash64(F.upper(F.trim(as_column(column)))), F.lit(_NUM_HASH_BUCKETS)
    ).cast("double")


def positive_log(value: Column | str) -> Column:
    """Return the natural log of ``value`` if it is positive, otherwise null."""
    value = as_column(value).cast("double")
    return F.when(value > 0, F.log(value))


def build_target_encoder(
    columns: Sequence[str], label: str, smoothing: float
) -> TargetEncoder:
    """Build a target encoder that adds ``<column>_mean``, the mean training label per category.

    Rare categories are shrunk towards the global mean, which is weighted as ``smoothing`` extra
    rows. Unseen categories get the global mean.
    """
    return TargetEncoder(
        inputCols=list(columns),
        outputCols=[f"{name}_mean" for name in columns],
        labelCol=label,
        targetType="continuous",
        handleInvalid="keep",
        smoothing=smoothing,
    )


def fit_and_reload(
    pipeline: Pipeline, train_df: DataFrame, model_path: str | None
) -> PipelineModel:
    """Fit, save and reload a model, so that scoring always uses the persisted version.

    Saved models are never overwritten: ``model_path`` must not already exist.
    """
    model_path = model_path or scratch_path(train_df.sparkSession, "model")
    pipeline.fit(train_df).save(model_path)
    return PipelineModel.load(model_path)
