"""Represent duplicate rows as weights to avoid join fan-out.

The exports have no uniqueness constraints, so a regular join is quadratic in the duplicates per
key. Instead, each row carries a ``copies`` weight, and joins multiply the weights. Weighted sums
and counts equal those over the regular join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import SkewedKeys, lookup

WEIGHT_COLUMN = "copies"


def row_weight(df: DataFrame) -> Column:
    """Return the weight column, or a literal 1 if ``df`` is unweighted."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1)


def aggregate_weights(df: DataFrame, *columns: str) -> DataFrame:
    """Group ``df`` by ``columns`` and sum the row weights into ``copies``."""
    return df.groupBy(*columns).agg(F.sum(row_weight(df)).alias(WEIGHT_COLUMN))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *attributes: str,
    hot: SkewedKeys | None = None,
) -> DataFrame:
    """Left-join low-cardinality dimension ``attributes``, such as a state or a category.

    Each fact yields one row per distinct value for its key; duplicates only increase the weight.
    """
    dim_counts = aggregate_weights(dimension, *keys, *attributes).withColumnRenamed(
        WEIGHT_COLUMN, "_matches"
    )
    weight = row_weight(facts) * F.coalesce("_matches", F.lit(1))
    return (
        lookup(facts, dim_counts, keys, hot=hot)
        .withColumn(WEIGHT_COLUMN, weight)
        .drop("_matches")
    )
