"""Dictionary-encode long IDs as integers to reduce the cost of repeated shuffles.

A *codebook* is a lookup table with ``value`` and ``code`` columns and one row per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup
from cartlake.operators.ranking import running_sums
from cartlake.sources.scratch import materialize


def build_codebook(values: DataFrame) -> DataFrame:
    """Build a codebook from a single column of distinct values, without a shuffle."""
    return materialize(
        values.toDF("value").withColumn("code", F.monotonically_increasing_id())
    )


def build_ordered_codebook(values: DataFrame) -> DataFrame:
    """Build an order-preserving codebook from a single column of distinct values."""
    ranked = running_sums(values.toDF("value"), [], ["value"], {"code": F.lit(1)})
    return materialize(ranked.select("value", "code"))


def encode(df: DataFrame, column: str, codebook: DataFrame) -> DataFrame:
    """Replace the values in ``column`` with their codes, dropping unmatched rows."""
    return _map_column_values(df, column, codebook.select("value", "code"), "inner")


def decode(df: DataFrame, column: str, codebook: DataFrame) -> DataFrame:
    """Replace the codes in ``column`` with their values, preserving nulls."""
    return _map_column_values(df, column, codebook.select("code", "value"), "left")


def _map_column_values(
    df: DataFrame, column: str, mapping: DataFrame, how: str
) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_translated"), [column], how)
    return joined.withColumn(column, F.col("_translated")).select(*df.columns)
