"""Find frequent values using fixed-size sketches, without shuffling the raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch with m entries over n rows has a count error below this factor * n / m.
_ERROR_FACTOR = 4
# Per-task sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 256


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, share_error: float
) -> DataFrame:
    """Return ``key_column``, ``key_value`` and ``estimated_rows`` for each column's heavy hitters.

    Shares are relative to a column's non-null row count. Values with a share of at least
    ``min_share`` are always returned, and those below ``min_share - share_error`` never are.
    Estimates are accurate to within ``share_error`` times that row count.
    """
    if not 0 < share_error < min_share:
        raise ValueError("share_error must lie between 0 and min_share")
    half_error = share_error / 2
    sketch_size = F.lit(math.ceil(_ERROR_FACTOR / half_error))
    max_results = F.lit(math.ceil(1 / (min_share - share_error)))

    values = df.select(*(F.col(name).cast("string") for name in columns))
    sketches = (
        values.unpivot([], list(columns), "key_column", "key_value")
        .filter(F.col("key_value").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_column", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key_value"), sketch_size
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("key_column")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return (
        sketches.select("key_column", "rows", F.inline(estimates))
        .filter(F.col("count") >= F.col("rows") * (min_share - half_error))
        .select("key_column", "item", "count")
        .toDF("key_column", "key_value", "estimated_rows")
    )
