"""Ranks, running sums and quantiles for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.weights import WEIGHT_COLUMN, aggregate_weights
from cartlake.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running sum as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must have no ties within a group. The running sum of 1 is the row's rank.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly regardless of group size. Running sums are computed within each partition and then
    offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to keep the partitions the same for both reads.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_group": F.struct(*group_cols) if group_cols else F.lit(0),
                "_slice": F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_group",
            "_slice",
            *(
                F.coalesce(F.sum(n).over(preceding), F.lit(0)).alias(f"_{n}_offset")
                for n in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    partition_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns,
        *(
            (F.col(f"_{name}_offset") + F.sum(measure).over(partition_window)).alias(
                name
            )
            for name, measure in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in the column named by ``rank``.

    For ``k`` up to the window group limit threshold, Spark applies the limit in each task before
    the shuffle, so no task processes a whole group. A larger ``k`` falls back to ``running_sums``.
    """
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        ranked = df.withColumn(rank, row_number)
    else:
        ranked = running_sums(df, group_cols, order_by, {rank: F.lit(1)})
    return ranked.filter(F.col(rank) <= k).select(*df.columns, F.col(rank).cast("int"))


def rank_values(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank distinct values by cumulative ``copies`` for ``value_at_quantile``.

    ``rank_total`` holds the total count for the group.
    """
    return running_sums(counts, group_cols, [value_col], {"rank": F.col(WEIGHT_COLUMN)})


def value_at_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate ranked values to the one at rank ``ceil(quantile * n)``, using exact arithmetic."""
    target_rank = F.col("rank_total") * F.lit(Decimal(str(quantile)))
    return F.min(F.when(F.col("rank") >= target_rank, F.col(value_col)))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null ``value_count`` and observed value at each named quantile.

    Unlike Spark's exact percentile, this never holds all of a group's values in one buffer.
    """
    counts = aggregate_weights(
        df.filter(F.col(value_col).isNotNull()), *group_cols, value_col
    )
    return (
        rank_values(counts, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("value_count"),
            *(
                value_at_quantile(value_col, quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def exact_cut_points(df: DataFrame, value_col: str, quantiles: Sequence[float]) -> list:
    """Return exact quantiles over all rows; each is ``None`` if there are no values."""
    named_quantiles = {
        f"cut_{index}": quantile for index, quantile in enumerate(quantiles)
    }
    return list(
        exact_quantiles(df, [], value_col, named_quantiles)
        .select(*named_quantiles)
        .first()
    )


def approx_quantiles(
    value_col: str, quantiles: Sequence[float], rank_error: float
) -> Column:
    """Aggregate to an array of observed values, each within ``rank_error * n`` of its target rank.

    The sketch uses twice the requested accuracy to allow for error from merging partial sketches.
    """
    return F.percentile_approx(value_col, list(quantiles), math.ceil(2 / rank_error))


def approx_cut_points(
    df: DataFrame, value_col: str, quantiles: Sequence[float], rank_error: float
) -> list:
    """Return approximate quantiles over all rows; each is ``None`` if there are no values."""
    cut_points = df.agg(approx_quantiles(value_col, quantiles, rank_error)).first()[0]
    return cut_points or [None] * len(quantiles)
