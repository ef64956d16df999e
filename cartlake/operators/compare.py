"""Diff two versions of a table that may contain duplicate keys.

Each key maps to a set of values. Sets are compared by grouping on their elements and flagging which
version contains each one, so no set is ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OLD, _NEW, _BOTH = 1, 2, 3


def find_changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys whose set of distinct rows differs between ``old`` and ``new``."""
    return (
        _union_old_and_new(old, new, key)
        .groupBy(*old.columns)
        .agg(F.bit_or("_side").alias("_side"))
        .filter(F.col("_side") != _BOTH)
        .select(key)
        .distinct()
    )


def compare_value_sets(
    old: DataFrame, new: DataFrame, key: str, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``in_old``, ``in_new`` and the ``differing`` column groups per non-null ``key``.

    A group differs if the key's set of value combinations for its columns has changed, using
    null-safe equality. The ``differing`` array lists group names in ``column_groups`` order.
    """
    values = [
        F.array(*(F.col(name).cast("string") for name in names))
        for names in column_groups.values()
    ]
    side = F.col("_side")
    differing = [
        F.when(F.bool_or((F.col("_aspect") == position) & (side != _BOTH)), name)
        for position, name in enumerate(column_groups)
    ]
    return (
        _union_old_and_new(old, new, key)
        .select(key, side, F.posexplode(F.array(*values)).alias("_aspect", "_value"))
        .groupBy(key, "_aspect", "_value")
        .agg(F.bit_or(side).alias("_side"))
        .groupBy(key)
        .agg(
            F.bool_or(side != _NEW).alias("in_old"),
            F.bool_or(side != _OLD).alias("in_new"),
            F.array_compact(F.array(*differing)).alias("differing"),
        )
    )


def _union_old_and_new(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    tagged = old.withColumn("_side", F.lit(_OLD)).unionByName(
        new.withColumn("_side", F.lit(_NEW))
    )
    return tagged.filter(F.col(key).isNotNull())
