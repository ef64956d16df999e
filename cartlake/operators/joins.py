"""Skew-resistant equi-joins that salt hot keys, regardless of input size or partitioning.

Adaptive query execution (AQE) does not split a skewed join if one side comes directly from an
aggregation on the join key, or if the skew is on the right side of a left join. Both are common
here, so hot keys are detected by sampling and then salted: their rows are spread across salt
values, and the matching rows on the other side are replicated for every salt.

Sampling only affects how the work is distributed. The result always equals that of a regular join,
and without hot keys the plan is a regular join too.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.nested import exact_column
from cartlake.session import run_concurrently

# Session config: the maximum number of rows per key that a single task should process.
TASK_ROWS_SETTING = "spark.cartlake.taskRows"

_DEFAULT_TASK_ROWS = 250_000
_SAMPLED_ROWS_PER_TASK = 100
# Several salts can hash to the same task, so each salt gets only a fraction of a task's row limit.
_SALTS_PER_TASK = 4
# Limits the collect and broadcast size. Any omitted key accounts for under 0.01% of the sample.
_MAX_HOT_KEYS = 10_000
_UNSALTED = 0
_LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
_SCAN_PLAN_NODES = {
    "Relation",
    "Range",
    "LocalRelation",
    "LogicalRDD",
    "Filter",
    "Project",
}


class SkewedKeys:
    """Sampled hot keys (keys with too many rows for one task) for one or more joins on a table.

    Detection takes a single scan of the key columns, regardless of the number of key lists.
    """

    def __init__(self, df: DataFrame, *key_lists: Sequence[str]) -> None:
        max_rows = int(
            df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
        estimated_tasks = F.count("*") / (fraction * max_rows)
        self._rows = df
        self._key_lists = [list(keys) for keys in key_lists]
        key_structs = [
            F.when(F.col("_list") == index, F.struct(*keys)).alias(f"_key_{index}")
            for index, keys in enumerate(key_lists)
        ]
        self._found = (
            df.sample(fraction, seed=1)
            .withColumn("_list", F.explode(F.lit(list(range(len(key_lists))))))
            .groupBy(*key_structs)
            .agg(F.ceil(estimated_tasks * _SALTS_PER_TASK).alias("ways"))
            .filter(F.col("ways") > _SALTS_PER_TASK)
            .orderBy(F.desc("ways"))
            .take(_MAX_HOT_KEYS)
        )

    def of(self, keys: Sequence[str]) -> DataFrame | None:
        """Return the hot values of ``keys`` with their salt counts (``_ways``), or ``None``."""
        index = self._key_lists.index(list(keys))
        hot_keys = [
            (*row[index], row.ways) for row in self._found if row[index] is not None
        ]
        if not hot_keys:
            return None
        schema = self._rows.select(*keys, F.lit(1).alias("_ways")).schema
        return self._rows.sparkSession.createDataFrame(hot_keys, schema)


def sample_skew_concurrently(*specs: tuple) -> list[SkewedKeys]:
    """Sample DataFrames for hot keys concurrently; each argument is ``(df, *key_lists)``."""
    return run_concurrently(
        specs[0][0].sparkSession, lambda spec: SkewedKeys(*spec), specs
    )


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], hot: Sequence[SkewedKeys]
) -> DataFrame:
    """Repartition by ``keys``, unless any of the samples contains a hot key.

    A subsequent aggregation on a superset of ``keys`` and a join on ``keys`` reuse this shuffle.
    """
    return df.repartition(*keys) if all(side.of(keys) is None for side in hot) else df


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: SkewedKeys | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` that has few rows per key.

    If ``facts`` is a plain table scan, it is sampled for hot keys. Otherwise sampling would compute
    it twice, so the join is instead structured so that AQE can split skewed partitions.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        hot: Precomputed hot keys of ``facts`` or of its source table.
    """
    _validate_join_type(how, _LOOKUP_JOIN_TYPES)
    if hot is None and not _is_scan(facts):
        return _adaptive_join(facts, dimension, keys, how)
    return _salted_join(
        facts, dimension, keys, how, (hot or SkewedKeys(facts, keys)).of(keys)
    )


def join_one_to_many(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    *,
    hot: SkewedKeys | None = None,
) -> DataFrame:
    """Left-join ``parents``, which have few rows per key, to potentially skewed ``children``.

    Pass ``hot`` to skip sampling. All of its keys must exist in ``children``.
    """
    right_hot = (hot or SkewedKeys(children, keys)).of(keys)
    return _salted_join(parents, children, keys, "left", right_hot=right_hot)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: Sequence[SkewedKeys] | None = None,
) -> DataFrame:
    """Join two DataFrames that may both have hot keys; ``how`` is ``left`` or ``inner``.

    Pass ``hot`` to skip sampling. In a left join, its right-side keys must exist in ``right``.
    """
    _validate_join_type(how, ("left", "inner"))
    hot = hot or sample_skew_concurrently((left, keys), (right, keys))
    return _salted_join(left, right, keys, how, *(side.of(keys) for side in hot))


def _validate_join_type(how: str, allowed_types: Sequence[str]) -> None:
    if how not in allowed_types:
        raise ValueError(
            f"salting would falsify a {how!r} join; use one of {allowed_types}"
        )


def _is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a table, so its row order is stable."""
    plan = df._jdf.queryExecution().analyzed().treeString()
    return set(re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)) <= _SCAN_PLAN_NODES


def _adaptive_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with an extra, redundant join key to force a dedicated shuffle on both sides.

    No upstream or downstream operator then shares the join's partitioning, so AQE can split it.
    """
    key_hash = F.hash(F.col(keys[0]).cast(left.schema[keys[0]].dataType.simpleString()))
    left = left.withColumn("_echo", key_hash)
    right = right.withColumn("_echo", key_hash)
    return left.join(right, [*keys, "_echo"], how).drop("_echo")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot: DataFrame | None = None,
    right_hot: DataFrame | None = None,
) -> DataFrame:
    right = right.dropna(subset=list(keys))
    if right_hot is not None:
        right = _add_salt(right, keys, right_hot, "_right_salt")
    salt_cols = []
    if left_hot is not None:
        salt_cols.append("_left_salt")
        left = _add_salt(left, keys, left_hot, "_left_salt")
        right = _replicate_across_salts(right, keys, left_hot, "_left_salt")
    if right_hot is None:
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)

    salt_cols.append("_right_salt")
    left = _replicate_across_salts(left, keys, right_hot, "_right_salt")
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), [*keys, *salt_cols], how
    )
    # A replicated row matches on at least one salt, so its unmatched replicas must be dropped.
    should_keep = F.col("_matched") | (F.col("_right_salt") == _UNSALTED)
    return joined.filter(should_keep).drop("_matched", *salt_cols)


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    """Assign a salt to each row of a hot key, including null hot keys."""
    salt_counts = hot.select(F.struct(*keys).alias("_hot_key"), "_ways")
    seeded = df.withColumn(salt_col, _deterministic_row_seed(df))
    joined = seeded.join(
        F.broadcast(salt_counts), F.struct(*keys) == F.col("_hot_key"), "left"
    )
    salt = F.coalesce(F.pmod(salt_col, "_ways") + 1, F.lit(_UNSALTED))
    return joined.withColumn(salt_col, salt).drop("_hot_key", "_ways")


def _deterministic_row_seed(df: DataFrame) -> Column:
    """Return a per-row seed that is stable across task retries.

    In a scan, the row position is stable and also distinguishes exact duplicates. After a shuffle,
    row order is nondeterministic, so the partition ID and column values are hashed instead.
    """
    if _is_scan(df):
        return F.hash(F.monotonically_increasing_id())
    return F.hash(F.spark_partition_id(), *map(exact_column, df.columns))


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt value of that key."""
    joined = df.join(F.broadcast(hot), list(keys), "left")
    salts = F.coalesce(F.sequence(F.lit(1), "_ways"), F.array(F.lit(_UNSALTED)))
    return joined.withColumn(salt_col, F.explode(salts)).drop("_ways")
