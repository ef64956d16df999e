"""Size-balanced sharding using range partitioning on sampled boundaries.

Keys are sampled in proportion to record size, and quantiles of the sample split the key space into
many small ranges. Range sizes are computed over all rows, and oversized ranges are resampled and
split again. Consecutive ranges then form the shards. Tasks sort ranges, never a whole shard.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cartlake.llm.columns import record
from cartlake.sources.scratch import materialize

_SAMPLES_PER_RANGE = 12
# A range is oversized above this multiple of the target size, excluding its largest record.
_OVERSIZE_FACTOR = 2
# A shard boundary may shift by this fraction of the shard size to keep a key's rows together.
_BALANCE_TOLERANCE = 0.01
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    tie_breaker: Column,
    size: Column,
    ranges_per_shard: int = 128,
    max_range_size: int = 1 << 30,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (index in the shard), zero-based and in ``key`` order.

    A shard deviates from its target size by at most the largest record plus a few ranges. Rows with
    equal keys share a shard unless that would unbalance it; a skewed key is split by
    ``tie_breaker``, usually the id.

    Null keys sort first, and a null or non-positive size counts as 1. Rows with the same key and
    tie-breaker get consecutive slots in one shard. Some shards are empty if there are too few rows,
    and empty input yields empty output. Existing ``shard`` and ``slot`` columns are replaced.

    Args:
        df: The input, which must be deterministic because it is read twice.
        ranges_per_shard: Balancing granularity. About twelve keys per range are collected.
        max_range_size: Caps the target range size, since each range is sorted by a single task.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keyed_df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        record(key=key, tie=tie_breaker).alias("position"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
    )
    positions = materialize(keyed_df.drop("row"))
    boundaries, ranges = _compute_range_boundaries(
        positions, n_shards * ranges_per_shard, max_range_size
    )

    n_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        sum(stats.size for stats in ranges) // max_range_size,
    )
    assignments = dict(_assign_ranges(ranges, n_shards, n_tasks))
    lookup_json = json.dumps(
        [assignments.get(index) for index in range(len(boundaries) + 1)]
    )
    lookup = F.from_json(
        F.lit(lookup_json), "array<struct<task int, shard int, first_slot bigint>>"
    )
    range_window = Window.partitionBy("task", "shard", "first_slot").orderBy("position")
    slot = F.col("first_slot") + F.row_number().over(range_window) - 1
    return (
        keyed_df.select(
            "row",
            "position",
            F.inline(F.array(lookup[_find_range_index(keyed_df, boundaries)])),
        )
        .repartitionById(n_tasks, "task")
        .select("row.*", "shard", slot.alias("slot"))
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write ``assign_shards`` output to a new folder, partitioned by shard, and read it back."""
    sharded.write.partitionBy("shard").parquet(folder)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _compute_range_boundaries(
    positions: DataFrame, n_ranges: int, max_range_size: int
) -> tuple[set[str], list[Row]]:
    """Split oversized ranges as far as possible; return boundaries (JSON positions) and stats."""
    boundaries: set[str] = set()
    while True:
        ranged_df = positions.withColumn(
            "range", _find_range_index(positions, boundaries)
        )
        ranges = _collect_range_stats(ranged_df)
        target_size = max(
            1.0, min(sum(stats.size for stats in ranges) / n_ranges, max_range_size)
        )
        oversized = [
            r.range
            for r in ranges
            if r.size - r.largest > _OVERSIZE_FACTOR * target_size
        ]
        n_before = len(boundaries)
        if oversized:
            sample = _sample_positions(
                ranged_df.filter(F.col("range").isin(oversized)),
                target_size,
                seed=n_before,
            )
            for quantile in _weighted_quantiles(sample, target_size):
                is_skewed_key = quantile.key_start in boundaries
                boundaries.add(
                    quantile.within_key if is_skewed_key else quantile.key_start
                )
        if len(boundaries) == n_before:
            return boundaries, ranges


def _find_range_index(df: DataFrame, boundaries: set[str]) -> Column:
    """Count the boundaries at or before a row's ``position`` using binary search."""
    if not boundaries:
        return F.lit(0)
    sorted_bounds = F.sort_array(
        _array_literal(sorted(boundaries), df.schema["position"].dataType)
    )
    steps = F.lit(
        [1 << level for level in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(sorted_bounds, index + step - 1) <= F.col("position")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: Iterable[str], element_type: DataType) -> Column:
    """Build one array constant from JSON values, which is much faster than a literal per value."""
    return F.from_json(
        F.lit(f"[{','.join(values)}]"), ArrayType(element_type), _JSON_TIMESTAMP_OPTIONS
    )


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    stats_df = ranged_df.groupBy("range").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.min("position.key").alias("first_key"),
        F.max("position.key").alias("last_key"),
    )
    return sorted(stats_df.collect(), key=lambda stats: stats.range)


def _sample_positions(ranged_df: DataFrame, target_size: float, seed: int) -> list[Row]:
    """Sample positions in proportion to size; ``weight`` is the total size each one represents.

    Sampling uses a hash of the position, so it is deterministic across task retries.
    """
    interval = target_size / _SAMPLES_PER_RANGE
    uniform = F.pmod(F.xxhash64(F.lit(seed), "position"), F.lit(1 << 53)) / (1 << 53)
    return (
        ranged_df.filter(uniform * interval < F.col("size"))
        .groupBy("range", "position")
        .agg(F.sum(F.greatest("size", F.lit(interval))).alias("weight"))
        .orderBy("position")
        .select(
            "range",
            "weight",
            F.to_json(F.struct("position.key"), _JSON_TIMESTAMP_OPTIONS).alias(
                "key_start"
            ),
            F.to_json("position", _JSON_TIMESTAMP_OPTIONS).alias("within_key"),
        )
        .collect()
    )


def _weighted_quantiles(sample: Sequence[Row], target_size: float) -> Iterator[Row]:
    """Yield a sampled position after every ``target_size`` of cumulative weight within a range."""
    for _, range_sample in groupby(sample, key=lambda row: row.range):
        cumulative_weight = 0.0
        for row in range_sample:
            if cumulative_weight >= target_size:
                cumulative_weight = 0.0
                yield row
            cumulative_weight += row.weight


def _assign_ranges(
    ranges: Sequence[Row], n_shards: int, n_tasks: int
) -> Iterator[tuple[int, dict]]:
    """Yield each non-empty range's index with its task, shard and first slot."""
    size_offsets = [0, *accumulate(stats.size for stats in ranges)]
    row_offsets = [0, *accumulate(stats.n_rows for stats in ranges)]
    key_boundaries = [
        size
        for size, previous, current in zip(size_offsets[1:], ranges, ranges[1:])
        if previous.last_key != current.first_key
    ]
    shard_size = size_offsets[-1] / n_shards
    shard_starts = [0]
    for target_offset in (shard * shard_size for shard in range(1, n_shards)):
        split_offset = _find_nearest(key_boundaries, target_offset)
        if abs(split_offset - target_offset) > _BALANCE_TOLERANCE * shard_size:
            split_offset = _find_nearest(size_offsets, target_offset)
        shard_starts.append(bisect_left(size_offsets, split_offset))

    for index, stats in enumerate(ranges):
        shard = bisect_right(shard_starts, index) - 1
        task = size_offsets[index] * n_tasks // size_offsets[-1]
        first_slot = row_offsets[index] - row_offsets[shard_starts[shard]]
        yield stats.range, {"task": task, "shard": shard, "first_slot": first_slot}


def _find_nearest(sorted_values: Sequence[int], target: float) -> float:
    i = bisect_left(sorted_values, target)
    return min(
        sorted_values[max(i - 1, 0) : i + 1],
        key=lambda v: abs(v - target),
        default=math.inf,
    )
