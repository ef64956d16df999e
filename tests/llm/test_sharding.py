import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.sharding import assign_shards
from tests.llm.corpus import collect_ordered, sample_texts
from tests.support import to_multiset, get_physical_plan


def shard(df, n_shards=4, **options):
    return assign_shards(
        df, n_shards, F.col("key"), F.col("id"), F.col("size"), **options
    )


def make_records(spark, key_expr, n_rows=30_000):
    return spark.range(n_rows).select(
        "id", F.expr(key_expr).alias("key"), F.expr("id % 97 + 1 AS size")
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_sizes(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return [totals[shard_id] for shard_id in sorted(totals)]


@pytest.mark.parametrize(
    "key", ["id % 97", "xxhash64(id)", "if(id % 3 = 0, 'hot', string(id))", "0"]
)
def test_shards_are_balanced_key_ranges(spark, key):
    rows = shard(make_records(spark, key)).collect()
    assert shard_sizes(rows) == pytest.approx(
        [sum(shard_sizes(rows)) / 4] * 4, rel=0.03
    )
    rows_in_shard_order = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert rows_in_shard_order == sorted(rows, key=lambda row: (row.key, row.id))
    assert_contiguous_slots(rows)


def test_non_skewed_keys_are_not_split_across_shards(spark):
    assignments_df = (
        shard(make_records(spark, "id % 1000")).select("key", "shard").distinct()
    )
    assert assignments_df.count() == 1000


def test_hot_key_is_sorted_across_tasks_with_single_shuffle(spark, capsys):
    sharded_df = shard(make_records(spark, "0"), n_shards=1)
    plan = get_physical_plan(sharded_df, capsys)
    assert plan.count(") Exchange") == 1
    rows = sharded_df.select("slot", F.spark_partition_id().alias("task")).collect()
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 6


def test_sharding_is_independent_of_input_partitioning(spark):
    df = make_records(spark, "id % 11", 3000)
    expected, actual = (
        shard(input_df, ranges_per_shard=8) for input_df in (df, df.repartition(5))
    )
    assert to_multiset(expected) == to_multiset(actual)


def test_handles_nulls_duplicates_oversized_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, None, 0),
        *[(2, "a", 5)] * 4,
        (3, "b", 10**12),
        (4, "c", 1),
    ]
    df = spark.createDataFrame(rows, "id int, key string, size bigint")
    conflicting_df = df.withColumns(
        {name: F.lit("x") for name in ("shard", "row", "position", "task")}
    )
    sharded_df = shard(conflicting_df, n_shards=20)
    assert sharded_df.columns == [
        "id",
        "key",
        "size",
        "row",
        "position",
        "task",
        "shard",
        "slot",
    ]
    assert to_multiset(sharded_df.select("id", "key", "size")) == to_multiset(rows)
    assert_contiguous_slots(sharded_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert shard(make_records(spark, "id", 0)).collect() == []


def test_balanced_shards_on_sample(spark, sample):
    result = queries.balanced_shards(spark, sample)
    contents = [text.encode() for text in sample_texts(sample)]
    assert collect_ordered(result, "size", "text_crc32") == [
        (len(c) + 1, zlib.crc32(c)) for c in contents
    ]
    rows = result.collect()
    assert shard_sizes(rows) == pytest.approx(
        [sum(shard_sizes(rows)) / 8] * 8, rel=0.06
    )
    assert_contiguous_slots(rows)
