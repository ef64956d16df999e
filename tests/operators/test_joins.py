import random

import pytest
from pyspark.sql import functions as F

from cartlake.operators.joins import (
    TASK_ROWS_SETTING,
    SkewedKeys,
    join_one_to_many,
    lookup,
    skew_join,
)
from cartlake.operators.weights import join_dimension, aggregate_weights
from cartlake.sources.scratch import materialize
from tests.support import to_multiset, get_physical_plan, settings

KEYS = ["day", "key"]


def make_keyed_df(spark, value_col, key_values, n_rows, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice([1, 2]), rng.choice(key_values), rng.randrange(4))
        for _ in range(n_rows)
    ]
    return spark.createDataFrame(rows, f"day int, key string, {value_col} int")


@pytest.fixture(scope="module")
def left(spark):
    return make_keyed_df(
        spark,
        "x",
        [*["both", "left", "lonely", None] * 9, "right", *"abcdefgh"],
        200,
        1,
    )


@pytest.fixture(scope="module")
def right(spark):
    return make_keyed_df(
        spark,
        "y",
        [*["both", "right", "unasked", None] * 9, "left", *"efghijkl"],
        200,
        2,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(left, right, how, as_if_large):
    right = right.distinct()
    salted_df = lookup(left, right, KEYS, how)
    expected_df = left.join(right, KEYS, how)
    assert salted_df.columns == expected_df.columns
    assert to_multiset(salted_df) == to_multiset(expected_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_salted_on_both_sides_matches_unsalted_join(left, right, how, as_if_large):
    salted_df = skew_join(left, right, KEYS, how)
    expected_df = left.join(right, KEYS, how)
    assert salted_df.columns == expected_df.columns
    assert to_multiset(salted_df) == to_multiset(expected_df)


def test_dimension_join_weights_match_regular_join_row_counts(left, right, as_if_large):
    weights_df = aggregate_weights(join_dimension(left, right, KEYS, "y"), "x", "y")
    assert to_multiset(weights_df) == to_multiset(
        left.join(right, KEYS, "left").groupBy("x", "y").count()
    )


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_duplicates_in_one_small_file_are_spread_across_partitions(
    spark, hot_key, hot_side, as_if_large
):
    n_rows = 60_000
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = materialize(
        spark.range(n_rows, numPartitions=1).select(key.alias("key"))
    )
    uniform_df = spark.range(n_rows).toDF("key")
    with settings(
        spark, {TASK_ROWS_SETTING: "300", "spark.sql.shuffle.partitions": "16"}
    ):
        if hot_side == "left":
            joined_df = lookup(skewed_df, uniform_df, ["key"])
        else:
            joined_df = join_one_to_many(uniform_df, skewed_df, ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_skips_salting_without_hot_keys(spark, as_if_large, capsys):
    uniform_df = spark.range(100).toDF("key")
    assert SkewedKeys(uniform_df, ["key"]).of(["key"]) is None
    assert "salt" not in get_physical_plan(
        skew_join(uniform_df, uniform_df, ["key"]), capsys
    )


def test_derived_facts_use_aqe_skew_join_instead_of_sampling(
    spark, as_if_large, capsys
):
    keyed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    facts_df = keyed_df.distinct().repartition(16)
    totals_df = keyed_df.groupBy("key").count()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_partition_conf):
        joined_df = (
            lookup(facts_df, totals_df, ["key"])
            .groupBy("key")
            .agg(F.sum("count"), F.max("id"))
        )
        assert (0, 20_000**2, 59_997) in joined_df.collect()
    plan = get_physical_plan(joined_df, capsys)
    assert "skew=true" in plan and "salt" not in plan


@pytest.mark.parametrize("join", [lookup, skew_join])
def test_rejects_join_type_incompatible_with_salting(left, right, join):
    with pytest.raises(ValueError, match="full"):
        join(left, right, KEYS, "full")
