import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cartlake.operators.ranking import (
    exact_cut_points,
    exact_quantiles,
    running_sums,
    approx_cut_points,
    top_k,
)
from cartlake.sources.scratch import materialize
from tests.support import to_multiset, get_physical_plan, settings

GROUPS = ["big", "big", "big", "big", None, "a", "b"]
ROWS = [(GROUPS[n % 7], n, random.Random(n).randint(-3, 30)) for n in range(300)]
ROWS.append(("one", 300, 5))


@pytest.fixture(params=["small", "sliced"])
def rows(request, spark):
    if request.param == "sliced":
        request.getfixturevalue("as_if_large")
    return materialize(spark.createDataFrame(ROWS, "team string, n int, value int"))


def expected_ranking(team):
    return sorted(
        (row for row in ROWS if row[0] == team), key=lambda row: (-row[2], row[1])
    )


def test_running_sums_within_groups(rows):
    result = running_sums(
        rows, ["team"], [F.desc("value"), "n"], {"sum": F.col("value")}
    )
    expected = []
    for team in {row[0] for row in ROWS}:
        sums = list(accumulate(row[2] for row in expected_ranking(team)))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(expected_ranking(team), sums)
        ]
    assert to_multiset(result) == to_multiset(expected)


def test_global_rank_avoids_single_partition(spark, as_if_large, capsys):
    ranked_df = running_sums(spark.range(9000), [], [F.desc("id")], {"rank": F.lit(1)})
    assert "SinglePartition" not in get_physical_plan(ranked_df, capsys)
    assert ranked_df.filter(F.col("rank") + F.col("id") != 9000).isEmpty()


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_below_and_above_window_group_limit_threshold(spark, rows, threshold):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        result = to_multiset(top_k(rows, ["team"], [F.desc("value"), "n"], 3, "place"))
    teams = {row[0] for row in ROWS}
    assert result == to_multiset(
        (*row, rank)
        for team in teams
        for rank, row in enumerate(expected_ranking(team)[:3], start=1)
    )


def test_exact_quantiles_use_nearest_rank_method(rows):
    quantiles = {"a": 0.07, "b": 0.33, "c": 0.5, "d": 1.0}
    expected = []
    for team in {row[0] for row in ROWS}:
        values = sorted(row[2] for row in expected_ranking(team))
        ranks = [math.ceil(Fraction(str(q)) * len(values)) for q in quantiles.values()]
        expected.append((team, len(values), *(values[rank - 1] for rank in ranks)))
    assert to_multiset(
        exact_quantiles(rows, ["team"], "value", quantiles)
    ) == to_multiset(expected)


def test_ranks_are_unaffected_by_floating_point_error(spark):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    assert exact_cut_points(spark.range(1, 101), "id", [0.07, 0.33, 0.66]) == [
        7,
        33,
        66,
    ]


def test_exact_cut_points_respect_row_weights(spark):
    df = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 10), (None, 50)], "value int, copies bigint"
    )
    assert exact_cut_points(df, "value", [0.1, 0.5]) == [2, 3]


def test_approx_cut_points_stay_within_rank_error_across_many_partitions(spark):
    permuted_df = spark.range(200_000, numPartitions=100).withColumn(
        "v", F.col("id") * 7919 % 200_000
    )
    cut_points = approx_cut_points(permuted_df, "v", [0.33, 0.66], 0.01)
    assert cut_points == pytest.approx([66_000, 132_000], abs=2000)


def test_cut_points_are_none_for_all_null_column(spark):
    nulls_df = spark.range(3).select(F.lit(None).cast("double").alias("v"))
    assert exact_cut_points(nulls_df, "v", [0.3, 0.6]) == [None, None]
    assert approx_cut_points(nulls_df, "v", [0.3, 0.6], 0.01) == [None, None]
