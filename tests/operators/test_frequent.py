import pytest
from pyspark.sql import functions as F

from cartlake.operators.frequent import frequent_values


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows, bucket = 1_000_000, F.col("id") % 10_000
    value = (
        F.when(bucket < 3000, "huge")
        .when(bucket < 3050, "on the threshold")
        .when(bucket < 3089, "just too rare")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(n_rows, numPartitions=12).select(
        value.alias("dense"), F.when(F.col("id") < 3, "only").alias("sparse"), "id"
    )

    result = frequent_values(df, ["dense", "sparse", "id"], 0.005, 0.001).collect()

    assert {(column, key): estimate for column, key, estimate in result} == {
        ("dense", "huge"): pytest.approx(300_000, abs=n_rows * 0.001),
        ("dense", "on the threshold"): pytest.approx(5_000, abs=n_rows * 0.001),
        ("sparse", "only"): 3,
    }


def test_error_must_be_below_frequency_threshold(spark):
    with pytest.raises(ValueError):
        frequent_values(spark.range(1), ["id"], 0.01, 0.01)
