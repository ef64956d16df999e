from cartlake.operators.rows import (
    count_duplicates,
    deduplicate_by_key,
    filter_unique_keys,
)
from tests.support import to_multiset

ROWS = [
    (None, "a", 1),
    ("x", "a", None),
    ("x", "a", 10),
    ("x", "a", 9),
    ("🏠", "b", 1),
    ("\uffff", "b", 2),
    ("x", "twice", 1),
    ("x", "twice", 1),
    (None, "once", None),
    ("x", None, 1),
]
SCHEMA = "text string, key string, number int"


def test_deduplicate_keeps_smallest_row_by_code_point_with_nulls_last(spark):
    assert to_multiset(
        deduplicate_by_key(spark.createDataFrame(ROWS, SCHEMA), ["key"])
    ) == to_multiset(
        [("x", "a", 9), ("\uffff", "b", 2), ("x", "twice", 1), (None, "once", None)]
    )


def test_filter_unique_keys_excludes_keys_with_exact_duplicates(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert filter_unique_keys(df, ["key"]).collect() == [(None, "once", None)]


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    """Spark's hash skips nulls, so rows with the same value in different columns can collide."""
    rows = [(1, "a", None), (1, None, "a"), (1, "A", None), *[(1, None, None)] * 3]
    df = spark.createDataFrame(
        [*rows, *[(2, "a", None)] * 2], "day int, x string, y string"
    )
    tagged_df = df.selectExpr("*", "map('from', day) AS tags")
    assert dict(count_duplicates(tagged_df, ["day"]).collect()) == {1: 2, 2: 1}
