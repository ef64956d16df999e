import pytest

from cartlake.functions.nested import flatten
from cartlake.schemas import FEED_SCHEMA


def test_flatten_prefixes_leaf_with_immediate_parent_only(spark):
    assert flatten(spark.createDataFrame([], FEED_SCHEMA)).columns == [
        prefix + leaf
        for prefix in ("", "grupo_", "divisao_", "secao_")
        for leaf in ("id", "descricao", "observacoes")
    ]


def test_flatten_propagates_null_structs_and_preserves_other_columns(spark):
    df = spark.createDataFrame(
        [((1, (2,)), [3]), ((1, None), []), (None, None)],
        "a struct<x:int, b:struct<y:int>>, `odd.name` array<int>",
    )
    flat_df = flatten(df)
    assert flat_df.columns == ["a_x", "b_y", "odd.name"]
    assert flat_df.collect() == [(1, 2, [3]), (1, None, []), (None, None, None)]


def test_flatten_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="a_x"):
        flatten(spark.createDataFrame([], "A_x int, a struct<x:int>"))
