import pytest

from cartlake.llm.row_masks import AddressedRows
from tests.support import to_multiset, get_physical_plan, settings


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    """Write two Parquet files, each spanning several mask blocks and many row groups."""
    table_dir = str(tmp_path_factory.mktemp("masks") / "some numbers")
    spark.range(0, 160_000, 1, 2).write.option("parquet.block.size", 1 << 15).parquet(
        table_dir
    )
    return table_dir


def filter_with_mask(df, condition, **options):
    table = AddressedRows(df)
    return table.keep(table.rows.filter(condition).select(table.address), **options)


@pytest.mark.parametrize(
    "condition", ["id % 7 = 0 AND id < 100000", "id IN (0, 32767, 32768)"]
)
def test_mask_matches_filter_regardless_of_file_splits(spark, numbers, condition):
    df = spark.read.parquet(numbers).filter("id != 14")
    filtered_df = filter_with_mask(df, condition, shelf_blocks=1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert to_multiset(filtered_df) == to_multiset(df.filter(condition))


def test_parquet_source_is_not_copied_or_shuffled(spark, numbers, capsys):
    df = spark.read.parquet(numbers).selectExpr("id + 1 AS id")
    filtered_df = filter_with_mask(df, "id < 0")
    assert sorted(filtered_df.inputFiles()) == sorted(df.inputFiles())
    assert "Exchange" not in get_physical_plan(filtered_df, capsys)
    assert filtered_df.collect() == []


def test_non_parquet_source_supports_arbitrary_columns(spark):
    df = spark.range(3).selectExpr(
        "id", "1 AS a", "2 AS a", "3 AS `x.y`", "NULL AS _metadata"
    )
    filtered_df = filter_with_mask(df.union(df), "id = 1")
    assert (filtered_df.dtypes, to_multiset(filtered_df)) == (
        df.dtypes,
        {(1, 1, 2, 3, None): 2},
    )
    assert filter_with_mask(df.limit(0), "true").collect() == []


def test_parquet_source_supports_column_named_metadata(spark, tmp_path):
    spark.range(3).selectExpr("id AS _metadata").write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    assert filter_with_mask(df, "_metadata = 2").collect() == [(2,)]
