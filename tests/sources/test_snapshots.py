from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlake.sources.formats import CSV, JSON_LINES, PARQUET
from cartlake.sources.snapshots import (
    MissingSnapshotError,
    SnapshotTable,
    add_date_partitions,
    partition_date,
)
from tests.support import to_multiset, files_under, get_physical_plan

LEAP_DAY = date(2024, 2, 29)
NEXT_DAY = date(2024, 3, 1)
SCHEMA = "id bigint"

parametrize_formats = pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES, PARQUET], ids=lambda file_format: file_format.name
)


def test_date_partitions_are_zero_padded_strings(spark):
    row = add_date_partitions(spark.range(1), "2024-03-01").first()
    assert row.asDict() == {"id": 0, "YEAR": "2024", "MONTH": "03", "DAY": "01"}


@pytest.mark.parametrize("name", ["year", "Month", "DAY"])
def test_rejects_partition_column_name_collisions(spark, tmp_path, name):
    df = spark.range(1).toDF(name)
    with pytest.raises(ValueError, match=name):
        add_date_partitions(df, LEAP_DAY)
    with pytest.raises(ValueError, match=name):
        SnapshotTable(spark, str(tmp_path)).write(df, LEAP_DAY)


@parametrize_formats
def test_rerun_overwrites_only_target_partition(spark, tmp_path, file_format):
    table = SnapshotTable(spark, str(tmp_path), file_format)
    table.write(spark.range(0, 1), LEAP_DAY)
    table.write(spark.range(1, 9), NEXT_DAY)
    files_before = files_under(table.folder(LEAP_DAY))

    table.write(spark.range(9, 10), NEXT_DAY)

    assert to_multiset(table.read_all(SCHEMA)) == to_multiset(
        [(0, "2024", "02", "29"), (9, "2024", "03", "01")]
    )
    assert table.read(LEAP_DAY, SCHEMA).collect() == [(0, "2024", "02", "29")]
    assert files_under(table.folder(LEAP_DAY)) == files_before


@parametrize_formats
def test_rerun_with_empty_input_writes_empty_snapshot(spark, tmp_path, file_format):
    table = SnapshotTable(spark, str(tmp_path), file_format)
    table.write(spark.range(5), LEAP_DAY)
    table.write(spark.range(0), LEAP_DAY)
    assert table.dates() == [LEAP_DAY]
    assert table.read(LEAP_DAY, SCHEMA).collect() == []


@parametrize_formats
def test_timestamps_preserve_microsecond_precision(spark, tmp_path, file_format):
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456789)
    schema = "a timestamp, b timestamp_ntz"
    table = SnapshotTable(spark, str(tmp_path), file_format)
    table.write(spark.createDataFrame([(timestamp, timestamp)], schema), LEAP_DAY)
    assert table.read(LEAP_DAY, schema).first()[:2] == (timestamp, timestamp)


def test_write_loads_overwrites_only_input_and_expected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(1), "2023-12-31")
    table.write(spark.range(50), "2024-01-01")
    table.write(spark.range(50), LEAP_DAY)
    loads_df = spark.createDataFrame(
        [(1, LEAP_DAY), (2, NEXT_DAY)], "id bigint, load_date date"
    )

    table.write_loads(loads_df, expected=["2024-01-01"])

    assert to_multiset(table.read_all().select("id", "DAY")) == to_multiset(
        [(0, "31"), (1, "29"), (2, "01")]
    )


def test_failed_write_is_not_visible_as_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(1), LEAP_DAY)
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.write(failing_df, NEXT_DAY)

    assert Path(table.folder(NEXT_DAY)).exists()
    assert table.dates() == [LEAP_DAY]
    assert table.read_all().count() == 1
    with pytest.raises(MissingSnapshotError):
        table.read(NEXT_DAY)


@parametrize_formats
def test_failed_rerun_preserves_previous_snapshot(spark, tmp_path, file_format):
    table = SnapshotTable(spark, str(tmp_path), file_format)
    table.write(spark.range(1), LEAP_DAY)
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.write(failing_df, LEAP_DAY)
    assert table.read(LEAP_DAY, SCHEMA).collect() == [(0, "2024", "02", "29")]


def test_read_all_requires_schema_when_no_snapshots_exist(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "never written"))
    assert table.read_all(SCHEMA).columns == ["id", "YEAR", "MONTH", "DAY"]
    with pytest.raises(MissingSnapshotError):
        table.read_all()


def test_direct_parquet_read_supports_partition_pruning(spark, tmp_path, capsys):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(1), LEAP_DAY)
    table.write(spark.range(2), NEXT_DAY)

    filtered_df = spark.read.parquet(table.root).filter(partition_date() == NEXT_DAY)

    assert filtered_df.count() == 2
    assert "PartitionFilters" in get_physical_plan(filtered_df, capsys)
