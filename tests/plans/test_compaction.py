from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlake.plans import compaction
from cartlake.plans.compaction import compact_with_audit, compact
from cartlake.plans.jobs import run_job
from tests.support import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    to_multiset,
    files_under,
    settings,
    traffic,
)


@pytest.fixture
def table(lake):
    """Write two date partitions of 16 files each, including duplicate and all-null rows."""
    df = lake.spark.range(8000, numPartitions=16)
    for load_date in (DAY, DAY_AFTER):
        notes_df = df.selectExpr("if(id < 10, null, md5(string(id div 2))) AS note")
        lake.raw("order_items").write(notes_df, load_date)
    return lake.raw("order_items")


def file_sizes(table, load_date):
    return [
        path.stat().st_size for path in Path(table.folder(load_date)).glob("part-*")
    ]


def test_compacts_old_partitions_into_balanced_files_and_preserves_rows(table):
    expected_rows = to_multiset(table.read_all())
    newer_files = files_under(table.folder(DAY_AFTER))
    n_bytes = sum(file_sizes(table, DAY))
    target_bytes = n_bytes // 3 + 1

    report = compact_with_audit(table, DAY, target_bytes).orderBy("DAY").collect()

    assert [row[3:] for row in report] == [
        (True, 16, n_bytes, 3, 8000, 3996, 7990 * 32),
        (False, 16, n_bytes, 16, 8000, 3996, 7990 * 32),
    ]
    assert max(file_sizes(table, DAY)) < 2 * target_bytes
    assert to_multiset(table.read_all()) == expected_rows
    assert files_under(table.folder(DAY_AFTER)) == newer_files


def test_small_file_compaction_and_audit_do_not_shuffle_full_rows(lake):
    table = lake.raw("notes")
    note_expr = (
        "array_join(transform(sequence(1, 20), n -> md5(n || '-' || id)), '') AS note"
    )
    table.write(lake.spark.range(4000, numPartitions=16).selectExpr(note_expr), DAY)
    n_bytes = sum(file_sizes(table, DAY))

    with traffic(lake.spark) as io_metrics:
        (report,) = compact_with_audit(table, DAY, n_bytes // 2 + 1).collect()

    assert (report.files_after, report.row_count, report.distinct_rows) == (
        2,
        4000,
        4000,
    )
    assert io_metrics["shuffled"] < n_bytes / 10


def test_audit_scans_table_at_most_twice(table):
    with traffic(table.spark) as io_metrics:
        compact_with_audit(table, DAY).collect()

    rewritten_rows = 8000
    audited_rows = 16_000
    file_listing_rows = 100
    assert (
        io_metrics["rows_read"] <= rewritten_rows + 2 * audited_rows + file_listing_rows
    )


def test_audit_handles_nulls_duplicates_unique_rows_and_empty_partitions(lake):
    table = lake.raw("notes")
    schema = "x string, y string"
    loads = {
        DAY_BEFORE: [],
        DAY: [
            ("a", None),
            (None, "a"),
            ("", None),
            *[(None, None)] * 3,
            *[("é", "🙂")] * 2,
        ],
        DAY_AFTER: [(None, None), ("a", "b"), ("ab", "")],
    }
    for load_date, rows in loads.items():
        table.write(lake.spark.createDataFrame(rows, schema), load_date)

    report = compact_with_audit(table, DAY, schema=schema)

    assert to_multiset(
        report.select("DAY", "row_count", "distinct_rows", "char_count")
    ) == to_multiset([("21", 0, 0, 0), ("22", 8, 5, 6), ("23", 3, 3, 4)])


def test_splits_oversized_input_file(lake):
    table = lake.raw("notes")
    table.write(
        lake.spark.range(8000, numPartitions=1).selectExpr("md5(string(id)) note"), DAY
    )
    expected_rows = to_multiset(table.read_all())
    target_bytes = sum(file_sizes(table, DAY)) // 5 + 1
    compact(table, DAY, target_bytes)
    assert len(file_sizes(table, DAY)) == 5
    assert max(file_sizes(table, DAY)) < 2 * target_bytes
    assert to_multiset(table.read_all()) == expected_rows


def test_splits_oversized_merged_file(lake):
    table = lake.raw("notes")
    with settings(lake.spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        table.write(
            lake.spark.range(9000, numPartitions=3).selectExpr("md5(string(id)) note"),
            DAY,
        )
    expected_rows = to_multiset(table.read_all())
    target_bytes = sum(file_sizes(table, DAY)) * 11 // 20
    compact(table, DAY, target_bytes)
    assert len(file_sizes(table, DAY)) == 2
    assert max(file_sizes(table, DAY)) < 2 * target_bytes
    assert to_multiset(table.read_all()) == expected_rows


def test_rerunning_compaction_job_rewrites_no_files(lake, table):
    run_job(lake, "raw_compaction", DAY)
    first_run_files = files_under(table.root)
    run_job(lake, "raw_compaction", DAY)
    assert len(file_sizes(table, DAY)) == 1
    assert files_under(table.root) == first_run_files


def test_write_failure_does_not_lose_or_duplicate_rows(table, monkeypatch):
    expected_rows = to_multiset(table.read_all())

    def fail_during_write(snapshot, n_parts):
        return snapshot.select("note").filter(
            F.assert_true(F.col("note").isNotNull()).isNull()
        )

    monkeypatch.setattr(compaction, "_in_parts", fail_during_write)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        compact(table, DAY_AFTER)
    assert to_multiset(table.read_all()) == expected_rows
