"""Compact small files in the raw layer without changing the data."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartlake.dates import DateLike, as_date
from cartlake.functions.nested import exact_column
from cartlake.operators.rows import count_duplicates
from cartlake.session import run_concurrently, with_settings
from cartlake.sources.formats import UNSORTED_WRITES, FileFormat
from cartlake.sources.scratch import materialize
from cartlake.sources.snapshots import DATE_COLUMNS, SnapshotTable, partition_date

TARGET_FILE_BYTES = 128 << 20

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def compact(
    table: SnapshotTable, last_date: DateLike, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact date partitions up to ``last_date`` into files of about ``target_bytes``, if needed.

    Each partition is replaced individually, only after its new files are written. A failed
    compaction therefore leaves every partition readable and is safe to retry.

    Small files are merged on read. Rows are only shuffled if a file exceeds the target size.
    """

    def collect_stats() -> list[Row]:
        stats_df = get_file_stats(table).withColumn("load_date", partition_date())
        return stats_df.filter(partition_date() <= as_date(last_date)).collect()

    def is_oversized(stats: Row) -> bool:
        return stats.largest > 2 * target_bytes

    def rewrite_partition(stats: Row) -> None:
        day = stats.load_date
        n_files = target_counts[stats.load_date]
        if stats.largest > target_bytes:
            df = _split_evenly(table.read(day), n_files)
        else:
            # Add one file of headroom so that every task except the last reads its full share.
            df = _with_partition_bytes(
                table, stats.n_bytes // n_files + stats.largest
            ).read(day)
        table.write(_in_parts(df, n_files), day)

    before = collect_stats()
    target_counts = {
        stats.load_date: math.ceil(stats.n_bytes / target_bytes) for stats in before
    }
    pending = [
        row
        for row in before
        if row.n_files > target_counts[row.load_date] or is_oversized(row)
    ]
    run_concurrently(table.spark, rewrite_partition, pending)
    if merged := {row.load_date for row in pending if row.largest <= target_bytes}:
        # A merged file can be larger than its inputs combined, so recheck the sizes.
        oversized = [
            row
            for row in collect_stats()
            if row.load_date in merged and is_oversized(row)
        ]
        run_concurrently(table.spark, rewrite_partition, oversized)


def get_file_stats(table: SnapshotTable) -> DataFrame:
    """Return ``n_files``, total ``n_bytes`` and the ``largest`` file size per date partition."""
    listing = replace(table, file_format=FileFormat("binaryFile")).read_all(
        _FILE_SCHEMA
    )
    return listing.groupBy(*DATE_COLUMNS).agg(
        F.count("*").alias("n_files"),
        F.sum("length").alias("n_bytes"),
        F.max("length").alias("largest"),
    )


def compact_with_audit(
    table: SnapshotTable,
    last_date: DateLike,
    target_bytes: int = TARGET_FILE_BYTES,
    schema: str | None = None,
) -> DataFrame:
    """Compact the table, and return before/after file counts and control totals per partition."""
    before = materialize(get_file_stats(table))
    compact(table, last_date, target_bytes)
    after = get_file_stats(table).select(
        *DATE_COLUMNS, F.col("n_files").alias("files_after")
    )

    df = table.read_all(schema)
    string_cols = [
        exact_column(n)
        for n, dtype in df.drop(*DATE_COLUMNS).dtypes
        if dtype == "string"
    ]
    n_chars = F.length(F.concat_ws("", *string_cols))
    control_totals = count_duplicates(
        df, DATE_COLUMNS, n_rows=F.lit(1), n_chars=n_chars
    )
    return (
        before.join(after, list(DATE_COLUMNS))
        .join(control_totals, list(DATE_COLUMNS), "left")
        .select(
            *DATE_COLUMNS,
            (partition_date() <= as_date(last_date)).alias("is_compacted"),
            F.col("n_files").alias("files_before"),
            F.col("n_bytes").alias("bytes_before"),
            "files_after",
            F.zeroifnull("n_rows").alias("row_count"),
            (F.zeroifnull("n_rows") - F.zeroifnull("repeats")).alias("distinct_rows"),
            F.zeroifnull("n_chars").alias("char_count"),
        )
    )


def _with_partition_bytes(table: SnapshotTable, max_bytes: int) -> SnapshotTable:
    """Return a copy of ``table`` that packs files into read partitions of up to ``max_bytes``."""
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
    }
    return replace(
        table, spark=with_settings(table.spark, scan_settings | UNSORTED_WRITES)
    )


def _in_parts(snapshot: DataFrame, n_partitions: int) -> DataFrame:
    """Drop the date partition columns and coalesce to write at most ``n_partitions`` files."""
    return snapshot.drop(*DATE_COLUMNS).coalesce(n_partitions)


def _split_evenly(snapshot: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition the rows evenly, preserving their order to maintain the compression ratio."""
    position = F.struct("_metadata.file_name", "_metadata.row_index")
    indexed = snapshot.select(F.struct("*").alias("row"), position.alias("place"))
    partitioned = indexed.repartitionByRange(
        n_partitions, "place"
    ).sortWithinPartitions("place")
    return partitioned.select("row.*")
