"""Helpers for building small archives and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake.schemas import ARCHIVE_COLUMN_TYPES
from cartlake.sources.loads import archive_path

MONTH_BEFORE = date(2025, 4, 22)
DAY_BEFORE = date(2025, 5, 21)
DAY = date(2025, 5, 22)
DAY_AFTER = date(2025, 5, 23)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_parquet_file(folder, table, rows):
    """Add a Parquet file to an archive table. Rows are dicts; ``load_date`` defaults to ``DAY``."""
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in ARCHIVE_COLUMN_TYPES[table].items()
    ]
    schema = pa.schema([*fields, ("load_date", pa.date32())])
    path = Path(archive_path(str(folder), table), f"part-{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{"load_date": DAY, **row} for row in rows], schema), path
    )
    return path


def write_archive(folder, rows_by_table, files=1):
    """Write an archive with the given rows per table, leaving the other tables empty."""
    for table in ARCHIVE_COLUMN_TYPES:
        for file_index in range(files):
            add_parquet_file(
                folder, table, rows_by_table.get(table, [])[file_index::files]
            )
    return str(folder)


def make_rows(columns, *rows):
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def connect_duckdb(source):
    """Return a DuckDB connection with a view for each archive table."""
    connection = duckdb.connect(config={"threads": 2})
    for table in ARCHIVE_COLUMN_TYPES:
        path = Path(archive_path(source, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_sql(result_df, sql, source):
    """Assert that a DataFrame matches a DuckDB query's columns and rows, ignoring row order."""
    expected = connect_duckdb(source).sql(sql)
    assert result_df.columns == expected.columns
    actual_rows = sorted(
        (_normalize_value(row, in_local_time=True) for row in result_df.collect()),
        key=_row_sort_key,
    )
    expected_rows = sorted(
        map(_normalize_value, expected.fetchall()), key=_row_sort_key
    )
    assert actual_rows == [tuple(map(_approx_if_float, row)) for row in expected_rows]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _normalize_value(value, in_local_time=False):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple):
        return tuple(_normalize_value(field, in_local_time) for field in value)
    if isinstance(value, datetime) and in_local_time:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def files_under(folder):
    """Map each file in a directory tree to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def traffic(spark):
    """Collect I/O metrics for the Spark jobs run inside the block.

    The yielded counter is populated on exit with ``rows_read`` and the byte counts
    ``shuffled``, ``written`` and ``collected``.
    """
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id) is not None:
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["rows_read"] += stage.inputRecords()
            metrics["shuffled"] += stage.shuffleWriteBytes()
            metrics["written"] += stage.outputBytes()
            metrics["collected"] += stage.resultSize()
    assert metrics, "the block ran no job"
