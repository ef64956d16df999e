"""Track a stored table's high-water mark and the merged version of each load.

The commit note holds the latest merged load date. A *merge marker* is an empty file, written after
a merge, whose name encodes the load date and version. If a run stops before writing the marker,
the next run merges that load again.
"""

from __future__ import annotations

from datetime import date

from cartlake.dates import as_date
from cartlake.sources import files
from cartlake.sources.stored import StoredTable


def get_latest_merged_date(table: StoredTable) -> date:
    """The newest load in the table; the earliest date there is, if it was never written."""
    commit = table.current()
    return date.min if commit is None else as_date(commit.note)


def write_merge_marker(table: StoredTable, load_date: date, version: str) -> None:
    files.touch(
        table.spark,
        f"{table.root}/_merged/{table.current().number:010}_{load_date}_{version}",
    )


def get_merged_versions(table: StoredTable) -> dict[date, str]:
    """Return the last merged version for each load date."""
    markers = files.glob(table.spark, f"{table.root}/_merged/*_*_*")
    return {
        as_date(day): version for _, day, version in (m.rsplit("_", 2) for m in markers)
    }
