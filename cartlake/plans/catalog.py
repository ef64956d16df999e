"""Publish the revenue-by-state report as a table in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, as_date, days_before
from cartlake.operators.rows import union_by_name
from cartlake.reports.sales import STATE_REPORT_TABLES, revenue_by_state
from cartlake.sources.curated import publish
from cartlake.sources.loads import read_loads
from cartlake.sources.scratch import materialize, scratch_path


class Publication(NamedTuple):
    """The load date of a report to publish, and the save mode to use."""

    load_date: DateLike
    mode: str = "overwrite"


# Publish the default load, roll back to the day before it, then append the day after it.
DEFAULT_PUBLICATIONS = (
    Publication(DEFAULT_LOAD_DATE),
    Publication(days_before(DEFAULT_LOAD_DATE)),
    Publication(days_before(DEFAULT_LOAD_DATE, -1), "append"),
)


def publish_to_catalog(
    spark: SparkSession,
    source: str,
    publications: Sequence[Publication] = DEFAULT_PUBLICATIONS,
    target: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Publish state reports to a catalog table in order, and return its contents after each write.

    The result is an audit trail of table snapshots, numbered by ``publish_no``. A dry run writes no
    table and returns the rows that each publication would write. If ``table`` is omitted, a unique
    name is generated and the location defaults to scratch space.
    """
    if table is None:
        table = f"sales_per_state_{uuid4().hex[:12]}"
        target = target or scratch_path(spark, table)
    date_filter = F.col("load_date").isin([as_date(day) for day, _ in publications])
    inputs = (
        read_loads(spark, source, name).filter(date_filter)
        for name in STATE_REPORT_TABLES
    )
    reports = revenue_by_state(*inputs)
    if not dry_run:
        reports = materialize(reports)

    snapshots = []
    for publish_no, (day, mode) in enumerate(publications, start=1):
        report = reports.filter(F.col("load_date") == as_date(day)).drop("load_date")
        published_df = publish(
            report, target, file_format, table, mode=mode, dry_run=dry_run
        )
        snapshot = published_df.select(F.lit(publish_no).alias("publish_no"), "*")
        # Materialize the snapshot before the next publication modifies the table.
        snapshots.append(snapshot if dry_run else materialize(snapshot))
    return union_by_name(snapshots)
