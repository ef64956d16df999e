"""Ingest daily CSV exports and feed responses into the landing layer.

Rerunning a load date overwrites only that date's partition.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DateLike, as_date
from cartlake.functions.nested import exact_column
from cartlake.intake.exports import parse_record_columns, read_export
from cartlake.intake.feed import get_invalid_responses, parse_nested_records
from cartlake.operators.rows import union_by_name
from cartlake.plans.lake import Lake
from cartlake.schemas import FEED_SCHEMA, FEED_TABLE
from cartlake.session import run_concurrently
from cartlake.sources import files
from cartlake.sources.formats import JSON_LINES, empty_dataframe
from cartlake.sources.loads import Load, load_dates
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.snapshots import DATE_COLUMNS, require_no_date_columns

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "record_text string"


class FeedRejectedError(ValueError):
    """Raised when the feed for a load date is rejected because of missing or corrupt responses."""

    def __init__(self, load_date: date, reasons: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{count} {reason}" for reason, count in sorted(reasons.items())
        )
        super().__init__(f"the feed of {load_date} has bad responses: {summary}")
        self.load_date = load_date
        self.reasons = dict(reasons)


def land_tables(lake: Lake, manifest: Mapping[str, str], load_date: DateLike) -> None:
    """Run ``land_export`` concurrently for each table and source path in ``manifest``."""
    day = as_date(load_date)
    run_concurrently(
        lake.spark,
        lambda table: land_export(lake, table, manifest[table], day),
        manifest,
    )


def land_export(lake: Lake, table: str, path: str, load_date: DateLike) -> None:
    """Write a CSV export of any size to the landing layer as string columns.

    Values are unchanged, except that empty strings become null. Records with more fields than the
    header do not fit the schema and are written intact to the table's quarantine before the
    partition is marked complete.
    """
    valid_df, malformed_df = read_export(lake.spark, path)
    require_no_date_columns(valid_df)
    landing = lake.landing(table)
    quarantine = lake.quarantine(table)
    if files.qualify_path(lake.spark, path).startswith(
        files.qualify_path(lake.spark, landing.root)
    ):
        # Materialize first: overwriting the partition could delete the source before it is read.
        valid_df = materialize(valid_df)
    if malformed_df is not None:
        quarantine.write(malformed_df, load_date)
        logger.warning(
            "Records with surplus fields are in %s", quarantine.folder(load_date)
        )
    elif quarantine.has(load_date):
        quarantine.write(empty_dataframe(lake.spark, QUARANTINE_SCHEMA), load_date)
    # In a single-column table, a null would be written as a blank line, which readers skip.
    # Write an empty string instead, which is read back as null.
    landing.write(
        valid_df.fillna("") if len(valid_df.columns) == 1 else valid_df, load_date
    )


def read_landing_verdicts(lake: Lake, table: str, load_date: DateLike) -> DataFrame:
    """Read all records of a landed export, with ``verdict`` set to ``landed`` or ``quarantined``.

    Quarantined records are truncated to the number of fields in the header.
    """
    landed_df = lake.landing(table).read(load_date)
    dfs_by_verdict = {"landed": landed_df}
    data_columns = landed_df.columns[: -len(DATE_COLUMNS)]
    if lake.quarantine(table).has(load_date):
        quarantined_df = lake.quarantine(table).read(load_date, QUARANTINE_SCHEMA)
        dfs_by_verdict["quarantined"] = parse_record_columns(
            quarantined_df, data_columns
        )
    return union_by_name(
        df.select(
            *map(exact_column, data_columns),
            F.lit(verdict).alias("verdict"),
            *DATE_COLUMNS,
        )
        for verdict, df in dfs_by_verdict.items()
    )


def land_responses(lake: Lake, responses: DataFrame, load_date: DateLike) -> None:
    """Write one load date's feed records to the landing layer as nested JSON Lines.

    If any response is invalid, nothing is written and ``FeedRejectedError`` is raised with the
    reasons. Otherwise, the classes on a missing page would appear to have been deleted.
    """
    load_date = as_date(load_date)
    reason_counts = dict(
        get_invalid_responses(responses).groupBy("reason").count().collect()
    )
    if reason_counts:
        raise FeedRejectedError(load_date, reason_counts)
    lake.landing(FEED_TABLE, JSON_LINES).write(
        parse_nested_records(responses), load_date
    )


def land_feed(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest every load date in a response archive and return the feed's full landing table.

    Rejected dates are logged and skipped without blocking the others.
    """
    lake = Lake.under(spark, lake_root or scratch_path(spark, "lake"))

    def land_partition(day: date) -> None:
        try:
            land_responses(
                lake, Load(spark, source, day).table("activity_responses"), day
            )
        except FeedRejectedError as error:
            logger.warning("Not landed: %s", error)

    run_concurrently(
        spark, land_partition, load_dates(spark, source, "activity_responses")
    )
    return lake.landing(FEED_TABLE, JSON_LINES).read_all(FEED_SCHEMA)
