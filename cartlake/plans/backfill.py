"""Backfill the revenue-by-state report for past run dates."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, date_range, days_before
from cartlake.reports.sales import STATE_REPORT_TABLES, revenue_by_state
from cartlake.session import run_concurrently
from cartlake.sources.loads import load_dates, read_loads
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.snapshots import DATE_COLUMNS, SnapshotTable, partition_date

logger = logging.getLogger(__name__)

DEFAULT_SPAN_DAYS = 30
DEFAULT_LAST_RUN = days_before(DEFAULT_LOAD_DATE, -1)
DEFAULT_FIRST_RUN = days_before(DEFAULT_LAST_RUN, DEFAULT_SPAN_DAYS)

_HISTORY_SCHEMA = "sales_customer_state string, sales_total decimal(18,2)"


def backfill_state_history(
    history: SnapshotTable,
    source: str,
    first_run: DateLike,
    last_run: DateLike,
    lag_days: int = 1,
) -> list[date]:
    """Write the report each run would have published, and return the run dates with no load.

    All dates are processed in one query, with the load date in the join keys. Each date partition
    is fully overwritten, so the backfill is idempotent.
    """
    spark = history.spark
    runs_by_load_date = {
        days_before(run, lag_days): run for run in date_range(first_run, last_run)
    }
    dates_per_table = run_concurrently(
        spark, partial(load_dates, spark, source), STATE_REPORT_TABLES
    )
    available_dates = sorted(set(runs_by_load_date).intersection(*dates_per_table))

    date_filter = F.col("load_date").isin(available_dates)
    tables = (
        read_loads(spark, source, table).filter(date_filter)
        for table in STATE_REPORT_TABLES
    )
    history.write_loads(
        materialize(revenue_by_state(*tables)), expected=available_dates
    )
    return [run for day, run in runs_by_load_date.items() if day not in available_dates]


def sales_history_backfill(
    spark: SparkSession,
    source: str,
    first_run: DateLike = DEFAULT_FIRST_RUN,
    last_run: DateLike = DEFAULT_LAST_RUN,
    target: str | None = None,
    lag_days: int = 1,
) -> DataFrame:
    """Backfill the revenue-by-state history, and return the full history with run dates."""
    history = SnapshotTable(spark, target or scratch_path(spark, "sales-history"))
    runs_without_load = backfill_state_history(
        history, source, first_run, last_run, lag_days
    )
    if runs_without_load:
        logger.warning(
            "No load for the runs of %s", ", ".join(map(str, runs_without_load))
        )
    return history.read_all(_HISTORY_SCHEMA).select(
        F.date_add(partition_date(), lag_days).alias("run_date"),
        "sales_customer_state",
        "sales_total",
        *DATE_COLUMNS,
    )
