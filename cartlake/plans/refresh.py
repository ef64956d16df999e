"""Carry one load from the inbox through landing and raw to the curated reports.

Progress is recorded as empty files in ``<curated>/_refreshes/<load date>/attempt-<n>/``: one for
each finished table, and ``_SUCCESS`` once all reports are published. Downstream consumers can wait
for that file. A refresh that finds the last attempt unfinished continues it, but redoes each table
whose source files have changed since.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.dates import DateLike, as_date, days_before
from cartlake.plans.lake import Lake
from cartlake.plans.landing import land_responses, land_tables
from cartlake.plans.raw import promote_feed, promote_tables
from cartlake.reports.pricing import product_price_tiers
from cartlake.reports.sales import (
    sales_consolidated,
    sales_per_state,
    sample_sales_skew,
)
from cartlake.schemas import FEED_TABLE
from cartlake.session import run_concurrently
from cartlake.sources import files
from cartlake.sources.formats import SUCCESS_MARKER
from cartlake.sources.inbox import read_responses, response_folder, response_log_path
from cartlake.sources.loads import Load
from cartlake.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

# Both join the delivered orders, and so can share one search for their hot keys.
_SALES_REPORTS = (sales_per_state, sales_consolidated)
DAILY_REPORTS = (*_SALES_REPORTS, product_price_tiers)


def daily_refresh(
    spark: SparkSession,
    lake_root: str | None,
    run_date: DateLike,
    *,
    lag_days: int = 1,
    file_format: str = "parquet",
    database: str | None = None,
    resume: bool = True,
    manifest: Mapping[str, str] | None = None,
    **own_roots: str,
) -> date:
    """Refresh a lake with the load of the day before ``run_date``, and return that load's date.

    Args:
        manifest: The file name of each export that is not called ``<table>.csv``.
        own_roots: ``inbox``, ``landing_root``, ``raw_root`` or ``curated_root``, for those that are
            not folders of ``lake_root``.
    """
    load_date = days_before(run_date, lag_days)
    lake = Lake.under(spark, lake_root, manifest=manifest, **own_roots)
    refresh_load(
        lake, load_date, file_format=file_format, database=database, resume=resume
    )
    return load_date


def refresh_load(
    lake: Lake,
    load_date: DateLike,
    *,
    tables: Iterable[str] | None = None,
    reports: Iterable[Callable[..., DataFrame]] = DAILY_REPORTS,
    file_format: str = "parquet",
    database: str | None = None,
    resume: bool = True,
) -> None:
    """Land and promote ``tables``, by default all, then publish ``reports`` from the raw layer.

    The tables of a layer run side by side, and a layer starts only if the one before it succeeded.
    Reports are always published anew, since another date may have replaced them in between.

    Args:
        database: Catalog database in which the reports are registered, if any.
        resume: Keep what an unfinished attempt made of sources that are still the same.
    """
    spark, load_date = lake.spark, as_date(load_date)
    tables = lake.tables if tables is None else list(tables)
    reports = list(reports)
    attempt = _Attempt.begin(lake, load_date, resume)

    def delivered(table: str) -> list[str]:
        if table == FEED_TABLE:
            return [
                path(lake.inbox, load_date)
                for path in (response_log_path, response_folder)
            ]
        return list(lake.exports(load_date, [table]).values())

    def landed(table: str) -> list[str]:
        return [lake.landing(table).folder(load_date)]

    def land(table: str) -> None:
        if table == FEED_TABLE:
            land_responses(
                lake, read_responses(spark, lake.inbox, load_date), load_date
            )
        else:
            land_tables(lake, lake.exports(load_date, [table]), load_date)

    def promote(table: str) -> None:
        if table == FEED_TABLE:
            promote_feed(lake, load_date)
        else:
            promote_tables(lake, load_date, [table])

    def publish(report: Callable[..., DataFrame]) -> None:
        name = report.__name__
        table = f"{database}.{name}" if database else None
        shared = {"hot": samples} if report in _SALES_REPORTS else {}
        report(
            spark,
            lake.raw_root,
            load_date,
            lake.curated(name),
            file_format,
            table,
            **shared,
        )

    attempt.fill_layer("landing", delivered, lake.landing, land, tables)
    attempt.fill_layer("raw", landed, lake.raw, promote, tables)
    load, samples = Load(spark, lake.raw_root, load_date), None
    if all(report in reports for report in _SALES_REPORTS):
        samples = sample_sales_skew(load.orders, load.customers)
    run_concurrently(spark, publish, reports)
    attempt.mark(SUCCESS_MARKER)
    logger.info("Refreshed %s", load_date)


def is_refreshed(lake: Lake, load_date: DateLike) -> bool:
    """Tell whether the latest refresh of a load ran to its end."""
    attempts = _Attempt.all(lake, as_date(load_date))
    return bool(attempts) and attempts[-1].has(SUCCESS_MARKER)


@dataclass(frozen=True)
class _Attempt:
    lake: Lake
    load_date: date
    number: int

    @classmethod
    def all(cls, lake: Lake, load_date: date) -> list[_Attempt]:
        folders = files.glob(
            lake.spark, f"{lake.curated_root}/_refreshes/{load_date}/attempt-*"
        )
        numbers = sorted(int(folder.rpartition("-")[2]) for folder in folders)
        return [cls(lake, load_date, number) for number in numbers]

    @classmethod
    def begin(cls, lake: Lake, load_date: date, resume: bool) -> _Attempt:
        earlier = cls.all(lake, load_date)
        if resume and earlier and not earlier[-1].has(SUCCESS_MARKER):
            return earlier[-1]
        attempt = cls(lake, load_date, earlier[-1].number + 1 if earlier else 1)
        attempt.mark("started")
        return attempt

    def has(self, step: str) -> bool:
        return files.exists(self.lake.spark, self._marker(step))

    def mark(self, step: str) -> None:
        files.touch(self.lake.spark, self._marker(step))

    def fill_layer(
        self,
        layer: str,
        sources: Callable[[str], list[str]],
        open_table: Callable[[str], SnapshotTable],
        write: Callable[[str], None],
        tables: list[str],
    ) -> None:
        """Write each table of a layer, unless this attempt did so already.

        A table's marker holds the fingerprints of its sources and its result, and so counts only
        while both are unchanged.
        """
        spark = self.lake.spark

        def fill(table: str) -> None:
            step = f"{layer}.{table}.{files.fingerprint(spark, *sources(table))}"
            result = open_table(table).folder(self.load_date)
            if self.has(f"{step}.{files.fingerprint(spark, result)}"):
                logger.info("Keeping %s", result)
                return
            write(table)
            self.mark(f"{step}.{files.fingerprint(spark, result)}")

        run_concurrently(spark, fill, tables)

    def _marker(self, step: str) -> str:
        return f"{self.lake.curated_root}/_refreshes/{self.load_date}/attempt-{self.number}/{step}"
