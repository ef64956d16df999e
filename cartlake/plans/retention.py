"""Retention policy: landing partitions are kept for a week, raw partitions indefinitely."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.dates import DateLike, as_date, days_before
from cartlake.operators.rows import union_by_name
from cartlake.plans.lake import Lake
from cartlake.schemas import FEED_TABLE, LAKE_TABLES
from cartlake.session import run_concurrently
from cartlake.sources.formats import CSV, TEXT_LINES, empty_dataframe
from cartlake.sources.snapshots import SnapshotTable, partition_date

RETENTION_DAYS = 7


def expire_landing(
    lake: Lake,
    today: DateLike,
    tables: Iterable[str] = LAKE_TABLES,
    retention_days: int = RETENTION_DAYS,
) -> list[tuple[str, date]]:
    """Expire landing partitions older than ``retention_days`` and return their (table, date) pairs.

    See ``SnapshotTable.expire`` for how their files are handled. The raw layer is never modified.
    """
    cutoff_date = days_before(today, retention_days)
    expired_partitions = [
        (table, day)
        for table in tables
        for day in lake.landing(table).dates()
        if day < cutoff_date
    ]
    for table, day in expired_partitions:
        lake.landing(table).expire(day)
    return expired_partitions


def retention_report(
    lake: Lake,
    today: DateLike,
    tables: Iterable[str] = LAKE_TABLES,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the age, expiry status, and landing and raw row counts per table and load date."""
    layers = {
        "landing": lambda table: lake.landing(
            table, TEXT_LINES if table == FEED_TABLE else CSV
        ),
        "raw": lake.raw,
    }

    def read_layer_rows(table_and_layer: tuple[str, str]) -> DataFrame:
        table, layer = table_and_layer
        df = _read_row_load_dates(layers[layer](table))
        return df.withColumns({"table_name": F.lit(table), "layer": F.lit(layer)})

    age_days = F.datediff(F.lit(as_date(today)), "load_date")
    return (
        union_by_name(
            run_concurrently(lake.spark, read_layer_rows, product(tables, layers))
        )
        .groupBy("table_name", "load_date")
        .agg(
            age_days.alias("age_days"),
            (age_days > retention_days).alias("expired"),
            *(
                F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")
                for layer in layers
            ),
        )
    )


def _read_row_load_dates(table: SnapshotTable) -> DataFrame:
    if not table.dates():
        return empty_dataframe(table.spark, "load_date date")
    return table.read_all().select(partition_date().alias("load_date"))
