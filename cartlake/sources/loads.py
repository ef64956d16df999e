"""Readers for the source tables used by reports.

A *source* is a directory in one of two layouts, and every job accepts either:

* the raw layer of a lake, ``<source>/<table>/YEAR=/MONTH=/DAY=``, with typed columns;
* an archive of the data as received, ``<source>/<table>.parquet``, with string values and a
  ``load_date`` column that identifies each load.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DateLike, as_date
from cartlake.schemas import ARCHIVE_COLUMN_TYPES, SHOP_TABLES, to_ddl
from cartlake.sources import files
from cartlake.sources.snapshots import (
    DATE_COLUMNS,
    MissingSnapshotError,
    SnapshotTable,
    columns_to_load_date,
    distinct_load_dates,
)


def archive_path(source: str, table: str) -> str:
    return f"{source}/{table}.parquet"


def archive_schema(table: str) -> str:
    return to_ddl({**ARCHIVE_COLUMN_TYPES[table], "load_date": "date"})


def read_loads(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read all loads of a table, with ``load_date`` as the last column."""
    if _is_archived(spark, source, table):
        return spark.read.schema(archive_schema(table)).parquet(
            archive_path(source, table)
        )
    if snapshots := _get_snapshot_table(spark, source, table):
        return columns_to_load_date(snapshots.read_all(_raw_schema(table)))
    return columns_to_load_date(spark.read.parquet(f"{source}/{table}"))


def read_shop_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read all loads of the six shop tables."""
    return {table: read_loads(spark, source, table) for table in SHOP_TABLES}


def load_dates(spark: SparkSession, source: str, table: str) -> list[date]:
    """Return a table's load dates in ascending order."""
    if snapshots := _get_snapshot_table(spark, source, table):
        return snapshots.dates()
    return distinct_load_dates(read_loads(spark, source, table))


def load_versions(spark: SparkSession, source: str, table: str) -> dict[date, str]:
    """Map each load date, in ascending order, to a fingerprint for change detection.

    Snapshots are fingerprinted by their files. Other tables mix loads within a file, so their
    rows are checksummed in a single scan.
    """
    if snapshots := _get_snapshot_table(spark, source, table):
        return {
            day: files.fingerprint(spark, snapshots.folder(day))
            for day in snapshots.dates()
        }
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)"))
    versions = (
        read_loads(spark, source, table)
        .groupBy("load_date")
        .agg(checksum.cast("string"))
    )
    return dict(sorted(versions.collect()))


class Load:
    """Source tables for one load date. The date is pushed down to each scan, then dropped."""

    def __init__(self, spark: SparkSession, source: str, load_date: DateLike) -> None:
        self.spark = spark
        self.source = source
        self.date = as_date(load_date)

    def table(self, name: str) -> DataFrame:
        if snapshots := _get_snapshot_table(self.spark, self.source, name):
            return snapshots.read(self.date, _raw_schema(name)).drop(*DATE_COLUMNS)
        df = read_loads(self.spark, self.source, name)
        return df.filter(F.col("load_date") == self.date).drop("load_date")

    def protect(self, target: str | None, table: str | None = None) -> None:
        """Raise if the target path or catalog table exists but the source has no load for the date.

        An archive cannot distinguish a missing load from an empty one, so a mistyped date would
        otherwise overwrite a valid report with an empty one.
        """
        output_exists = (target is not None and files.exists(self.spark, target)) or (
            table is not None and self.spark.catalog.tableExists(table)
        )
        if output_exists and not any(map(self._has, ARCHIVE_COLUMN_TYPES)):
            raise MissingSnapshotError(f"{self.source} has no load of {self.date}")

    def _has(self, name: str) -> bool:
        try:
            snapshots = _get_snapshot_table(self.spark, self.source, name)
        except FileNotFoundError:
            return False
        return snapshots.has(self.date) if snapshots else not self.table(name).isEmpty()

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")


def _raw_schema(table: str) -> str | None:
    """Return the declared schema of a shop table, or ``None`` for other tables.

    An explicit schema avoids reading Parquet footers and hides columns that only some loads have.
    """
    return to_ddl(SHOP_TABLES[table].types) if table in SHOP_TABLES else None


def _is_archived(spark: SparkSession, source: str, table: str) -> bool:
    return files.exists(spark, archive_path(source, table))


def _get_snapshot_table(
    spark: SparkSession, source: str, table: str
) -> SnapshotTable | None:
    """Return the snapshot table, or ``None`` if the table is archived or written by a stream."""
    if _is_archived(spark, source, table):
        return None
    snapshots = SnapshotTable(spark, f"{source}/{table}")
    if not files.exists(spark, snapshots.root):
        raise FileNotFoundError(f"{source} has no table {table}")
    return None if snapshots.is_streamed() else snapshots
