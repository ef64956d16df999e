"""Date-partitioned tables with one full snapshot per ``YEAR=/MONTH=/DAY=`` partition."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.dates import DateLike, as_date
from cartlake.sources import files
from cartlake.sources.formats import (
    PARQUET,
    SUCCESS_MARKER,
    FileFormat,
    empty_dataframe,
)
from cartlake.sources.scratch import delete_if_scratch

DATE_COLUMNS = ("YEAR", "MONTH", "DAY")

_WIDTHS = {"YEAR": 4, "MONTH": 2, "DAY": 2}
_EXPIRED_MARKER = "_EXPIRED"
_MARKER_PATH_PATTERN = re.compile(r"/YEAR=(\d{4})/MONTH=(\d\d)/DAY=(\d\d)/[^/]+$")


class MissingSnapshotError(LookupError):
    """A date was asked for that was never written completely, or has expired."""


def add_date_partitions(df: DataFrame, day: DateLike | Column) -> DataFrame:
    """Add zero-padded ``YEAR``, ``MONTH`` and ``DAY`` strings from a date or a date column."""
    require_no_date_columns(df)
    day = day if isinstance(day, Column) else F.lit(as_date(day))
    return _with_padded_date_parts(df, F.year(day), F.month(day), F.dayofmonth(day))


def load_date_to_columns(df: DataFrame) -> DataFrame:
    """Replace ``load_date`` with the date partition columns."""
    return add_date_partitions(df, F.col("load_date")).drop("load_date")


def columns_to_load_date(df: DataFrame) -> DataFrame:
    """Replace the date partition columns with ``load_date``, preserving partition pruning."""
    return df.withColumn("load_date", partition_date()).drop(*DATE_COLUMNS)


def distinct_load_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``load_date`` values. One row per day is safe to collect."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


@dataclass(frozen=True)
class SnapshotTable:
    """A date-partitioned table. A snapshot is visible only once it has a success marker.

    Readers therefore never see partial output from a failed write, and writing one partition
    neither lists nor modifies the others.
    """

    spark: SparkSession
    root: str
    file_format: FileFormat = PARQUET

    def folder(self, day: DateLike) -> str:
        day = as_date(day)
        return f"{self.root}/YEAR={day.year:04}/MONTH={day.month:02}/DAY={day.day:02}"

    def has(self, day: DateLike) -> bool:
        folder = self.folder(day)
        return files.exists(
            self.spark, f"{folder}/{SUCCESS_MARKER}"
        ) and not files.exists(self.spark, f"{folder}/{_EXPIRED_MARKER}")

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming file sink, whose log tracks the valid files."""
        return files.exists(self.spark, f"{self.root}/_spark_metadata")

    def dates(self) -> list[date]:
        """Return the dates of complete, unexpired snapshots in ascending order."""
        return sorted(self._marked(SUCCESS_MARKER) - self._marked(_EXPIRED_MARKER))

    def write(self, df: DataFrame, day: DateLike) -> None:
        """Write ``df`` as the snapshot for ``day``, even if it is empty. Requires no shuffle.

        An existing snapshot stays readable until all new rows are written, or if the write fails.
        """
        require_no_date_columns(df)
        if not self.has(day):
            self._writer(df).save(self.folder(day))
            return
        self._swap_in(add_date_partitions(df, day))
        # The old partition and its marker survive a dynamic overwrite only if the input was empty.
        if self.has(day):
            self._writer(empty_dataframe(self.spark, df.schema)).save(self.folder(day))
        else:
            files.touch(self.spark, f"{self.folder(day)}/{SUCCESS_MARKER}")

    def write_loads(
        self,
        df: DataFrame,
        expected: Iterable[DateLike] = (),
        days: Iterable[date] | None = None,
    ) -> None:
        """Overwrite the snapshot for every ``load_date`` in ``df`` in a single pass.

        Dates in ``expected`` that have no rows get an empty snapshot. If the exact dates in ``df``
        are known, pass them as ``days`` to avoid evaluating the DataFrame twice.
        """
        days = distinct_load_dates(df) if days is None else list(days)
        self._swap_in(load_date_to_columns(df))
        for day in days:
            files.touch(self.spark, f"{self.folder(day)}/{SUCCESS_MARKER}")
        for day in set(map(as_date, expected)).difference(days):
            self.write(df.drop("load_date").limit(0), day)

    def read(
        self, day: DateLike, schema: StructType | str | None = None, **options: object
    ) -> DataFrame:
        """Read one snapshot, deriving the date columns from its partition path."""
        if not self.has(day):
            raise MissingSnapshotError(
                f"{self.root} has no complete snapshot of {as_date(day)}"
            )
        return self._scan([as_date(day)], schema, options)

    def read_all(
        self, schema: StructType | str | None = None, **options: object
    ) -> DataFrame:
        """Read all snapshots. If there are none and ``schema`` is given, the result is empty."""
        days = self.dates()
        if days:
            return self._scan(days, schema, options)
        if schema is None:
            raise MissingSnapshotError(f"{self.root} has no complete snapshot")
        return add_date_partitions(
            empty_dataframe(self.spark, schema), F.lit(None).cast("date")
        )

    def expire(self, day: DateLike) -> None:
        """Mark a snapshot as expired, hiding it from all readers.

        Its files are deleted only if they are in this run's scratch space. Otherwise the partition
        is left for the storage lifecycle policy to clean up.
        """
        files.touch(self.spark, f"{self.folder(day)}/{_EXPIRED_MARKER}")
        delete_if_scratch(self.spark, self.folder(day))

    def _swap_in(self, df: DataFrame) -> None:
        """Use dynamic partition overwrite to stage ``df`` before replacing its date partitions."""
        writer = self._writer(df).partitionBy(*DATE_COLUMNS)
        writer.option("partitionOverwriteMode", "dynamic").save(self.root)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.is_streamed():
            raise ValueError(
                f"{self.root} is written by a stream and cannot take snapshots"
            )
        return self.file_format.writer(df).mode("overwrite")

    def _marked(self, marker: str) -> set[date]:
        paths = files.glob(self.spark, f"{self.root}/YEAR=*/MONTH=*/DAY=*/{marker}")
        matches = (_MARKER_PATH_PATTERN.search(path) for path in paths)
        return {date(*map(int, match.groups())) for match in matches if match}

    def _scan(
        self,
        days: Iterable[date],
        schema: StructType | str | None,
        options: dict[str, object],
    ) -> DataFrame:
        reader = self.file_format.reader(self.spark, basePath=self.root, **options)
        df = reader.load([self.folder(day) for day in days], schema=schema)
        return _with_padded_date_parts(df, *map(F.col, DATE_COLUMNS))


def _with_padded_date_parts(df: DataFrame, *parts: Column) -> DataFrame:
    return df.withColumns(
        {
            name: F.lpad(part.cast("string"), _WIDTHS[name], "0")
            for name, part in zip(DATE_COLUMNS, parts, strict=True)
        }
    )


def partition_date() -> Column:
    """Build a date column from the ``YEAR``, ``MONTH`` and ``DAY`` partition columns."""
    return F.make_date(*(F.col(name).cast("int") for name in DATE_COLUMNS))


def require_no_date_columns(df: DataFrame) -> None:
    conflicts = [name for name in df.columns if name.upper() in DATE_COLUMNS]
    if conflicts:
        raise ValueError(
            f"the columns {conflicts} would be overwritten by the snapshot's date"
        )
