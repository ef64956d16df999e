"""Storage locations of the data lake's landing, raw and curated layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cartlake.dates import DateLike
from cartlake.schemas import FEED_TABLE, SHOP_TABLES
from cartlake.sources.formats import CSV, FileFormat
from cartlake.sources.inbox import csv_manifest
from cartlake.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class Lake:
    """Root paths of the layers. Each can be any URI Spark can access, such as a dedicated bucket.

    * the *inbox* is where exports and feed responses are delivered;
    * *landing* retains the received data in its original format for a week;
    * *raw* retains the same data indefinitely as typed, flat Parquet;
    * *curated* stores the reports.

    The ``manifest`` names the export file of each table that is not delivered as ``<table>.csv``.
    """

    spark: SparkSession
    inbox: str
    landing_root: str
    raw_root: str
    curated_root: str
    manifest: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str | None,
        inbox: str | None = None,
        landing_root: str | None = None,
        raw_root: str | None = None,
        curated_root: str | None = None,
        manifest: Mapping[str, str] | None = None,
    ) -> Lake:
        """Create a lake whose layers are subdirectories of ``root``, unless overridden."""
        paths = {
            "inbox": inbox,
            "landing": landing_root,
            "raw": raw_root,
            "curated": curated_root,
        }
        if root is None and not all(paths.values()):
            raise ValueError(
                "name the lake's root, or one for the inbox and for every layer"
            )
        return cls(
            spark,
            *(path or f"{root}/{name}" for name, path in paths.items()),
            manifest or {},
        )

    @property
    def csv_tables(self) -> list[str]:
        """The shop tables, plus any additional tables listed in the manifest."""
        return list({**SHOP_TABLES, **self.manifest})

    @property
    def tables(self) -> list[str]:
        return [*self.csv_tables, FEED_TABLE]

    def exports(
        self, load_date: DateLike, tables: Iterable[str] | None = None
    ) -> dict[str, str]:
        """Map each CSV table to its export path for ``load_date``."""
        return csv_manifest(
            self.inbox, load_date, tables or self.csv_tables, self.manifest
        )

    def landing(self, table: str, file_format: FileFormat = CSV) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.landing_root}/{table}", file_format)

    def quarantine(self, table: str) -> SnapshotTable:
        """Return the table of records (``record_text``) rejected at landing for too many fields."""
        return SnapshotTable(self.spark, f"{self.landing_root}/{table}_quarantine")

    def raw(self, table: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.raw_root}/{table}")

    def curated(self, report: str) -> str:
        return f"{self.curated_root}/{report}"
