"""A Parquet table that can be overwritten from its own data while remaining readable."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources import files
from cartlake.sources.formats import empty_dataframe

_MARKER = "_COMMIT"


class Commit(NamedTuple):
    """A fully written directory, with its version number and commit note."""

    number: int
    note: str
    folder: str


def commit(df: DataFrame, folder: str, version: int, note: str = "") -> None:
    """Overwrite ``folder`` with ``df``, then write the commit marker."""
    df.write.mode("overwrite").parquet(folder)
    files.touch(df.sparkSession, f"{folder}/{_MARKER}_{version}_{note}")


def list_commits(spark: SparkSession, root: str) -> list[Commit]:
    """Return the commits directly under ``root``, oldest first."""
    commits = []
    for path in files.glob(spark, f"{root}/*/{_MARKER}_*"):
        folder, _, suffix = path.rpartition(f"/{_MARKER}_")
        version, _, note = suffix.partition("_")
        commits.append(Commit(int(version), note, folder))
    return sorted(commits)


@dataclass(frozen=True)
class StoredTable:
    """A double-buffered table: writes alternate between two directories.

    Readers see the latest commit, so a failed overwrite leaves the previous version intact. Storage
    never exceeds twice the table size. Concurrent writers are not supported. A DataFrame from
    ``read`` stays valid until the second subsequent overwrite.
    """

    spark: SparkSession
    root: str

    def current(self) -> Commit | None:
        return max(list_commits(self.spark, self.root), default=None)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. A table never written reads as empty if its schema is given."""
        current = self.current()
        if current is not None:
            return self.spark.read.load(current.folder, format="parquet", schema=schema)
        if schema is None:
            raise FileNotFoundError(f"no table has been committed under {self.root}")
        return empty_dataframe(self.spark, schema)

    def replace(self, df: DataFrame, note: str = "") -> None:
        """Overwrite the table with ``df``. ``note`` is a short commit label, such as a date."""
        current = self.current()
        version = 0 if current is None else current.number + 1
        commit(df, f"{self.root}/copy-{version % 2}", version, note)
