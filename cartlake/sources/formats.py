"""Data lake file formats, configured for lossless write/read round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
# Session settings that let a task skip the pre-write sort when it writes to few partitions.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": 8}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer that it has no rows."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession, **options: object) -> DataFrameReader:
        return spark.read.format(self.name).options(**{**self.read_options, **options})

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that emits a ``_SUCCESS`` marker, even if the cluster disables it."""
        return df.write.format(self.name).options(
            **self.write_options, **_SUCCESS_MARKER_OPTIONS
        )


# RFC 4180 escapes quotes by doubling them, whereas Spark defaults to backslash escaping.
_RFC_4180 = {"header": True, "escape": '"', "lineSep": "\n"}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV written by the lake itself, with LF line endings. Exports are read by ``intake.exports``.
CSV = FileFormat(
    "csv",
    # With enforceSchema disabled, a file with a mismatched header fails instead of shifting
    # its values into the wrong columns.
    read_options={
        **_RFC_4180,
        "multiLine": True,
        "enforceSchema": False,
        "timeZone": "UTC",
    },
    # Multiline CSV files are not splittable (one task per file), so keep them small.
    write_options={
        **_RFC_4180,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 1_000_000,
    },
)
JSON_LINES = FileFormat("json", write_options=_TIMESTAMP_OPTIONS)
TEXT_LINES = FileFormat("text", read_options={"lineSep": "\n"})
PARQUET = FileFormat("parquet")
