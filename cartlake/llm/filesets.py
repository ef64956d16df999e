"""Manage output folders that tasks write directly, for formats that have no Spark writer.

Each task attempt writes uniquely named files and returns an entry for each. The entries are saved
as the folder's manifest through Spark's commit protocol, and readers open only the listed files.
Files from failed or speculative attempts are never read, and an incomplete folder has no manifest.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files

MANIFEST = "manifest"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified path. Raise if it already has a manifest."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} has been written before; choose a new folder")
    file_system, path = files.locate(spark, folder)
    file_system.mkdirs(path)
    return files.qualify_path(spark, folder)


def make_unique_file_name(suffix: str) -> str:
    """Return a file name that is unique across task attempts and sorts by partition id."""
    return f"{TaskContext.get().partitionId():08d}-{uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on a locally mounted file system are memory-mapped."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def commit_manifest(entries_df: DataFrame, folder: str) -> DataFrame:
    """Write the manifest, with one entry per ``file``, and return it."""
    entries_df.write.parquet(f"{folder}/{MANIFEST}")
    return manifest(entries_df.sparkSession, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Range-partition a small file listing so that each ``file`` gets its own task."""
    return files_df.repartitionByRange(max(1, files_df.count()), "file")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
