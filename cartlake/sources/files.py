"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def locate(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, sorted."""
    file_system, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = locate(spark, path)
    file_system.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``. Intended for small files."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme and authority, as executors require."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the path, size and mtime of every file at or under ``paths``."""
    file_metadata = []
    for path in paths:
        file_system, hadoop_path = locate(spark, path)
        if file_system.exists(hadoop_path):
            statuses = file_system.listFiles(hadoop_path, True)
            while statuses.hasNext():
                status = statuses.next()
                file_metadata.append(
                    f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
                )
    return hashlib.sha256("\n".join(sorted(file_metadata)).encode()).hexdigest()[:16]


def is_input_within_size(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` has input files and their total size is at most ``max_bytes``."""
    spark = df.sparkSession
    uris = df.inputFiles()
    total_bytes = 0
    for uri in uris:
        file_system, hadoop_path = locate(
            spark, getattr(spark._jvm, "java.net.URI")(uri)
        )
        total_bytes += file_system.getFileStatus(hadoop_path).getLen()
        if total_bytes > max_bytes:
            return False
    return bool(uris)
