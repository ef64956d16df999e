"""Scratch space in the cluster's shared checkpoint directory.

Each Spark application gets its own directory under ``spark.checkpoint.dir``, which is deleted when
the application exits. The library never deletes anything outside this directory.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owned_roots: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits."""
    return f"{_get_or_create_root(spark)}/work/{prefix}-{uuid4().hex[:12]}"


def persistent_path(spark: SparkSession, name: str) -> str:
    """Return a shared path that survives ``release_scratch``, for executor startup files."""
    return f"{_get_or_create_root(spark)}/lasting/{name}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def delete_if_scratch(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if it is in this run's scratch space, and return whether it was deleted."""
    file_system, hadoop_path = files.locate(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path).toString()
    with _lock:
        is_owned = any(
            qualified_path.startswith(f"{root}/") for root in _owned_roots.values()
        )
    return is_owned and file_system.delete(hadoop_path, True)


def release_scratch(spark: SparkSession) -> None:
    """Clean up this run's scratch space early. DataFrames returned by jobs become unreadable."""
    for path in files.glob(spark, f"{_get_or_create_root(spark)}/work/*"):
        delete_if_scratch(spark, path)


def _get_or_create_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if key not in _owned_roots:
            _owned_roots[key] = _make_root(
                spark, checkpoint_dir or _local_temp_dir(sc.master)
            )
        return _owned_roots[key]


def _local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _make_root(spark: SparkSession, parent: str) -> str:
    file_system, root = files.locate(spark, f"{parent}/cartlake-{uuid4().hex}")
    file_system.mkdirs(root)
    file_system.deleteOnExit(root)
    return file_system.makeQualified(root).toString()
