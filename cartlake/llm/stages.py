"""Checkpointed pipeline stages, so an interrupted run resumes after its last completed stage.

Each stage writes to ``<stage>/<input version>/<attempt>``, and the attempt id becomes the next
stage's input version. Changing the input or rerunning a stage therefore recomputes all downstream
stages. Existing output is never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED = "_FINISHED"


def run_stages(
    stages: Iterable[tuple[str, Stage]],
    docs: DataFrame,
    corpus: str,
    folder: str,
    version: str,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, read back from its Parquet checkpoint in ``folder``.

    Args:
        version: Identifies the input: ``docs`` and anything else the stages read from ``corpus``.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        attempts_dir = f"{folder}/{name}/{version}"
        if success_markers := files.glob(spark, f"{attempts_dir}/*/{_FINISHED}"):
            version = success_markers[0].split("/")[-2]
        else:
            version = uuid4().hex[:16]
            stage(spark, docs, corpus).write.parquet(f"{attempts_dir}/{version}")
            files.touch(spark, f"{attempts_dir}/{version}/{_FINISHED}")
        docs = spark.read.parquet(f"{attempts_dir}/{version}")
        yield name, docs
