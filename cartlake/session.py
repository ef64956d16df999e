"""Spark session setup for the CLI, and helpers for sharing a session between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def get_session(job_name: str) -> SparkSession:
    """Get or create the job's session. Cluster, storage and table formats are configured externally.

    The library requires no specific configuration: results do not depend on the session time zone
    or ANSI mode.
    """
    return SparkSession.builder.appName(f"cartlake {job_name}").getOrCreate()


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with config overrides, without affecting jobs on the original session."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small tables do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
