"""Helpers for reading streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.sources import files
from cartlake.sources.loads import archive_path, archive_schema

# Split a backlog across micro-batches. With the default maxFileAge, Spark would skip files that
# are more than a week older than the newest file.
_SOURCE_OPTIONS = {"maxFilesPerTrigger": 10_000, "maxFileAge": "36500d"}

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, source: str, table: str, **options: object
) -> DataFrame:
    """Stream an archived table with its declared schema, passing ``options`` to the file source."""
    if not files.exists(spark, archive_path(source, table)):
        raise FileNotFoundError(f"the archive {source} has no table {table}")
    # The file source accepts only directories and globs. A glob also matches a single file.
    glob_pattern = archive_path(source, f"{{{table}}}")
    reader = spark.readStream.schema(archive_schema(table))
    return reader.options(**{**_SOURCE_OPTIONS, **options}).parquet(glob_pattern)


def start(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a query, storing its checkpoint under ``target`` to keep it with the output.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_updates(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each batch's new or changed rows and its ID."""
    with _with_default_settings(df.sparkSession, _STATE_SETTINGS):
        return start(
            df.writeStream.outputMode("update").foreachBatch(batch_fn), target, interval
        )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. A query copies them when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
