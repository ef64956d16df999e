"""Append incoming rows to the date-partitioned raw layer.

Spark's file sink logs the files of each committed batch, which gives exactly-once output. There is
no shuffle and no state, and late rows are appended to the partition for their load date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.values import cast_columns
from cartlake.intake.feed import parse_json_lines
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.scratch import scratch_path
from cartlake.sources.snapshots import DATE_COLUMNS, SnapshotTable, load_date_to_columns
from cartlake.streaming.runtime import read_stream, start


def start_raw_append(
    df: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to ``target``, with date partitions derived from ``load_date``."""
    if SnapshotTable(df.sparkSession, target).dates():
        raise ValueError(f"{target} holds snapshots, which the stream's log would hide")
    writer = (
        load_date_to_columns(df)
        .writeStream.format("parquet")
        .partitionBy(*DATE_COLUMNS)
    )
    return start(writer.option("path", target), target, interval)


def stream_promote_order_items(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Cast new order items to their declared types and promote them to the raw layer."""
    items = read_stream(spark, source, "order_items", **read_options)
    typed_items = cast_columns(items, SHOP_TABLES["order_items"].types)
    return _run_append_and_read(
        typed_items, target or scratch_path(spark, "raw-order-items")
    )


def stream_promote_feed(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Parse new feed lines into flat records and promote them to the raw layer."""
    lines = read_stream(spark, source, "activity_lines", **read_options)
    records = parse_json_lines(lines, "load_date")
    return _run_append_and_read(
        records, target or scratch_path(spark, "raw-activities")
    )


def _run_append_and_read(df: DataFrame, target: str) -> DataFrame:
    start_raw_append(df, target).awaitTermination()
    return df.sparkSession.read.schema(load_date_to_columns(df).schema).parquet(target)
