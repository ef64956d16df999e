"""Maintain order statuses and hourly order counts from snapshots that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.values import instant
from cartlake.operators.rows import nulls_last_sort_key
from cartlake.reports.lines import is_delivered
from cartlake.sources.scratch import scratch_path
from cartlake.streaming.runtime import read_stream, start_updates
from cartlake.streaming.upserts import UpsertTable

_STATUS_SCHEMA = (
    "order_id string, order_status string, last_load_date date, "
    "first_delivered_load date, last_delivered_load date"
)
_HOURS_SCHEMA = "hour_start timestamp, order_count bigint"


def start_order_status(
    orders: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert orders into the status table. The query keeps no other state."""
    table = _status_table(orders.sparkSession, target)
    delivered_load_date = F.when(is_delivered(), F.col("load_date"))
    status_updates = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_status",
        F.col("load_date").alias("last_load_date"),
        delivered_load_date.alias("first_delivered_load"),
        delivered_load_date.alias("last_delivered_load"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_latest_status(batch), batch_id)

    return start_updates(status_updates, upsert_batch, target, interval)


def read_order_status(spark: SparkSession, target: str) -> DataFrame:
    """Return each order's latest status and whether a later load ``reversed`` its delivery."""
    was_reversed = F.coalesce(
        F.col("last_delivered_load") < F.col("last_load_date"), F.lit(False)
    )
    statuses = _status_table(spark, target).read()
    return statuses.withColumn("reversed", was_reversed).drop("last_delivered_load")


def stream_order_status(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Process new order rows and return the updated order statuses."""
    target = target or scratch_path(spark, "order-status")
    orders = read_stream(spark, source, "shop_orders", **read_options)
    start_order_status(orders, target).awaitTermination()
    return read_order_status(spark, target)


def start_hourly_orders(
    orders: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Count orders per purchase hour, deduplicating them across snapshots.

    The state tracks the batch in which each (order, hour) pair was first seen. This uses an
    aggregation because ``dropDuplicates`` would shuffle all duplicates of an order to one task.
    """
    hour = F.window(instant("order_purchase_timestamp"), "1 hour")["start"]
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    batch_timestamp = F.current_timestamp()
    new_orders = (
        orders.select(
            "order_id", hour.alias("hour_start"), batch_timestamp.alias("arrival")
        )
        .dropna()
        .groupBy("order_id", "hour_start")
        .agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
        .filter("is_new")
    )
    table = _hours_table(orders.sparkSession, target)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            _sum_order_counts(batch.withColumn("order_count", F.lit(1))), batch_id
        )

    return start_updates(new_orders, upsert_batch, target, interval)


def read_hourly_orders(spark: SparkSession, target: str) -> DataFrame:
    """Return the number of distinct orders per UTC purchase hour."""
    return _hours_table(spark, target).read()


def stream_hourly_orders(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Process new order rows and return the updated hourly order counts."""
    target = target or scratch_path(spark, "hourly-orders")
    orders = read_stream(spark, source, "shop_orders", **read_options)
    start_hourly_orders(orders, target).awaitTermination()
    return read_hourly_orders(spark, target)


def _status_table(spark: SparkSession, target: str) -> UpsertTable:
    return UpsertTable(spark, target, _STATUS_SCHEMA, _latest_status)


def _latest_status(sightings: DataFrame) -> DataFrame:
    date_desc = -F.unix_date("last_load_date")
    latest = F.min(
        F.struct(date_desc, nulls_last_sort_key(["order_status"]).alias("row"))
    )["row"]
    return sightings.groupBy("order_id").agg(
        latest["order_status"].alias("order_status"),
        F.max("last_load_date").alias("last_load_date"),
        F.min("first_delivered_load").alias("first_delivered_load"),
        F.max("last_delivered_load").alias("last_delivered_load"),
    )


def _hours_table(spark: SparkSession, target: str) -> UpsertTable:
    return UpsertTable(spark, target, _HOURS_SCHEMA, _sum_order_counts)


def _sum_order_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(F.sum("order_count").alias("order_count"))
