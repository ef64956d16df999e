"""Reconcile order and payment streams to find orders that are unpaid or paid a day late.

A stream-stream outer join requires a watermark and would drop late data. Instead, both streams set
bit flags keyed by order and date. An order is reported as soon as it is unmatched and is removed
when its matching payment arrives, however late.

The query itself is stateless. Flags are stored per date, and a batch reads and rewrites only the
dates it has events for. Setting a flag is idempotent, so batches are safe to replay.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.session import run_concurrently
from cartlake.sources.scratch import scratch_path
from cartlake.sources.snapshots import (
    SnapshotTable,
    columns_to_load_date,
    distinct_load_dates,
)
from cartlake.sources.stored import StoredTable
from cartlake.streaming.runtime import read_stream, start

_ORDERED, _PAID, _PAID_NEXT_DAY = 1, 2, 4


def start_payment_match(
    orders: DataFrame, payments: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the table of unmatched orders."""
    order_events = orders.select(
        "order_id", "load_date", F.lit(_ORDERED).alias("flags")
    )
    same_day, previous_day = (
        F.struct(
            F.date_sub("load_date", days).alias("load_date"), F.lit(flag).alias("flags")
        )
        for days, flag in ((0, _PAID), (1, _PAID_NEXT_DAY))
    )
    payment_events = payments.select(
        "order_id", F.inline(F.array(same_day, previous_day))
    )
    events = order_events.unionByName(payment_events).filter(
        F.col("order_id").isNotNull()
    )
    writer = events.writeStream.foreachBatch(
        lambda batch, _: _process_batch(batch, target)
    )
    return start(writer, target, interval)


def read_unmatched_orders(spark: SparkSession, target: str) -> DataFrame:
    """Return each load's unpaid orders, with an outcome of ``next_day`` or ``missing``."""
    unmatched = _unmatched_table(spark, target).read_all(
        "order_id string, outcome string"
    )
    return columns_to_load_date(unmatched).select("order_id", "load_date", "outcome")


def stream_order_payment_match(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Process new orders and payments and return the orders without a same-day payment."""
    target = target or scratch_path(spark, "unmatched-orders")
    orders = read_stream(spark, source, "shop_orders", **read_options)
    payments = read_stream(spark, source, "order_payments", **read_options)
    start_payment_match(orders, payments, target).awaitTermination()
    return read_unmatched_orders(spark, target)


def _process_batch(events: DataFrame, target: str) -> None:
    spark = events.sparkSession
    outcome = (
        F.when(_has(_PAID_NEXT_DAY), "next_day").otherwise("missing").alias("outcome")
    )

    def update_partition(day: date) -> None:
        flags_table = StoredTable(spark, f"{target}/flags/{day}")
        new_flags = events.filter(F.col("load_date") == day).drop("load_date")
        all_flags = new_flags.unionByName(flags_table.read(new_flags.schema))
        flags_table.replace(
            all_flags.groupBy("order_id").agg(F.bit_or("flags").alias("flags"))
        )
        unpaid = flags_table.read(new_flags.schema).filter(
            _has(_ORDERED) & ~_has(_PAID)
        )
        _unmatched_table(spark, target).write(unpaid.select("order_id", outcome), day)

    events.persist()
    try:
        run_concurrently(spark, update_partition, distinct_load_dates(events))
    finally:
        events.unpersist()


def _unmatched_table(spark: SparkSession, target: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{target}/unmatched")


def _has(flag: int) -> Column:
    return F.col("flags").bitwiseAND(flag) != 0
