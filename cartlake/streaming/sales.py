"""Aggregate delivered revenue by load date and customer state from a stream of order items."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.money import round_to_cents
from cartlake.operators.weights import WEIGHT_COLUMN
from cartlake.reports.lines import (
    filter_delivered,
    aggregate_order_lines,
    with_customer_state,
)
from cartlake.sources.loads import read_loads
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.snapshots import distinct_load_dates
from cartlake.streaming.runtime import read_stream, start_updates
from cartlake.streaming.upserts import UpsertTable

# Revenue is stored unrounded so that batch boundaries cannot introduce rounding differences.
_SCHEMA = (
    "load_date date, customer_state string, revenue decimal(38,6), items_sold bigint"
)


def start_sales_per_state(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each batch of ``items`` to the stored totals. ``orders`` and ``customers`` are static.

    Orders are enriched with the customer state once, rather than per batch, and each batch reads
    only the order partitions for its load dates.
    """
    table = _sales_table(items.sparkSession, target)

    @cache
    def get_enriched_orders() -> DataFrame:
        enriched_orders = with_customer_state(filter_delivered(orders), customers)
        columns = ["order_id", "customer_state", WEIGHT_COLUMN, "load_date"]
        return materialize(enriched_orders.select(*columns), partition_by=["load_date"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch_orders = get_enriched_orders().filter(
            F.col("load_date").isin(distinct_load_dates(batch))
        )
        totals = aggregate_order_lines(
            batch_orders, batch, ["customer_state"], keep_empty_orders=False
        )
        table.upsert(_sum_sales_totals(totals), batch_id)

    return start_updates(
        items.select("load_date", "order_id", "price"), upsert_batch, target, interval
    )


def read_sales_per_state(spark: SparkSession, target: str) -> DataFrame:
    """Return the stored sales report, with one row per load date and customer state."""
    totals = _sales_table(spark, target).read()
    return totals.select(
        "load_date",
        F.col("customer_state").alias("sales_customer_state"),
        round_to_cents("revenue").alias("sales_total"),
        F.col("items_sold").alias("sales_qty_items_sold"),
    )


def stream_sales_per_state(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Process new order items and return the updated revenue by load date and customer state."""
    target = target or scratch_path(spark, "running-sales")
    items = read_stream(spark, source, "order_items", **read_options)
    orders, customers = (
        read_loads(spark, source, name) for name in ("shop_orders", "customers")
    )
    start_sales_per_state(items, orders, customers, target).awaitTermination()
    return read_sales_per_state(spark, target)


def _sales_table(spark: SparkSession, target: str) -> UpsertTable:
    return UpsertTable(spark, target, _SCHEMA, _sum_sales_totals)


def _sum_sales_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("load_date", "customer_state").agg(
        F.try_sum("revenue").alias("revenue"), F.sum("items_sold").alias("items_sold")
    )
