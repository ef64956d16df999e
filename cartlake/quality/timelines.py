"""Validate order IDs and lifecycle timestamps, and quarantine invalid orders."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.values import TEXT, utc_time
from cartlake.reports.lines import is_delivered
from cartlake.sources.formats import CSV
from cartlake.sources.loads import Load
from cartlake.sources.quarantine import write_with_quarantine
from cartlake.sources.scratch import scratch_path
from cartlake.sources.snapshots import SnapshotTable

# Listed in expected chronological order.
MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
TIMESTAMP_COLUMNS = (*MILESTONES, "order_estimated_delivery_date")


def with_timeline_fault(orders: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the first failed validation rule, or null for valid rows."""
    timestamps = F.col("times")
    parse_failures = [
        F.col(name).isNotNull() & timestamps[name].isNull()
        for name in TIMESTAMP_COLUMNS
    ]
    milestone_times = F.array_compact(
        F.array(*(timestamps[name] for name in MILESTONES))
    )
    failure_reason = (
        F.when(F.col("order_id").isNull() | F.col("customer_id").isNull(), "no_id")
        .when(reduce(or_, parse_failures), "bad_time")
        .when(F.col("order_purchase_timestamp").isNull(), "no_purchase_time")
        .when(milestone_times != F.sort_array(milestone_times), "out_of_order")
        .when(
            is_delivered() & F.col("order_delivered_customer_date").isNull(),
            "no_delivery_time",
        )
    )
    parsed_times = F.struct(*(utc_time(name).alias(name) for name in TIMESTAMP_COLUMNS))
    return (
        orders.withColumn("times", parsed_times)
        .withColumn("fault", failure_reason)
        .drop("times")
    )


def order_timeline_validation(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    target: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Write valid orders, quarantine invalid rows intact, and return the quarantined orders.

    Validation needs the original strings because casting turns unparseable timestamps into nulls.
    If ``source`` is a raw layer, orders are therefore read from the same lake's ``landing_root``.
    """
    load = Load(spark, source, load_date)
    load.protect(target)
    orders = load.orders
    if any(dtype != TEXT for name, dtype in orders.dtypes if name in TIMESTAMP_COLUMNS):
        if landing_root is None:
            raise ValueError(
                f"{source} is typed and hides unreadable times; give a landing_root"
            )
        landing = SnapshotTable(spark, f"{landing_root}/shop_orders", CSV)
        orders = landing.read(load.date).select(*orders.columns)
    validated_df = with_timeline_fault(orders)
    target = target or scratch_path(spark, "validated-orders")
    write_result = write_with_quarantine(
        validated_df, F.col("fault").isNotNull(), target
    )
    return write_result.quarantined.select("order_id", "order_status", "fault")
