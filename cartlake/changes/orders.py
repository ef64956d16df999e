"""Change data capture and upserts from full order snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.changes.merging import (
    write_merge_marker,
    get_merged_versions,
    get_latest_merged_date,
)
from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, as_date, days_before
from cartlake.functions.values import utc_date
from cartlake.operators.compare import compare_value_sets, find_changed_keys
from cartlake.operators.joins import lookup
from cartlake.operators.rows import nulls_last_sort_key, union_by_name
from cartlake.schemas import to_ddl
from cartlake.sources.loads import Load, load_dates, load_versions, read_loads
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.stored import StoredTable

_METADATA_COLUMNS = {
    "first_load_date": "date",
    "last_load_date": "date",
    "is_deleted": "boolean",
}


def diff_orders(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify changed orders as ``insert``, ``delete`` or ``update`` (with the changed columns).

    Most orders do not change, so whole rows are compared first and columns only where rows differ.
    """
    changed_keys = materialize(find_changed_keys(old, new, "order_id"))
    columns = {name: [name] for name in old.columns if name != "order_id"}
    old, new = (
        lookup(orders, changed_keys, ["order_id"], "left_semi") for orders in (old, new)
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    return compare_value_sets(old, new, "order_id", columns).select(
        "order_id",
        F.when(~in_old, "insert")
        .when(~in_new, "delete")
        .otherwise("update")
        .alias("change_type"),
        F.when(in_old & in_new, F.array_join("differing", ",")).alias(
            "changed_columns"
        ),
    )


def order_snapshot_diff(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    days_back: int = 1,
) -> DataFrame:
    """Derive inserts, updates and deletes from two full snapshots of the orders."""
    old_load = Load(spark, source, days_before(load_date, days_back))
    return diff_orders(old_load.orders, Load(spark, source, load_date).orders)


def merge_order_load(
    table: StoredTable,
    orders: DataFrame,
    load_date: DateLike,
    other_loads: DataFrame | None = None,
) -> None:
    """Upsert one snapshot into the table of current orders.

    Each order takes its values from the latest load containing it, deduplicated to the row that
    sorts first. Orders missing from a newer load are soft-deleted with ``is_deleted``. The merge is
    idempotent and order-independent, and a corrected load supersedes earlier data for its date.

    Args:
        other_loads: The other merged loads, with their ``load_date``. Used to restore orders that
            a correction removed from this load.
    """
    load_date = as_date(load_date)
    attributes = [name for name in orders.columns if name != "order_id"]
    observations = _to_order_observations(
        orders.withColumn("load_date", F.lit(load_date))
    )
    stored = table.read(observations.schema)
    if other_loads is not None:
        depends_on_load = F.lit(load_date).isin(
            F.col("first_load_date"), F.col("last_load_date")
        )
        affected_keys = stored.filter(depends_on_load).select("order_id")
        removed_keys = materialize(
            affected_keys.subtract(orders.select("order_id").distinct())
        )
        if not removed_keys.isEmpty():
            stored = stored.join(removed_keys, "order_id", "left_anti")
            restored = lookup(other_loads, removed_keys, ["order_id"], "left_semi")
            observations = observations.unionByName(_to_order_observations(restored))
    observations = union_by_name(
        [observations, stored.withColumn("is_stored", F.lit(True))]
    )
    latest_date = max(load_date, get_latest_merged_date(table))

    load_date_desc = -F.unix_date("last_load_date")
    latest_row = F.min(
        F.struct(
            load_date_desc, "is_stored", nulls_last_sort_key(attributes).alias("row")
        )
    )["row"]
    merged = observations.groupBy("order_id").agg(
        *(latest_row[name].alias(name) for name in attributes),
        F.min("first_load_date").alias("first_load_date"),
        F.max("last_load_date").alias("last_load_date"),
        (F.max("last_load_date") < latest_date).alias("is_deleted"),
    )
    table.replace(merged, note=latest_date.isoformat())


def _to_order_observations(orders: DataFrame) -> DataFrame:
    date_columns = dict.fromkeys(
        ["first_load_date", "last_load_date"], F.col("load_date")
    )
    return (
        orders.filter(F.col("order_id").isNotNull())
        .withColumns(date_columns)
        .drop("load_date")
    )


def orders_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the order snapshots into a current-state table with soft deletes.

    For an existing table, only new or changed loads are merged, regardless of their age.
    """
    table = StoredTable(spark, target or scratch_path(spark, "current-orders"))
    merged_versions = get_merged_versions(table)
    loads = read_loads(spark, source, "shop_orders")
    for day, version in load_versions(spark, source, "shop_orders").items():
        if merged_versions.get(day) != version:
            other_loads = None
            if day <= (latest_date := get_latest_merged_date(table)):
                other_loads = loads.filter(
                    (loads.load_date != day) & (loads.load_date <= latest_date)
                )
            merge_order_load(table, Load(spark, source, day).orders, day, other_loads)
            write_merge_marker(table, day, version)
    column_types = dict(loads.drop("load_date").dtypes)
    return table.read(to_ddl({**column_types, **_METADATA_COLUMNS}))


def count_status_transitions(
    orders: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Count status transitions between consecutive loads, using each order's minimum status."""
    statuses = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "load_date")
        .agg(F.min("order_status").alias("status"))
    )
    # After aggregation, each order has at most one row per load.
    order_window = Window.partitionBy("order_id").orderBy("load_date")
    transitions = statuses.select(
        F.col("load_date").alias("from_load"),
        F.lead("load_date").over(order_window).alias("to_load"),
        F.col("status").alias("from_status"),
        F.lead("status").over(order_window).alias("to_status"),
    )
    consecutive_pairs = [F.lit([*pair]) for pair in pairwise(snapshot_dates)]
    return (
        transitions.filter(F.array("from_load", "to_load").isin(consecutive_pairs))
        .groupBy(*transitions.columns)
        .agg(F.count("*").alias("order_count"))
    )


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count order status transitions between consecutive loads."""
    snapshot_dates = load_dates(spark, source, "shop_orders")
    return count_status_transitions(
        read_loads(spark, source, "shop_orders"), snapshot_dates
    )


def find_late_arriving_orders(
    orders: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return orders that arrived later than the first load on or after their purchase date."""
    observations = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "load_date",
        utc_date("order_purchase_timestamp").alias("purchase_date"),
    )
    earliest_row = F.min(nulls_last_sort_key(["load_date", "purchase_date"]))
    date_array = F.lit(list(snapshot_dates)).cast("array<date>")
    due_date = F.array_min(
        F.filter(date_array, lambda day: day >= F.col("purchase_date"))
    )
    return (
        observations.groupBy("order_id")
        .agg(
            earliest_row["purchase_date"].alias("purchase_date"),
            earliest_row["load_date"].alias("first_seen"),
        )
        .select(
            "order_id",
            "purchase_date",
            due_date.alias("due_load_date"),
            F.col("first_seen").alias("first_load_date"),
        )
        .withColumn("days_late", F.datediff("first_load_date", "due_load_date"))
        .filter(F.col("days_late") > 0)
    )


def late_arriving_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that first appeared in a later load than expected for their purchase date."""
    snapshot_dates = load_dates(spark, source, "shop_orders")
    return find_late_arriving_orders(
        read_loads(spark, source, "shop_orders"), snapshot_dates
    )
