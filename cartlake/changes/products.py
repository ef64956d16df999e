"""Product history (SCD Type 2) and price tier transitions."""

from __future__ import annotations

from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.changes.merging import (
    write_merge_marker,
    get_merged_versions,
    get_latest_merged_date,
)
from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, as_date, days_before
from cartlake.operators.rows import deduplicate_by_key
from cartlake.reports.pricing import exact_tiers
from cartlake.session import run_concurrently
from cartlake.sources.loads import Load, load_versions, read_loads
from cartlake.sources.scratch import scratch_path
from cartlake.sources.stored import StoredTable


def apply_scd2_snapshot(
    history: DataFrame, products: DataFrame, load_date: DateLike
) -> DataFrame:
    """Apply a product snapshot to an SCD Type 2 history with ``valid_from`` and ``valid_to``.

    Versions of missing or changed products are closed on ``load_date`` (exclusive), and new or
    changed products get a version starting on that date. Changes merged on or after that date are
    rolled back first, so a load can be reapplied, including after a correction.
    """
    effective_date = F.lit(as_date(load_date))
    history = history.filter(F.col("valid_from") < effective_date).withColumn(
        "valid_to", F.when(F.col("valid_to") < effective_date, F.col("valid_to"))
    )
    version = F.struct(*products.columns)
    is_open = F.col("valid_to").isNull()
    current = history.filter(is_open).select(
        "product_id", version.alias("known"), "valid_from"
    )
    incoming = deduplicate_by_key(products, ["product_id"]).select(
        "product_id", version.alias("seen")
    )

    has_changed = ~F.col("known").eqNullSafe(F.col("seen"))
    existing_version = F.struct(
        F.col("known").alias("version"),
        "valid_from",
        F.when(has_changed, effective_date).alias("valid_to"),
    )
    new_version = F.struct(
        F.when(has_changed, F.col("seen")).alias("version"),
        effective_date.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    return (
        current.join(incoming, "product_id", "full")
        .select(F.inline(F.array(existing_version, new_version)))
        .filter(F.col("version").isNotNull())
        .select("version.*", "valid_from", "valid_to")
        .unionByName(history.filter(~is_open))
    )


def read_history(table: StoredTable, products: DataFrame) -> DataFrame:
    """Read the history with the ``products`` schema plus validity dates; empty if never written."""
    null_date = F.lit(None).cast("date")
    return table.read(
        products.withColumns({"valid_from": null_date, "valid_to": null_date}).schema
    )


def merge_product_load(
    table: StoredTable,
    products: DataFrame,
    load_date: DateLike,
    roll_back: bool = False,
) -> None:
    """Merge one snapshot into the stored history.

    Loads must be merged in date order unless ``roll_back`` is set, which discards later history.
    """
    load_date = as_date(load_date)
    if load_date < get_latest_merged_date(table) and not roll_back:
        raise ValueError(
            f"the history under {table.root} already goes beyond {load_date}"
        )
    updated_history = apply_scd2_snapshot(
        read_history(table, products), products, load_date
    )
    table.replace(updated_history, note=load_date.isoformat())


def product_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from the daily product snapshots, with one row per version.

    An existing history is rolled back to the earliest new or changed load, and all loads from that
    date onward are replayed.
    """
    table = StoredTable(spark, target or scratch_path(spark, "product-history"))
    source_versions = load_versions(spark, source, "products")
    merged_versions = get_merged_versions(table)
    latest_date = get_latest_merged_date(table)

    def is_already_merged(day: date) -> bool:
        return day <= latest_date and merged_versions.get(day) == source_versions[day]

    for day in dropwhile(is_already_merged, source_versions):
        merge_product_load(
            table, Load(spark, source, day).products, day, roll_back=True
        )
        write_merge_marker(table, day, source_versions[day])
    return read_history(table, read_loads(spark, source, "products").drop("load_date"))


def count_tier_transitions(old_items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Count products by old and new exact price tier; a null tier means no sales in that load."""
    old_tiers, new_tiers = (
        tiers.filter(F.col("product_id").isNotNull()).select(
            "product_id", "price_category"
        )
        for tiers in run_concurrently(
            old_items.sparkSession, exact_tiers, [old_items, new_items]
        )
    )
    return (
        old_tiers.toDF("product_id", "old_tier")
        .join(new_tiers.toDF("product_id", "new_tier"), "product_id", "full")
        .groupBy("old_tier", "new_tier")
        .agg(F.count("*").alias("product_count"))
    )


def price_tier_migration(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    days_back: int = 30,
) -> DataFrame:
    """Count the products that moved between price tiers since an earlier load."""
    old_load = Load(spark, source, days_before(load_date, days_back))
    return count_tier_transitions(old_load.items, Load(spark, source, load_date).items)
