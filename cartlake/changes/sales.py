"""Incremental updates and restatements of published revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, days_before
from cartlake.functions.money import sum_money, round_to_cents
from cartlake.functions.values import utc_month
from cartlake.operators.rows import union_by_name
from cartlake.reports.lines import filter_delivered, aggregate_order_lines
from cartlake.reports.sales import revenue_by_state_and_category
from cartlake.sources.loads import Load
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.stored import StoredTable

GROUP_COLUMNS = ("sales_state", "sales_product_category")
METRIC_COLUMNS = ("sales_total", "sales_qty_items_sold")


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two consolidated reports and return each group's new metrics and ``change_type``."""
    # Wrap the join keys in a struct to make the join null-safe on state and category.
    before, after = (
        report.select(
            F.struct(*GROUP_COLUMNS).alias("group"),
            F.struct(*METRIC_COLUMNS).alias(side),
        )
        for report, side in ((old, "before"), (new, "after"))
    )
    change_type = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .when(F.col("before") == F.col("after"), "keep")
        .otherwise("update")
    )
    return before.join(after, "group", "full").select(
        "group.*", "after.*", change_type.alias("change_type")
    )


def apply_changes(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to the report. Idempotent, because changes hold totals rather than deltas."""
    changed_rows = changes.filter(F.col("change_type") != "keep")
    changed_keys = changed_rows.select(F.struct(*GROUP_COLUMNS).alias("group"))
    unchanged_rows = report.join(
        changed_keys, F.struct(*GROUP_COLUMNS) == F.col("group"), "left_anti"
    )
    upserts = changed_rows.filter(F.col("change_type") != "delete").drop("change_type")
    return unchanged_rows.unionByName(upserts)


def sales_incremental_update(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    target: str | None = None,
) -> DataFrame:
    """Update the stored consolidated report from a load and return the changes.

    If no report is stored yet, the table is first initialized from the previous day's load.
    """
    table = StoredTable(spark, target or scratch_path(spark, "consolidated-sales"))
    load = Load(spark, source, load_date)
    load.protect(target)
    if table.current() is None:
        previous_load = Load(spark, source, days_before(load_date))
        table.replace(
            _build_sales_report(previous_load), note=previous_load.date.isoformat()
        )
    report = _build_sales_report(load)
    stored = table.read(report.schema)
    changes = materialize(diff_reports(stored, report))
    table.replace(apply_changes(stored, changes), note=load.date.isoformat())
    return changes


def revenue_by_purchase_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return unrounded monthly ``revenue``, counting each delivered order in its earliest month."""
    order_months = (
        filter_delivered(orders)
        .groupBy("order_id")
        .agg(F.min(utc_month("order_purchase_timestamp")).alias("purchase_month"))
    )
    totals = aggregate_order_lines(
        order_months, items, ["purchase_month"], keep_empty_orders=False
    )
    return totals.select("purchase_month", "revenue")


def compare_monthly_revenue(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the totals and ``difference`` of two ``revenue_by_purchase_month`` results."""
    combined = union_by_name(
        [
            old.withColumnRenamed("revenue", "old"),
            new.withColumnRenamed("revenue", "new"),
        ]
    )
    return (
        combined.groupBy("purchase_month")
        .agg(sum_money("old").alias("old_total"), sum_money("new").alias("new_total"))
        .withColumn(
            "difference",
            round_to_cents(F.zeroifnull("new_total") - F.zeroifnull("old_total")),
        )
    )


def sales_restatement(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    days_back: int = 30,
) -> DataFrame:
    """Show how deliveries, refunds and corrections restated each purchase month's revenue."""
    loads = (
        Load(spark, source, day)
        for day in (days_before(load_date, days_back), load_date)
    )
    return compare_monthly_revenue(
        *(revenue_by_purchase_month(load.orders, load.items) for load in loads)
    )


def _build_sales_report(load: Load) -> DataFrame:
    return revenue_by_state_and_category(
        load.orders, load.items, load.products, load.customers
    )
