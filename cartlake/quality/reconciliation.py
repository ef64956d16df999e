"""Reconcile item revenue with the sales-per-state report, and order totals with payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import sum_money, round_to_cents
from cartlake.functions.values import amount
from cartlake.operators.weights import WEIGHT_COLUMN, join_dimension
from cartlake.reports.lines import is_delivered
from cartlake.reports.sales import STATE_REPORT_TABLES
from cartlake.sources.loads import Load, read_loads


def reconcile_revenue(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute total item revenue, unreported revenue and duplicate-key overcounting per load date.

    ``item_total`` is split into orphan, undelivered and delivered items. The sales-per-state report
    counts delivered items once per matching order and customer row; ``inflation`` is the excess
    caused by this join fan-out.
    """
    join_keys = ["load_date", "order_id"]
    fanout_df = (
        join_dimension(orders, customers, ["load_date", "customer_id"])
        .groupBy(*join_keys)
        .agg(
            F.sum(F.when(is_delivered(), F.col(WEIGHT_COLUMN)).otherwise(0)).alias(
                "times"
            )
        )
    )
    revenue, fanout = F.col("revenue"), F.col("times")
    return (
        items.groupBy(*join_keys)
        .agg(F.sum(amount("price")).alias("revenue"))
        .join(fanout_df, join_keys, "left")
        .groupBy("load_date")
        .agg(
            _unrounded_total(revenue).alias("item_total"),
            _unrounded_total(F.when(fanout.isNull(), revenue)).alias("orphan_total"),
            _unrounded_total(F.when(fanout == 0, revenue)).alias("undelivered_total"),
            _unrounded_total(F.when(fanout > 0, revenue)).alias("delivered_total"),
            _unrounded_total(revenue * fanout).alias("reported_total"),
            _unrounded_total(F.when(fanout > 1, revenue * (fanout - 1))).alias(
                "inflation"
            ),
        )
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile total item revenue with the sales-per-state report for every load date."""
    return reconcile_revenue(
        *(read_loads(spark, source, name) for name in STATE_REPORT_TABLES)
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amount due (prices plus freight) with the amount paid.

    Returns one row per order in either table, with its reconciliation status in ``verdict``.
    """
    price = amount("price")
    freight = amount("freight_value")
    payment = amount("payment_value")
    has_order_id = F.col("order_id").isNotNull()
    due_df = (
        items.filter(has_order_id)
        .groupBy("order_id")
        .agg(
            sum_money(F.coalesce(price + freight, price, freight)).alias("due_total"),
            F.bool_or(price.isNull() | freight.isNull()).alias("items_unreadable"),
        )
    )
    paid_df = (
        payments.filter(has_order_id)
        .groupBy("order_id")
        .agg(
            sum_money(payment).alias("paid_total"),
            F.bool_or(payment.isNull()).alias("payments_unreadable"),
        )
    )
    balance = F.col("paid_total") - F.col("due_total")
    verdict = (
        F.when(F.col("items_unreadable").isNull(), "no_items")
        .when(F.col("payments_unreadable").isNull(), "no_payment")
        .when(F.col("items_unreadable") | F.col("payments_unreadable"), "unreadable")
        .when(balance > 0, "overpaid")
        .when(balance < 0, "underpaid")
        .otherwise("settled")
    )
    return due_df.join(paid_df, "order_id", "full").select(
        "order_id",
        "due_total",
        "paid_total",
        round_to_cents(balance).alias("difference"),
        verdict.alias("verdict"),
    )


def payment_reconciliation(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Reconcile each order's total with its payments."""
    load = Load(spark, source, load_date)
    return reconcile_payments(load.items, load.payments)


def _unrounded_total(amounts: Column) -> Column:
    return F.zeroifnull(F.sum(amounts)).cast("decimal(38,6)")
