"""Payment mix report for delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.money import sum_money
from cartlake.functions.values import amount, whole_number
from cartlake.operators.joins import lookup
from cartlake.operators.weights import WEIGHT_COLUMN, aggregate_weights
from cartlake.reports.lines import filter_delivered, with_customer_state
from cartlake.sources.loads import Load


def payments_by_state_and_type(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate payments by state and type. Mean installments excludes values below 1."""
    order_states = aggregate_weights(
        with_customer_state(filter_delivered(orders), customers),
        "order_id",
        "customer_state",
    )
    weight = F.col(WEIGHT_COLUMN)
    installments = whole_number("payment_installments")
    valid_weight = F.when(installments >= 1, weight)
    mean_installments = F.sum(installments.cast("double") * valid_weight) / F.sum(
        valid_weight
    )
    return (
        lookup(payments, order_states, ["order_id"], "inner")
        .groupBy("customer_state", "payment_type")
        .agg(
            F.sum(weight).alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_money(amount("payment_value") * weight).alias("paid_total"),
            mean_installments.alias("mean_installments"),
        )
    )


def payment_mix(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Report how delivered orders are paid in each customer state."""
    load = Load(spark, source, load_date)
    return payments_by_state_and_type(load.orders, load.payments, load.customers)
