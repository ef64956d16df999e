"""Scalability tests for reports: scan pruning, partial limits and avoiding join explosion."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cartlake.models.recommendations import learn_rules
from cartlake.plans.jobs import TABLE_JOBS
from cartlake.reports.baskets import product_families
from cartlake.reports.bestsellers import top_products_per_state
from cartlake.reports.sales import revenue_by_state, sales_consolidated, sales_per_state
from cartlake.schemas import ARCHIVE_COLUMN_TYPES, SHOP_TABLES
from cartlake.sources.loads import Load, archive_path
from tests.support import DAY, to_multiset, get_physical_plan

REPEATS = 50_000


@pytest.fixture(scope="module")
def one_key(spark, tmp_path_factory):
    """Write an archive whose rows all share the same join keys; only customer_unique_id varies."""
    source = str(tmp_path_factory.mktemp("one-key"))
    for name, table in SHOP_TABLES.items():
        overrides = {
            "order_status": F.lit("delivered"),
            "customer_unique_id": F.col("id"),
        }
        type_defaults = {"timestamp": F.lit("2025-01-01 00:00:00")}
        columns = [
            overrides.get(column, type_defaults.get(dtype, F.lit(1))).cast(
                ARCHIVE_COLUMN_TYPES[name][column]
            )
            for column, dtype in table.types.items()
        ]
        df = (
            spark.range(REPEATS)
            .select(*columns, F.lit(DAY))
            .toDF(*table.columns, "load_date")
        )
        df.write.parquet(archive_path(source, name))
    return source


def test_duplicate_keys_multiply_totals_without_join_explosion(spark, one_key):
    assert sales_per_state(spark, one_key).collect() == [("1", REPEATS**3)]
    # Joining products as a fourth table makes the total overflow its output type.
    assert sales_consolidated(spark, one_key).collect() == [
        ("1", "1", None, REPEATS**4)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "category_price_quantiles_approx",
        "delivery_performance",
        "monthly_sales_growth",
        "payment_mix",
        "revenue_reconciliation",
        "top_products_per_state",
    ],
)
def test_job_avoids_join_explosion_on_duplicate_keys(spark, one_key, job):
    """At row-level grain, the first join alone would produce 2.5 billion rows."""
    assert TABLE_JOBS[job](spark, one_key).collect()


@pytest.mark.parametrize("job", ["product_recommendations", "recommendation_backtest"])
def test_recommendations_avoid_join_explosion_on_duplicate_keys(spark, one_key, job):
    """Every customer already bought the only product, leaving nothing to recommend or hold out."""
    assert TABLE_JOBS[job](spark, one_key).collect() == []


def test_identical_large_orders_avoid_product_pair_explosion(spark):
    items_df = spark.range(2 * REPEATS).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    assert to_multiset(product_families(items_df).drop("product_id")) == {
        (0, REPEATS): REPEATS
    }

    purchases_df = items_df.selectExpr(
        "order_id customer_unique_id", "product_id", "product_id + 1 step"
    )
    assert learn_rules(purchases_df, items_df).count() == REPEATS


@pytest.mark.parametrize("large", [False, True])
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, unruly, capsys, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    load = Load(spark, unruly, DAY)

    plan = get_physical_plan(
        revenue_by_state(load.orders, load.items, load.customers), capsys
    )

    assert plan.count("EqualTo(load_date,2025-05-22)") == 3
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,price:string,load_date:date>" in plan
    assert ("_salt" in plan) == large


def test_top_products_uses_partial_window_group_limit(spark, unruly, capsys):
    plan = get_physical_plan(top_products_per_state(spark, unruly), capsys)
    assert re.search(r"row_number\(\), 10, Partial", plan)
