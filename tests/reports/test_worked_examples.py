"""Test the three daily reports on small inputs with hand-calculated expected results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.reports.pricing import product_mean_price, product_price_tiers
from cartlake.reports.sales import revenue_by_state, sales_consolidated, sales_per_state
from cartlake.schemas import PRODUCT_MEASURES
from cartlake.sources.loads import Load
from tests.support import DAY, DAY_BEFORE, to_multiset, make_rows, write_archive

ONE_SALE = {
    "shop_orders": make_rows(
        "order_id customer_id order_status", ("o1", "c1", "delivered")
    ),
    "order_items": make_rows(
        "order_id product_id price freight_value", ("o1", "p1", "58.90", "13.29")
    ),
    "customers": make_rows("customer_id customer_state", ("c1", "SP")),
    "products": make_rows(
        f"product_id product_category_name {' '.join(PRODUCT_MEASURES)}",
        ("p1", "perfumaria", 40, 287, 1, 225, 16, 10, 14),
    ),
}

TABLES_WITH_GAPS = {
    "shop_orders": make_rows(
        "order_id customer_id order_status load_date",
        ("o1", "c1", "delivered", DAY),
        ("o1", "c1", "delivered", DAY_BEFORE),
        ("o2", "c2", "delivered", DAY),
        ("o3", "c1", "canceled", DAY),
        ("no items", "c3", "delivered", DAY),
        ("o5", "unknown", "delivered", DAY),
        ("o6", "c2", "Delivered", DAY),
        ("o7", "c2", None, DAY),
    ),
    "order_items": make_rows(
        "order_id product_id price",
        ("o1", "p1", "10.00"),
        ("o1", "p1", "10.00"),
        ("o1", "p2", "20.00"),
        ("o2", "p3", "30.00"),
        ("o2", "unlisted", "5.00"),
        ("o2", "p4", None),
        ("o3", "p5", "100.00"),
        ("o5", "p2", "40.00"),
        ("o6", "p6", "60.00"),
        ("o7", "p6", "60.00"),
    ),
    "customers": make_rows(
        "customer_id customer_state", ("c1", "SP"), ("c2", "RJ"), ("c3", "MG")
    ),
    "products": make_rows(
        "product_id product_category_name",
        ("p1", "toys"),
        ("p2", "toys"),
        ("p3", None),
        ("p4", "books"),
        ("p5", "books"),
        ("p6", "books"),
        ("unsold", "garden"),
    ),
}


def collect_price_tiers(spark, source):
    return dict(
        product_price_tiers(spark, source)
        .select("product_id", "price_category")
        .collect()
    )


def test_reports_for_single_sale(spark, tmp_path):
    source = write_archive(tmp_path, ONE_SALE)
    assert sales_per_state(spark, source).collect() == [("SP", Decimal("58.90"))]
    assert sales_consolidated(spark, source).collect() == [
        ("SP", "perfumaria", Decimal("58.90"), 1)
    ]
    assert product_price_tiers(spark, source).collect() == [
        ("p1", "perfumaria", 40, 287, 1, 225, 16, 10, "baixo", "2025", "05", "22")
    ]


def test_unmatched_rows_are_grouped_under_null(spark, tmp_path):
    source = write_archive(tmp_path, TABLES_WITH_GAPS)
    totals_by_state = dict(sales_per_state(spark, source).collect())
    assert totals_by_state == {"SP": 40, "RJ": 35, "MG": None, None: 40}
    assert to_multiset(sales_consolidated(spark, source)) == to_multiset(
        [
            ("SP", "toys", 40, 3),
            ("RJ", None, 35, 2),
            ("RJ", "books", None, 0),
            ("MG", None, None, 0),
            (None, "toys", 40, 1),
        ]
    )


def test_tier_cutoffs_include_all_order_statuses_and_unlisted_products(spark, tmp_path):
    # The mean prices are 5, 10, 30, 30, 60 and 100, so the tier cutoffs are 10 and 30.
    assert collect_price_tiers(spark, write_archive(tmp_path, TABLES_WITH_GAPS)) == {
        "p1": "baixo",
        "p2": "medio",
        "p3": "medio",
        "p4": "alto",
        "p5": "alto",
        "p6": "alto",
        "unsold": None,
    }


def test_tiers_are_null_when_no_price_is_parseable(spark, tmp_path):
    tables = {**ONE_SALE, "order_items": make_rows("product_id price", ("p1", "n/d"))}
    assert collect_price_tiers(spark, write_archive(tmp_path, tables)) == {"p1": None}


def test_item_with_unparseable_price_is_counted_but_adds_no_revenue(spark, tmp_path):
    items = make_rows(
        "order_id product_id price", ("o1", "p1", "1.5"), ("o1", "p1", "x")
    )
    source = write_archive(tmp_path, {**ONE_SALE, "order_items": items})
    assert sales_consolidated(spark, source).first()[2:] == (Decimal("1.50"), 2)
    assert product_mean_price(spark, source).collect() == [("p1", 2, 1, 1.5)]


@pytest.mark.parametrize("kind", ["double", "decimal(10,2)"])
def test_accepts_numeric_price_column(spark, tmp_path, kind):
    load = Load(spark, write_archive(tmp_path, ONE_SALE), DAY)
    items_df = load.items.select("order_id", F.col("price").cast(kind))
    report_df = revenue_by_state(load.orders, items_df, load.customers)
    assert report_df.collect() == [("SP", Decimal("58.90"))]
    assert report_df.dtypes == [
        ("sales_customer_state", "string"),
        ("sales_total", "decimal(18,2)"),
    ]
