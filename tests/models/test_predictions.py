"""Tests for the supervised models: holdout accuracy, label leakage and edge-case input."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cartlake.models import late_delivery
from cartlake.models.categories import product_category_model
from cartlake.models.demand import state_demand_forecast
from cartlake.models.freight import freight_model
from cartlake.models.late_delivery import late_delivery_model
from cartlake.schemas import ARCHIVE_COLUMN_TYPES
from cartlake.sources.loads import Load, archive_path
from tests.support import DAY, to_multiset, connect_duckdb, make_rows, write_archive

DELIVERIES_SQL = f"""
    SELECT order_id,
           TRY_CAST(order_purchase_timestamp AS DATE) AS bought,
           TRY_CAST(order_delivered_customer_date AS DATE)
               > TRY_CAST(order_estimated_delivery_date AS DATE) AS is_late
    FROM shop_orders
    WHERE load_date = '{DAY}' AND order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND is_late IS NOT NULL
"""
SHIPMENTS_SQL = f"""
    SELECT order_id, order_item_id, TRY_CAST(freight_value AS DECIMAL(24, 6)) AS freight,
           TRY_CAST(shipping_limit_date AS DATE) < '2025-03-01' AS is_training
    FROM order_items
    WHERE load_date = '{DAY}' AND order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1 AND freight > 0
"""
PRODUCTS_SQL = f"""
    SELECT product_id,
           CASE WHEN product_category_name IS NULL THEN 'missing'
                WHEN product_id[-1] IN ('0', '1', '2') THEN 'holdout' END AS case_role,
           product_category_name
    FROM products
    WHERE load_date = '{DAY}' AND product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
"""
WEEKS_SQL = f"""
    SELECT customer_state,
           floor((TRY_CAST(order_purchase_timestamp AS DATE) - DATE '2024-01-01') / 7) AS week,
           count(DISTINCT order_id)
    FROM shop_orders JOIN customers USING (load_date, customer_id)
    WHERE load_date = '{DAY}' AND customer_state IS NOT NULL AND order_id IS NOT NULL AND week >= 0
    GROUP BY ALL
"""


@pytest.fixture(params=["large_sample", "sample", "unruly", "empty"])
def source(request):
    if request.param == "unruly":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def copy_archive_with_update(source, target_dir, table, column, value, condition):
    """Copy an archive, setting one column to ``value`` in rows that match ``condition``."""
    conn = connect_duckdb(source)
    replace_clause = (
        f"REPLACE (CASE WHEN {condition} THEN {value} ELSE {column} END AS {column})"
    )
    for name in ARCHIVE_COLUMN_TYPES:
        relation = conn.sql(
            f"SELECT * {replace_clause if name == table else ''} FROM {name}"
        )
        relation.to_parquet(archive_path(str(target_dir), name))
    return str(target_dir)


def test_late_orders_get_higher_probabilities(spark, source):
    expected = (
        connect_duckdb(source)
        .sql(DELIVERIES_SQL)
        .filter("bought >= '2025-02-01'")
        .fetchall()
    )
    rows = late_delivery_model(spark, source).collect()

    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (order_id, is_late) for order_id, _, is_late in expected
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)
    late_probs, on_time_probs = (
        np.array([row.late_probability for row in rows if row.is_late == label])
        for label in (True, False)
    )
    if len(rows) > 500:
        roc_auc = np.mean((np.sign(late_probs[:, None] - on_time_probs) + 1) / 2)
        assert roc_auc >= 0.7


def test_freight_model_beats_median_baseline(spark, source):
    shipments = connect_duckdb(source).sql(SHIPMENTS_SQL).fetchall()
    rows = freight_model(spark, source).collect()

    assert to_multiset(row[:3] for row in rows) == to_multiset(
        shipment[:3] for shipment in shipments if shipment[3] is False
    )
    assert all(0 <= row.predicted_freight < math.inf for row in rows)
    if len(rows) > 500:
        actual, predicted = np.array([row[2:] for row in rows], dtype=float).T
        train_median = np.median(
            [float(shipment[2]) for shipment in shipments if shipment[3]]
        )
        assert np.median(abs(actual - predicted)) <= 0.4 * np.median(
            abs(actual - train_median)
        )


def test_category_model_beats_majority_class_baseline(spark, source):
    products = connect_duckdb(source).sql(PRODUCTS_SQL).fetchall()
    train_counts = Counter(category for _, role, category in products if role is None)
    rows = product_category_model(spark, source).collect()

    assert to_multiset(row[:3] for row in rows) == to_multiset(
        product for product in products if product[1]
    )
    assert all(row.predicted_category in train_counts for row in rows)
    holdout = [row for row in rows if row.case_role == "holdout"]
    if len(holdout) > 100:
        accuracy = np.mean(
            [row.product_category_name == row.predicted_category for row in holdout]
        )
        baseline_accuracy = np.mean(
            [
                row.product_category_name == max(train_counts, key=train_counts.get)
                for row in holdout
            ]
        )
        assert accuracy >= baseline_accuracy + 0.3


def test_demand_forecast_beats_weekly_mean_baseline(spark, source):
    order_counts = {
        (state, week): n
        for state, week, n in connect_duckdb(source).sql(WEEKS_SQL).fetchall()
    }
    weekly_means = Counter()
    for (state, week), n_orders in order_counts.items():
        if week < 65:
            weekly_means[state] += n_orders / 65
    rows = state_demand_forecast(spark, source).collect()

    week_starts = {
        65: "2025-03-31",
        66: "2025-04-07",
        67: "2025-04-14",
        68: "2025-04-21",
    }
    assert to_multiset(
        (state, str(week_start), actual) for state, week_start, actual, _ in rows
    ) == to_multiset(
        (state, week_starts[week], order_counts.get((state, week), 0))
        for state in weekly_means
        for week in week_starts
    )
    assert all(0 <= row.forecast_orders < math.inf for row in rows)
    if sum(weekly_means.values()) * 65 > 10_000:
        squared_error = sum(
            (row.actual_orders - row.forecast_orders) ** 2 for row in rows
        )
        assert squared_error <= 0.1 * sum(
            (row.actual_orders - weekly_means[row[0]]) ** 2 for row in rows
        )


@pytest.mark.parametrize(
    ("job", "key_width", "table", "column", "value", "condition"),
    [
        (
            late_delivery_model,
            1,
            "shop_orders",
            "order_delivered_customer_date",
            "'2030-01-01 00:00:00'",
            "TRY_CAST(order_purchase_timestamp AS DATE) >= '2025-02-01'",
        ),
        (
            freight_model,
            2,
            "order_items",
            "freight_value",
            "'999'",
            "TRY_CAST(shipping_limit_date AS DATE) >= '2025-03-01'",
        ),
        (
            product_category_model,
            1,
            "products",
            "product_category_name",
            "'x'",
            "product_id[-1] < '3'",
        ),
        (
            state_demand_forecast,
            2,
            "shop_orders",
            "order_purchase_timestamp",
            "'2025-04-01 00:00:00'",
            "TRY_CAST(order_purchase_timestamp AS DATE) >= '2025-03-31'",
        ),
    ],
    ids=["late delivery", "freight", "category", "demand"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_sample, tmp_path, job, key_width, table, column, value, condition
):
    modified_source = copy_archive_with_update(
        small_sample, tmp_path, table, column, value, condition
    )
    before, after = (
        {row[:key_width]: row[-1] for row in job(spark, source).collect()}
        for source in (small_sample, modified_source)
    )
    assert before
    assert {key: after[key] for key in before} == pytest.approx(before)


def test_saved_model_scores_undelivered_orders(spark, small_sample, tmp_path):
    late_delivery_model(spark, small_sample, model_path=str(tmp_path / "model"))
    load = Load(spark, small_sample, DAY)
    unlabeled_df = late_delivery.build_delivery_features(
        load.orders, load.customers
    ).filter("is_late IS NULL")

    scored = late_delivery.score(
        PipelineModel.load(str(tmp_path / "model")), unlabeled_df
    ).collect()

    assert scored
    assert all(0 < row.late_probability < 1 for row in scored)


@pytest.mark.parametrize("training_cases", [0, 1, 3])
def test_models_handle_empty_or_small_constant_training_sets(
    spark, tmp_path, training_cases
):
    timestamps = {"new0": "2025-04-01 00:00:00"}
    timestamps |= {f"{n}old": "2024-04-01 00:00:00" for n in range(training_cases)}
    tables = {
        "shop_orders": make_rows(
            "order_id order_purchase_timestamp order_delivered_customer_date "
            "order_estimated_delivery_date",
            *((key, ts, ts, ts) for key, ts in timestamps.items()),
        ),
        "order_items": make_rows(
            "order_id shipping_limit_date order_item_id freight_value",
            *((key, ts, "1", "8") for key, ts in timestamps.items()),
        ),
        "products": make_rows(
            "product_id product_category_name", *((key, "") for key in timestamps)
        ),
    }
    source = write_archive(tmp_path, tables)

    jobs = (late_delivery_model, freight_model, product_category_model)
    predictions = [row[-1] for job in jobs for row in job(spark, source).collect()]

    assert predictions == (
        [0, pytest.approx(8), ""] if training_cases else [0.5, 0, None]
    )
