"""Check that approximate results are within their error bounds of exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from cartlake.quality.keys import frequent_keys_approx
from cartlake.reports.pricing import (
    CATALOG_COLUMNS,
    PRICE_QUANTILES,
    category_price_quantiles_approx,
    price_cuts_approx,
    product_price_tiers,
)
from tests.support import DAY, to_multiset, connect_duckdb

MEAN_PRICES_SQL = """
    SELECT load_date, product_id, avg(TRY_CAST(price AS DECIMAL(24, 6))) AS mean
    FROM order_items GROUP BY ALL
"""


@pytest.fixture(params=["large_sample", "unruly", "empty"])
def source(request):
    if request.param == "unruly":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_near_rank(value, sorted_values, quantile):
    """Assert that ``value`` is in ``sorted_values`` and within 1% rank error of ``quantile``."""
    value, eps = float(value), abs(float(value)) * 1e-9
    left = bisect_left(sorted_values, value - eps)
    right = bisect_right(sorted_values, value + eps)
    assert left < right
    rank_tolerance = 0.01 * len(sorted_values) + 1
    assert (
        left + 1 - rank_tolerance
        <= quantile * len(sorted_values)
        <= right + rank_tolerance
    )


def test_price_cuts(spark, source):
    query = f"SELECT load_date, list(mean ORDER BY mean) FILTER (mean NOT NULL) FROM ({MEAN_PRICES_SQL})"
    means = dict(connect_duckdb(source).sql(f"{query} GROUP BY ALL").fetchall())
    cutoffs = price_cuts_approx(spark, source).collect()
    assert to_multiset(row[:2] for row in cutoffs) == to_multiset(
        (day, len(values)) for day, values in means.items()
    )
    for row in cutoffs:
        assert_near_rank(row.low_cut, means[row.load_date], 0.33)
        assert_near_rank(row.high_cut, means[row.load_date], 0.66)


def test_price_tiers(spark, source):
    conn = connect_duckdb(source)
    means = {
        product: mean
        for day, product, mean in conn.sql(MEAN_PRICES_SQL).fetchall()
        if day == DAY
    }
    expected_products = conn.sql(f"FROM products WHERE load_date = '{DAY}'").select(
        *CATALOG_COLUMNS
    )
    sorted_means = sorted(mean for mean in means.values() if mean is not None)
    tier_bounds = {"baixo": (0, 0.34), "medio": (0.32, 0.67), "alto": (0.65, 1)}

    catalog_df = product_price_tiers(spark, source)

    assert to_multiset(catalog_df.select(*CATALOG_COLUMNS)) == to_multiset(
        expected_products.fetchall()
    )
    for row in catalog_df.collect():
        if row.product_id is None or row.product_id not in means:
            assert row.price_category is None
        elif means[row.product_id] is None:
            assert row.price_category == "alto"
        else:
            low, high = (
                quantile * len(sorted_means)
                for quantile in tier_bounds[row.price_category]
            )
            assert (
                low - 1 <= bisect_left(sorted_means, means[row.product_id]) <= high + 1
            )


def test_category_price_quantiles(spark, source):
    query = f"""
        SELECT product_category_name, list_sort(list(TRY_CAST(price AS DECIMAL(24, 6))::DOUBLE))
        FROM order_items LEFT JOIN products USING (load_date, product_id)
        WHERE load_date = '{DAY}' AND TRY_CAST(price AS DECIMAL(24, 6)) IS NOT NULL
        GROUP BY ALL
    """
    prices = dict(connect_duckdb(source).sql(query).fetchall())
    rows = category_price_quantiles_approx(spark, source).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (name, len(values)) for name, values in prices.items()
    )
    for row in rows:
        for name, quantile in PRICE_QUANTILES.items():
            assert_near_rank(row[name], prices[row.product_category_name], quantile)


def test_frequent_keys(spark, source):
    query = """
        SELECT name, id, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM order_items UNPIVOT (id FOR name IN (product_id, seller_id))
        GROUP BY name, id
    """
    estimates = {
        row[:2]: row[2] for row in frequent_keys_approx(spark, source).collect()
    }
    for column, value, exact_count, total in (
        connect_duckdb(source).sql(query).fetchall()
    ):
        estimate = estimates.pop((column, value), None)
        if estimate is None:
            assert exact_count < 0.005 * total
        else:
            assert exact_count >= 0.004 * total
            assert abs(estimate - exact_count) <= 0.001 * total
    assert estimates == {}
