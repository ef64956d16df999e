import random
from collections import Counter
from itertools import permutations

import pytest

from cartlake.models.recommendations import (
    PRIOR_BUYERS,
    product_recommendations,
    recommendation_backtest,
)
from tests.support import (
    DAY,
    to_multiset,
    connect_duckdb,
    make_rows,
    traffic,
    write_archive,
)

SEQUENCES_SQL = f"""
    SELECT customer_unique_id,
           list(product_id ORDER BY
                TRY_CAST(order_purchase_timestamp AS TIMESTAMP), order_id,
                TRY_CAST(regexp_extract(order_item_id, '^[ 0-9]+$') AS BIGINT), product_id)
    FROM shop_orders
    JOIN order_items USING (load_date, order_id)
    JOIN customers USING (load_date, customer_id)
    WHERE load_date = '{DAY}' AND order_status = 'delivered'
      AND customer_unique_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_unique_id
"""
N_BUYERS, ID_BYTES = 2000, 400


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory):
    """Write an archive with long synthetic IDs.

    The first buyer orders 100 products and every other buyer orders three.
    """
    rng = random.Random(5)
    buyer_ids, product_ids = (
        [rng.randbytes(ID_BYTES // 2).hex() for _ in range(n)] for n in (N_BUYERS, 300)
    )
    order_ids = list(map(str, range(N_BUYERS)))
    items = [
        (order, product)
        for order in order_ids
        for product in rng.sample(product_ids, 100 if order == "0" else 3)
    ]
    tables = {
        "shop_orders": make_rows(
            "order_id customer_id order_status",
            *((order, order, "delivered") for order in order_ids),
        ),
        "customers": make_rows(
            "customer_id customer_unique_id", *zip(order_ids, buyer_ids, strict=True)
        ),
        "order_items": make_rows("order_id product_id", *items),
        "products": make_rows("product_id", *zip(product_ids)),
    }
    return write_archive(tmp_path_factory.mktemp("long-ids"), tables)


def brute_force_recommendations(source, k):
    """Yield each buyer's top ``k`` recommendations by scoring every candidate product."""
    conn = connect_duckdb(source)
    histories = {
        buyer: list(dict.fromkeys(ids))
        for buyer, ids in conn.sql(SEQUENCES_SQL).fetchall()
    }
    catalog_ids = {
        row[0]
        for row in conn.sql(f"FROM products WHERE load_date = '{DAY}'").fetchall()
    }
    buyer_counts = Counter(
        product for sequence in histories.values() for product in sequence
    )
    pair_counts = Counter(
        pair for purchased in histories.values() for pair in permutations(purchased, 2)
    )

    def score(product, antecedents):
        rule_scores = [
            pair_counts[antecedent, product] / (buyer_counts[antecedent] + PRIOR_BUYERS)
            for antecedent in antecedents
            if pair_counts[antecedent, product] >= 2
        ]
        return max(
            [buyer_counts[product] / (len(histories) + PRIOR_BUYERS), *rule_scores]
        )

    for buyer, purchased in histories.items():
        ranked = sorted(
            (-score(p, purchased), p)
            for p in (catalog_ids & buyer_counts.keys()).difference(purchased)
        )
        for rank, (negated_score, product) in enumerate(ranked[:k], start=1):
            yield buyer, rank, product, -negated_score


@pytest.mark.parametrize(("name", "k"), [("sample", 5), ("unruly", 2), ("empty", 5)])
def test_pruned_search_matches_brute_force(spark, request, name, k):
    if name == "unruly":
        request.getfixturevalue("as_if_large")
    source = request.getfixturevalue(name)
    result = product_recommendations(spark, source, k=k).drop("because_of")
    assert to_multiset(result) == to_multiset(brute_force_recommendations(source, k))


def test_recommendations_limit_shuffle_bytes_with_long_ids(spark, long_ids):
    with traffic(spark) as io_metrics:
        result = to_multiset(
            product_recommendations(spark, long_ids).drop("because_of")
        )
    assert result == to_multiset(brute_force_recommendations(long_ids, 5))
    assert io_metrics["shuffled"] < 20 * N_BUYERS * ID_BYTES


def test_backtest_limits_shuffle_bytes_with_long_ids(spark, long_ids):
    with traffic(spark) as io_metrics:
        rows = recommendation_backtest(spark, long_ids).collect()
    assert [row.buyer_count for row in rows] == [N_BUYERS, N_BUYERS]
    assert io_metrics["shuffled"] < 20 * N_BUYERS * ID_BYTES


def test_rules_hit_rate_beats_popularity_baseline(spark, large_sample):
    hit_rates = dict(
        recommendation_backtest(spark, large_sample)
        .select("method", "hit_rate")
        .collect()
    )
    assert hit_rates["rules"] > 1.5 * hit_rates["popularity"]


def test_backtest_finds_known_association_without_holdout_leakage(spark, tmp_path):
    """Each buyer orders a book, then its sequel; two thirds order the same bookmark last."""
    purchases = []
    for buyer in range(600):
        products = [f"book {buyer % 20}", f"sequel {buyer % 20}", "bookmark"]
        for month, product in enumerate(products[: 3 if buyer % 3 else 2], start=1):
            purchases.append(
                (f"{9 - month}-{buyer}", str(buyer), product, f"2024-0{month}-01")
            )
    tables = {
        "shop_orders": make_rows(
            "order_id customer_id order_status order_purchase_timestamp",
            *(
                (order, order, "delivered", f"{order_date} 12:00:00")
                for order, _, _, order_date in purchases
            ),
        ),
        "customers": make_rows(
            "customer_id customer_unique_id", *(row[:2] for row in purchases)
        ),
        "order_items": make_rows(
            "order_id product_id", *(row[::2] for row in purchases)
        ),
        "products": make_rows("product_id", *(row[2:3] for row in purchases)),
    }

    hit_rates_df = recommendation_backtest(spark, write_archive(tmp_path, tables))

    assert to_multiset(hit_rates_df) == to_multiset(
        [("rules", 600, 200, 1 / 3), ("popularity", 600, 0, 0.0)]
    )
