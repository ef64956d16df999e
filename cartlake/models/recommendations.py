"""Recommend products to each buyer using co-purchase association rules.

The model is a table of *anchor* -> *product* rules mined from each buyer's full purchase history.
Rules are scored by confidence (the share of the anchor's buyers who also bought the product) and
need a minimum support of two buyers. Overall popularity is an extra set of rules whose null anchor
applies to every buyer. A product gets the highest score of any applicable rule.

Buyers are never cross-joined with the catalog. For a buyer with ``m`` purchased products, the top
``k`` must be among the top ``k + m`` rules of some anchor, so joining only those rules still gives
an exact result.

Training and scoring shuffle each purchase many times, so buyer and product IDs are
dictionary-encoded as integers.
"""

from __future__ import annotations

from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike
from cartlake.functions.values import utc_time, whole_number
from cartlake.operators.codes import (
    build_codebook,
    decode,
    encode,
    build_ordered_codebook,
)
from cartlake.operators.joins import (
    SkewedKeys,
    repartition_unless_skewed,
    lookup,
    sample_skew_concurrently,
    skew_join,
)
from cartlake.operators.pairs import repeated_pairs, stand_ins, twin_items
from cartlake.operators.ranking import running_sums, top_k
from cartlake.operators.rows import nulls_last_sort_key, union_by_name
from cartlake.reports.buyers import BUYER, known_buyers
from cartlake.reports.lines import filter_delivered
from cartlake.session import run_concurrently
from cartlake.sources.loads import Load
from cartlake.sources.scratch import materialize

# Smoothing term added to each anchor's buyer count, so that two out of two does not score 1.0.
PRIOR_BUYERS = 20

# A buyer has at most depth^2 candidates (depth = k + m). Up to this depth, one task handles them.
_MAX_COLLECTED_DEPTH = 64


class _EncodedInputs(NamedTuple):
    """Dictionary-encoded purchases and products, with the buyer and product codebooks."""

    purchases: DataFrame
    products: DataFrame
    buyer_codes: DataFrame
    product_codes: DataFrame


def build_purchase_sequences(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Number each buyer's delivered products by first purchase, from ``step`` 1 to ``step_total``.

    Purchases are sorted by order time, then by item position within the order. Both sides of each
    join are pre-aggregated, so duplicates and repeat orders do not fan out a customer's buyers.
    """
    order_key = ["order_id"]
    customer_key = ["customer_id"]
    bought_at = utc_time("order_purchase_timestamp").alias("bought_at")
    position = whole_number("order_item_id").alias("position")
    orders = (
        filter_delivered(orders)
        .dropna(subset=order_key + customer_key)
        .select(*order_key, *customer_key, bought_at)
    )
    items = items.dropna(subset=[*order_key, "product_id"]).select(
        *order_key, "product_id", position
    )
    customer_buyers = (
        known_buyers(customers).dropna(subset=customer_key).select(*customer_key, BUYER)
    )

    hot_keys = sample_skew_concurrently((orders, order_key), (items, order_key))
    deduped_orders = _min_time_per_group(
        repartition_unless_skewed(orders, order_key, hot_keys), "bought_at"
    )
    deduped_items = _min_time_per_group(
        repartition_unless_skewed(items, order_key, hot_keys), "position"
    )
    sort_key = nulls_last_sort_key(["bought_at", "order_id", "position"]).alias(
        "moment"
    )
    lines = skew_join(deduped_orders, deduped_items, order_key, "inner", hot=hot_keys)
    lines = materialize(
        lines.select(*customer_key, "product_id", sort_key), compression="zstd"
    )

    hot_keys = sample_skew_concurrently(
        (lines, customer_key), (customer_buyers, customer_key)
    )
    customer_products = _min_time_per_group(
        repartition_unless_skewed(lines, customer_key, hot_keys), "moment"
    )
    customer_buyers = repartition_unless_skewed(
        customer_buyers, customer_key, hot_keys
    ).distinct()
    purchases = skew_join(
        customer_products, customer_buyers, customer_key, "inner", hot=hot_keys
    )
    purchases = materialize(
        purchases.select(BUYER, "product_id", "moment"), compression="zstd"
    )
    return materialize(_assign_purchase_steps(purchases), compression="zstd")


def learn_rules(purchases: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Mine association rules (``anchor``, ``product_id``, ``score``) for products in the catalog.

    Popularity rules have a null anchor. Products with identical buyer sets are equivalent and share
    a ``twin`` value: a buyer has all of them or none, and their scores are equal. One
    representative therefore serves as the group's anchor, and only the group's first ``k`` products
    can appear in any buyer's top ``k``.
    """
    buyer_products = purchases.select(BUYER, "product_id")
    catalog_ids = products.select("product_id").distinct()
    item_groups = twin_items(buyer_products)
    directed_rules = [
        F.struct(
            F.col(f"item_{anchor}").alias("anchor"),
            F.col(f"item_{consequent}").alias("twin"),
            (F.col("shared") / (F.col(f"baskets_{anchor}") + PRIOR_BUYERS)).alias(
                "score"
            ),
        )
        for anchor, consequent in permutations("ab")
    ]
    group_rules = repeated_pairs(stand_ins(buyer_products, item_groups)).select(
        F.inline(F.array(*directed_rules))
    )
    catalog_groups = item_groups.toDF("product_id", "twin").join(
        catalog_ids, "product_id", "left_semi"
    )
    top_per_group = top_k(catalog_groups, ["twin"], ["product_id"], k, rank="place")
    product_rules = lookup(group_rules, top_per_group, ["twin"], "inner").select(
        "anchor", "product_id", "score"
    )

    buyer_count = purchases.filter(F.col("step") == 1).count()
    popularity = (F.count("*") / (buyer_count + PRIOR_BUYERS)).alias("score")
    popularity_rules = (
        buyer_products.groupBy("product_id")
        .agg(popularity)
        .join(catalog_ids, "product_id", "left_semi")
    )
    return union_by_name([product_rules, popularity_rules])


def recommend(purchases: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products, with the anchor in ``because_of``."""
    # Wrap the anchor in a struct to make the join null-safe.
    anchor_key = F.struct("anchor").alias("key")
    order_by = [F.desc("score"), F.asc("product_id")]
    ranked = running_sums(rules, ["anchor"], order_by, {"position": F.lit(1)})
    ranked = materialize(
        ranked.select(
            anchor_key,
            _rank_bucket(F.col("position"), k).alias("band"),
            "position",
            *rules.columns,
        )
    )

    buyer_products = purchases.select(BUYER, "product_id")
    depths = buyer_products.groupBy(BUYER).agg((F.count("*") + k).alias("depth"))
    anchors = lookup(buyer_products.toDF(BUYER, "anchor"), depths, [BUYER], "inner")
    buckets = F.explode(F.sequence(F.lit(0), _rank_bucket(F.col("depth"), k))).alias(
        "band"
    )
    anchor_buckets = materialize(
        union_by_name([anchors, depths]).select(BUYER, "depth", anchor_key, buckets)
    )

    join_keys = ["key", "band"]
    hot_keys = sample_skew_concurrently(
        (anchor_buckets, join_keys), (ranked, join_keys)
    )

    def generate_candidates(buyer_anchors: DataFrame) -> DataFrame:
        """Return the rules matching these buyers, plus their purchases with a null score."""
        matched = skew_join(buyer_anchors, ranked, join_keys, "inner", hot=hot_keys)
        matched = matched.filter(F.col("position") <= F.col("depth")).select(
            BUYER, *rules.columns
        )
        purchased = buyer_anchors.filter(
            F.col("key.anchor").isNotNull() & (F.col("band") == 0)
        )
        return union_by_name(
            [matched, purchased.select(BUYER, F.col("key.anchor").alias("product_id"))]
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        best_rule = F.max(F.struct("score", "anchor"))
        scored = candidates.groupBy(BUYER, "product_id").agg(
            best_rule["score"].alias("score"),
            best_rule["anchor"].alias("because_of"),
            F.bool_or(F.col("score").isNull()).alias("is_owned"),
        )
        unpurchased = scored.filter(~F.col("is_owned"))
        return top_k(unpurchased, [BUYER], order_by, k, rank="recommendation_rank")

    is_heavy_buyer = F.col("depth") > _MAX_COLLECTED_DEPTH
    regular_candidates = generate_candidates(
        anchor_buckets.filter(~is_heavy_buyer)
    ).repartition(BUYER)
    return union_by_name(
        [
            select_top_k(regular_candidates),
            select_top_k(generate_candidates(anchor_buckets.filter(is_heavy_buyer))),
        ]
    ).select(BUYER, "recommendation_rank", "product_id", "score", "because_of")


def product_recommendations(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    k: int = 5,
) -> DataFrame:
    """Recommend catalog products to every buyer with a delivered purchase."""
    load = Load(spark, source, load_date)
    purchases = build_purchase_sequences(load.orders, load.items, load.customers)
    encoded = _encode_inputs(purchases, load.products)
    recommendations = recommend(
        encoded.purchases, learn_rules(encoded.purchases, encoded.products, k), k
    )
    for column in ("because_of", "product_id"):
        recommendations = decode(recommendations, column, encoded.product_codes)
    return decode(recommendations, BUYER, encoded.buyer_codes)


def compute_hit_rates(
    purchases: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Compute the leave-last-out hit rate at ``k`` for buyers with more than one product.

    Returns one row for the ``rules`` model and one for the ``popularity`` baseline.
    """
    step = F.col("step")
    step_total = F.col("step_total")
    is_holdout = (step == step_total) & (step_total > 1)
    holdout_df = purchases.filter(is_holdout)
    history_df = purchases.filter(step < step_total)
    rules = materialize(learn_rules(purchases.filter(~is_holdout), products, k))
    rules_by_method = {
        "rules": rules,
        "popularity": rules.filter(F.col("anchor").isNull()),
    }

    def evaluate_method(method: str) -> DataFrame:
        joined = holdout_df.join(
            recommend(history_df, rules_by_method[method], k),
            [BUYER, "product_id"],
            "left",
        )
        return joined.withColumn("method", F.lit(method))

    return (
        union_by_name(
            run_concurrently(purchases.sparkSession, evaluate_method, rules_by_method)
        )
        .groupBy("method")
        .agg(
            F.count("*").alias("buyer_count"),
            F.count("recommendation_rank").alias("hit_count"),
        )
        .withColumn("hit_rate", F.col("hit_count") / F.col("buyer_count"))
    )


def recommendation_backtest(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    k: int = 5,
) -> DataFrame:
    """Backtest recommendations on each buyer's last purchase against a popularity baseline."""
    load = Load(spark, source, load_date)
    encoded = _encode_inputs(
        build_purchase_sequences(load.orders, load.items, load.customers), load.products
    )
    return compute_hit_rates(encoded.purchases, encoded.products, k)


def _min_time_per_group(df: DataFrame, time_column: str) -> DataFrame:
    """Return the minimum ``time_column``, grouped by all other columns."""
    return df.groupBy(*df.drop(time_column).columns).agg(
        F.min(time_column).alias(time_column)
    )


def _assign_purchase_steps(purchases: DataFrame) -> DataFrame:
    """Number each buyer's products by earliest ``moment``, splitting skewed buyers across tasks."""
    order_by = ["moment", "product_id"]
    skewed_buyers = SkewedKeys(purchases, [BUYER]).of([BUYER])
    skewed_dfs = []
    if skewed_buyers is not None:
        first_purchases = _min_time_per_group(
            purchases.join(F.broadcast(skewed_buyers), BUYER, "left_semi"), "moment"
        )
        skewed_dfs.append(
            running_sums(first_purchases, [BUYER], order_by, {"step": F.lit(1)})
        )
        purchases = purchases.join(F.broadcast(skewed_buyers), BUYER, "left_anti")
    buyer_window = Window.partitionBy(BUYER)
    step_columns = {
        "step": F.row_number().over(buyer_window.orderBy(*order_by)).cast("bigint"),
        "step_total": F.count("*").over(buyer_window),
    }
    non_skewed_df = _min_time_per_group(
        purchases.repartition(BUYER), "moment"
    ).withColumns(step_columns)
    return union_by_name([non_skewed_df, *skewed_dfs]).drop("moment")


def _encode_inputs(purchases: DataFrame, products: DataFrame) -> _EncodedInputs:
    """Encode IDs as integers. Product codes preserve order because ties go to the smaller ID."""
    buyer_codes = build_codebook(purchases.filter(F.col("step") == 1).select(BUYER))
    product_codes = build_ordered_codebook(purchases.select("product_id").distinct())
    purchases = encode(
        encode(purchases, BUYER, buyer_codes), "product_id", product_codes
    )
    products = encode(products.select("product_id"), "product_id", product_codes)
    materialized = run_concurrently(
        purchases.sparkSession, materialize, [purchases, products]
    )
    return _EncodedInputs(*materialized, buyer_codes, product_codes)


def _rank_bucket(rank: Column, k: int) -> Column:
    """Map a rule's rank to a join bucket. Bounds double each time; most buyers need only bucket 0."""
    return F.greatest(F.lit(0), F.ceil(F.log2(rank / (2 * k))).cast("int"))
