"""Identity resolution for buyer ids linked by account merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.components import connected_components
from cartlake.operators.joins import lookup
from cartlake.reports.buyers import known_buyers
from cartlake.sources.loads import read_loads


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Map each buyer id to the smallest id in its connected component.

    Buyer ids that share a ``customer_id`` each get an edge to the smallest of them. This yields
    the same components as linking every pair, with only one edge per id.
    """
    buyer_key = "customer_unique_id"
    records = known_buyers(customers).select("customer_id", buyer_key)
    reassigned_customers = (
        records.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(buyer_key).alias("smallest"), F.max(buyer_key).alias("largest"))
        .filter(F.col("smallest") != F.col("largest"))
    )
    edges = lookup(records, reassigned_customers, ["customer_id"], "inner").select(
        buyer_key, "smallest"
    )
    components = connected_components(records.select(buyer_key).distinct(), edges)
    return components.toDF(buyer_key, "identity_id", "group_size")


def buyer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve buyer ids linked by account merges across loads into one identity."""
    return resolve_identities(read_loads(spark, source, "customers"))
