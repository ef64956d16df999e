"""Detect null, duplicate and orphan keys, which silently drop or multiply rows in the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.frequent import frequent_values
from cartlake.operators.rows import union_by_name
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.loads import read_loads, read_shop_tables


class ForeignKey(NamedTuple):
    """Each value of ``column`` in ``from_table`` should exist in ``to_table`` for the same load."""

    from_table: str
    to_table: str
    column: str


SHOP_FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customers", "customer_id"),
    ForeignKey("shop_orders", "order_items", "order_id"),
    ForeignKey("shop_orders", "order_payments", "order_id"),
    ForeignKey("order_items", "shop_orders", "order_id"),
    ForeignKey("order_payments", "shop_orders", "order_id"),
    ForeignKey("order_items", "products", "product_id"),
    ForeignKey("order_items", "sellers", "seller_id"),
)


def check_primary_keys(
    tables: Mapping[str, DataFrame], primary_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows per table and load date.

    Only the key and a 128-bit hash of the non-key columns are shuffled. Rows with the same key
    conflict if their hashes differ.
    """
    hashed_dfs = []
    for name, df in tables.items():
        key_parts = [F.col(column).cast("string") for column in primary_keys[name]]
        # Length-prefix each part so the composite keys ("1", "23") and ("12", "3") do not collide.
        key = F.concat(
            *(
                token
                for part in key_parts
                for token in (F.length(part), F.lit(":"), part)
            )
        )
        non_key_columns = [
            column for column in df.columns if column not in primary_keys[name]
        ]
        hash_inputs = [*non_key_columns, *map(F.isnull, non_key_columns)]
        hashed_dfs.append(
            df.select(
                F.lit(name).alias("table_name"),
                "load_date",
                key.alias("key"),
                *(
                    F.xxhash64(F.lit(salt), *hash_inputs).alias(salt)
                    for salt in ("high", "low")
                ),
            )
        )
    has_key = F.col("key").isNotNull()
    has_conflict = (F.min("high") != F.max("high")) | (F.min("low") != F.max("low"))
    return (
        union_by_name(hashed_dfs)
        .groupBy("table_name", "load_date", "key")
        .agg(F.count("*").alias("rows"), has_conflict.alias("conflicts"))
        .groupBy("table_name", "load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(has_key, 0).otherwise(F.col("rows"))).alias("null_key_rows"),
            F.count_if(has_key).alias("key_count"),
            F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("conflicts")).alias("conflicting_keys"),
        )
    )


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys for every table and load date."""
    primary_keys = {name: table.key for name, table in SHOP_TABLES.items()}
    return check_primary_keys(read_shop_tables(spark, source), primary_keys)


def check_referential_integrity(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count null-key rows, orphan rows and distinct orphan keys per foreign key and load date.

    To avoid joins, the occurrences of each key value are counted per table in a single shuffle,
    and all foreign keys are checked against those counts.
    """
    table_columns = sorted(
        {(table, fk.column) for fk in foreign_keys for table in fk[:2]}
    )
    key_values_df = union_by_name(
        tables[table].select(
            "load_date",
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
        )
        for table, column in table_columns
    )
    counts_df = key_values_df.groupBy("load_date", "column_name", "value").agg(
        *(
            F.count_if(F.col("table_name") == table).alias(f"in_{table}")
            for table in tables
        )
    )
    fk_structs = [
        F.when(
            F.col("column_name") == fk.column,
            F.struct(
                F.lit(fk.from_table).alias("from_table"),
                F.lit(fk.to_table).alias("to_table"),
                F.col(f"in_{fk.from_table}").alias("rows"),
                F.col(f"in_{fk.to_table}").alias("partners"),
            ),
        )
        for fk in foreign_keys
    ]
    row_count = F.col("rows")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col("partners") == 0)
    return (
        counts_df.select("load_date", "value", F.inline(F.array(*fk_structs)))
        .filter(row_count > 0)
        .groupBy("from_table", "to_table", "load_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_key_rows"),
            F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def orphan_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count foreign key violations across the six shop tables for every load date."""
    return check_referential_integrity(
        read_shop_tables(spark, source), SHOP_FOREIGN_KEYS
    )


def frequent_keys_approx(
    spark: SparkSession,
    source: str,
    min_share: float = 0.005,
    share_error: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent product and seller IDs in order items across all loads."""
    items = read_loads(spark, source, "order_items")
    return frequent_values(items, ["product_id", "seller_id"], min_share, share_error)
