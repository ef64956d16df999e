"""Helpers for unioning DataFrames, deduplicating rows and counting duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.nested import exact_column

# Maximum size of the broadcast bitmap of duplicate hashes, in 64-bit words.
_BITMAP_WORDS = 1 << 19


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that contains ``columns`` and sorts by them in order, nulls last."""
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"_{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the smallest row per key, dropping rows with a null in any key column.

    Rows are compared column by column, nulls last, so the result is independent of input order.
    Partial aggregation before the shuffle keeps heavily duplicated keys cheap.
    """
    value_cols = [name for name in df.columns if name not in keys]
    min_row = F.min(nulls_last_sort_key(value_cols)).alias("_row")
    deduplicated = df.dropna(subset=list(keys)).groupBy(*keys).agg(min_row)
    return deduplicated.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key contains no nulls and occurs exactly once."""
    first_values = [
        F.first(name).alias(name) for name in df.columns if name not in keys
    ]
    non_null_df = df.dropna(subset=list(keys))
    key_counts = non_null_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *first_values
    )
    return key_counts.filter(F.col("_rows") == 1).select(*df.columns)


def count_duplicates(
    df: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Return ``repeats`` (total rows minus distinct rows) and the sums of ``measures`` per group.

    The first pass shuffles only row hashes and records the duplicate ones in a bitmap. The second
    pass compares rows that match the bitmap in full, so the count is exact despite hash collisions.
    It also sums ``measures`` over all rows, which avoids a separate scan.
    """
    hashable_cols = [
        exact_column(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    compare_cols = [exact_column(name) for name in df.columns if name not in group_cols]
    hashed = df.select(
        *group_cols,
        *(measure.alias(name) for name, measure in measures.items()),
        F.struct(*compare_cols).alias("_row"),
        F.xxhash64(*hashable_cols).alias("_hash"),
    )
    word_index = F.pmod(F.shiftright("_hash", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    duplicates = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    bitmap = duplicates.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    in_bitmap = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    # Rows not in the bitmap are unique. They share a null key, so they aggregate before the shuffle.
    candidate_row = F.when(F.col("_word").isNotNull(), F.col("_row"))
    sums = [F.sum(name).alias(name) for name in measures]
    return (
        hashed.join(F.broadcast(bitmap), in_bitmap, "left")
        .groupBy(*group_cols, candidate_row)
        .agg(F.greatest(F.count("_word") - 1, F.lit(0)).alias("repeats"), *sums)
        .groupBy(*group_cols)
        .agg(F.sum("repeats").alias("repeats"), *sums)
    )
