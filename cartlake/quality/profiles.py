"""Column-level data profiling.

Value counts for all columns of all tables are computed in one shuffle. Every metric, including exact
distinct counts, is derived from those counts, so even a heavily skewed value takes only one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from cartlake.functions.nested import exact_column
from cartlake.operators.rows import union_by_name
from cartlake.operators.weights import WEIGHT_COLUMN, aggregate_weights
from cartlake.sources.loads import read_shop_tables


def profile_by_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column per table and load date.

    Returns row, null, blank, space-padded and distinct counts, plus the maximum value length.
    """
    counts_df, table_names, fields = _count_values(tables, "load_date")
    value = F.col("value")
    trimmed = F.trim(value)
    metrics = {
        "row_count": F.sum(WEIGHT_COLUMN),
        "null_count": _weighted_count_if(value.isNull()),
        "blank_count": _weighted_count_if(trimmed == ""),
        "padded_count": _weighted_count_if((trimmed != "") & (trimmed != value)),
        "distinct_count": F.count(value),
        "max_length": F.max(F.length(value)),
    }
    return (
        counts_df.groupBy("load_date", "column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            _lookup_by_column_no(table_names).alias("table_name"),
            "load_date",
            _lookup_by_column_no([field.name for field in fields]).alias("column_name"),
            *metrics,
        )
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of every load to detect data drift in the exports."""
    return profile_by_load(read_shop_tables(spark, source))


def check_volume_changes(
    tables: Mapping[str, DataFrame], max_daily_percent: int = 5, max_percent: int = 40
) -> DataFrame:
    """Compare each table's row count with the previous load and classify the change in ``verdict``.

    Covers every load date found in any table. Loads are full snapshots, so row counts change slowly.
    One that is ``absent``, or that ``shrank`` or ``jumped`` by more than ``max_daily_percent`` per
    elapsed day, was probably truncated or duplicated. The tolerance for ``steady`` is capped at
    ``max_percent`` regardless of the gap between loads.
    """
    loads_df = union_by_name(
        df.select(F.lit(name).alias("table_name"), "load_date")
        for name, df in tables.items()
    )
    count_exprs = [F.count_if(F.col("table_name") == name) for name in tables]
    window = Window.partitionBy("table_name").orderBy("load_date")
    previous_count = F.lag("row_count").over(window)
    scaled_change = 100 * (F.col("row_count") - previous_count)
    days_between = F.datediff("load_date", F.lag("load_date").over(window))
    tolerance = previous_count * F.least(
        days_between * max_daily_percent, F.lit(max_percent)
    )
    verdict = (
        F.when(F.col("row_count") == 0, "absent")
        .when(previous_count.isNull(), "first")
        .when(scaled_change < -tolerance, "shrank")
        .when(scaled_change > tolerance, "jumped")
        .otherwise("steady")
    )
    return (
        loads_df.groupBy("load_date")
        .agg(
            F.map_from_arrays(F.lit(list(tables)), F.array(*count_exprs)).alias(
                "counts"
            )
        )
        .select("load_date", F.explode("counts").alias("table_name", "row_count"))
        .select("table_name", "load_date", "row_count")
        .withColumns({"previous_count": previous_count, "verdict": verdict})
    )


def load_volume_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare row counts of consecutive loads to detect truncated or duplicated exports."""
    return check_volume_changes(read_shop_tables(spark, source))


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for reconciling a copy of ``tables`` with its source.

    The ``checksum`` sums values for numeric columns, epoch seconds for timestamps, and string lengths
    for other types; it is null for a column with no values. Columns of empty tables are included.
    """
    counts_df, table_names, fields = _count_values(tables)
    is_numeric = _lookup_by_column_no(
        [isinstance(f.dataType, NumericType | TimestampType) for f in fields]
    )
    value = F.col("value")
    checksum_term = F.when(is_numeric, value.try_cast("decimal(28,6)")).otherwise(
        F.length(value)
    )
    # Placeholder rows keep the columns of empty tables. Their null weights do not affect the totals.
    placeholder_df = counts_df.sparkSession.range(len(fields), numPartitions=1).toDF(
        "column_no"
    )
    return (
        union_by_name([counts_df, placeholder_df])
        .groupBy("column_no")
        .agg(
            _lookup_by_column_no(table_names).alias("table_name"),
            _lookup_by_column_no([field.name for field in fields]).alias("column_name"),
            _lookup_by_column_no(
                [field.dataType.simpleString() for field in fields]
            ).alias("data_type"),
            F.zeroifnull(F.sum(WEIGHT_COLUMN)).alias("row_count"),
            _weighted_count_if(value.isNotNull()).alias("filled_count"),
            F.count(value).alias("distinct_count"),
            F.try_sum(checksum_term * F.col(WEIGHT_COLUMN)).alias("checksum"),
        )
        .drop("column_no")
    )


def _count_values(
    tables: Mapping[str, DataFrame], *group_columns: str
) -> tuple[DataFrame, list[str], list[StructField]]:
    """Count occurrences of each ``value``, cast to string, per ``group_columns`` and ``column_no``.

    Columns are indexed across all tables to keep their names out of the shuffle. Returns the counts
    (in the ``copies`` column) and the table name and schema field for each column index.
    """
    unpivoted_dfs, table_names, fields = [], [], []
    for table_name, df in tables.items():
        table_fields = [field for field in df.schema if field.name not in group_columns]
        values = F.posexplode(F.array(*map(_cast_to_string, table_fields))).alias(
            "column_no", "value"
        )
        global_index = F.col("column_no") + len(fields)
        unpivoted_dfs.append(
            df.select(*group_columns, values).withColumn("column_no", global_index)
        )
        table_names += [table_name] * len(table_fields)
        fields += table_fields
    return (
        aggregate_weights(
            union_by_name(unpivoted_dfs), *group_columns, "column_no", "value"
        ),
        table_names,
        fields,
    )


def _cast_to_string(field: StructField) -> Column:
    column = exact_column(field.name)
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (F.unix_seconds(column) if is_timestamp else column).cast("string")


def _lookup_by_column_no(values: Sequence[object]) -> Column:
    return F.get(F.lit(list(values)), F.col("column_no").cast("int"))


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(WEIGHT_COLUMN)).otherwise(0))
