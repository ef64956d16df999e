"""Schema evolution for raw tables whose columns are derived from incoming CSV headers.

Each date partition stores only the columns in its own files, so adding a column never rewrites
older partitions. Schemas are merged on read, and columns missing from a partition are null.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartlake.functions import csv_text
from cartlake.functions.values import empty_to_null
from cartlake.quality.profiles import profile_by_load
from cartlake.session import run_concurrently
from cartlake.sources import files
from cartlake.sources.formats import empty_dataframe
from cartlake.sources.loads import load_versions, read_loads
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.snapshots import DATE_COLUMNS, SnapshotTable, columns_to_load_date

# Limits the data collected to the driver. More columns per table and date imply missing headers.
MAX_COLUMNS = 2000

_REPORT_SCHEMA = (
    "table_name string, load_date date, column_name string, first_load_date date,"
    " row_count bigint, filled_count bigint, distinct_count bigint"
)


def raw_schema_evolution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Promote CSV files to string-typed tables with schema evolution, and profile the columns.

    If ``target`` already exists, only new or changed load dates are processed.
    """
    target = target or scratch_path(spark, "evolving-tables")
    marker_paths = {
        day: f"{quarantine(spark, target).folder(day)}/_PROMOTED_{version}"
        for day, version in load_versions(spark, source, "csv_files").items()
    }
    if pending_dates := [
        day for day, path in marker_paths.items() if not files.exists(spark, path)
    ]:
        promote_files(read_loads(spark, source, "csv_files"), pending_dates, target)
    for day in pending_dates:
        files.touch(spark, marker_paths[day])
    return describe_columns(spark, target)


def promote_files(files_df: DataFrame, load_dates: list[date], target: str) -> None:
    """Parse ``files_df`` and overwrite the ``load_dates`` partitions of tables under ``target``.

    Column names are the lowercased header names; empty and missing fields become null. Records
    with more fields than their header are quarantined instead.
    """
    spark = files_df.sparkSession
    text = F.col("csv_text")
    records = materialize(
        files_df.filter(F.col("load_date").isin(load_dates))
        .withColumn(
            "header", F.transform(csv_text.header(text), lambda name: F.lower(name))
        )
        .select(
            "*",
            F.posexplode(csv_text.split_records(text)).alias(
                "record_no", "record_text"
            ),
        )
        .filter(F.col("record_no") > 0)
        .withColumn(
            "fits", csv_text.count_fields(F.col("record_text")) <= F.size("header")
        )
        .select("file_id", "table_name", "header", "record_text", "fits", "load_date"),
        partition_by=["fits", "load_date"],
    )
    malformed_df = records.filter(~F.col("fits")).select(
        "file_id", "record_text", "load_date"
    )
    quarantine(spark, target).write_loads(malformed_df, expected=load_dates)

    valid_df = records.filter("fits")
    names = F.sort_array(F.array_distinct(F.flatten(F.collect_set("header"))))
    schemas = valid_df.groupBy("table_name", "load_date").agg(
        F.slice(names, 1, MAX_COLUMNS + 1)
    )

    def write_partition(schema_row: Row) -> None:
        table, day, columns = schema_row
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"the files of {table} of {day} have over {MAX_COLUMNS} columns"
            )
        partition_df = valid_df.filter(
            (F.col("table_name") == table) & (F.col("load_date") == day)
        )
        get_evolving_table(spark, target, table).write(
            _map_fields_to_columns(partition_df, columns), day
        )

    run_concurrently(spark, write_partition, schemas.collect())


def get_evolving_table(spark: SparkSession, target: str, name: str) -> SnapshotTable:
    """Return the named table. Use ``read_all(mergeSchema=True)`` to read all of its partitions."""
    return SnapshotTable(spark, f"{target}/table-{quote(name, safe='')}")


def quarantine(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the table of records (``file_id``, ``record_text``) that have too many fields."""
    return SnapshotTable(spark, f"{target}/quarantine")


def describe_columns(spark: SparkSession, target: str) -> DataFrame:
    """Profile each column per table and load date, including completeness and first-seen date."""
    roots = files.glob(spark, f"{target}/table-*")
    names = [unquote(root.rpartition("/table-")[2]) for root in roots]
    loaded = run_concurrently(
        spark,
        lambda name: _read_with_merged_schema(get_evolving_table(spark, target, name)),
        names,
    )
    if not loaded:
        return empty_dataframe(spark, _REPORT_SCHEMA)
    # Profile columns by index to avoid collisions: a header may use any name, even load_date.
    tables, columns = {}, []
    for name, (df, first_seen) in zip(names, loaded, strict=True):
        aliases = (str(len(columns) + i) for i in range(len(first_seen)))
        tables[name] = columns_to_load_date(df.toDF(*aliases, *DATE_COLUMNS))
        columns += first_seen.items()
    column_index = F.col("column_name").cast("int")
    column_names, first_dates = (
        F.lit(list(values))[column_index] for values in zip(*columns)
    )
    return profile_by_load(tables).select(
        "table_name",
        "load_date",
        column_names.alias("column_name"),
        first_dates.alias("first_load_date"),
        "row_count",
        (F.col("row_count") - F.col("null_count")).alias("filled_count"),
        "distinct_count",
    )


def _map_fields_to_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    parsed = records.select(
        "header", csv_text.parse_fields(F.col("record_text")).alias("fields")
    )
    indices = (F.array_position("header", name).cast("int") - 1 for name in columns)
    return parsed.select(*(empty_to_null(F.get("fields", i)) for i in indices)).toDF(
        *columns
    )


def _read_with_merged_schema(table: SnapshotTable) -> tuple[DataFrame, dict[str, date]]:
    """Return all partitions with a merged schema, and the first load date of each column."""
    df = table.read_all(mergeSchema=True)
    first_seen = {
        name: day for day in reversed(table.dates()) for name in table.read(day).columns
    }
    return df, {name: first_seen[name] for name in df.columns[: -len(DATE_COLUMNS)]}
