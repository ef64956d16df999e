"""Promote a landing partition to typed, flattened Parquet without filtering or deduplicating rows.

A missing landing partition raises ``MissingSnapshotError`` and leaves the raw layer unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cartlake.dates import DateLike
from cartlake.functions.nested import exact_column
from cartlake.functions.values import cast_columns
from cartlake.intake.feed import parse_json_lines
from cartlake.plans.lake import Lake
from cartlake.schemas import FEED_TABLE, SHOP_TABLES
from cartlake.session import run_concurrently
from cartlake.sources.formats import TEXT_LINES
from cartlake.sources.snapshots import DATE_COLUMNS


def promote_tables(
    lake: Lake, load_date: DateLike, tables: Iterable[str] = SHOP_TABLES
) -> None:
    """Promote landed CSV tables to the raw layer. All inputs are opened before any write starts."""
    tables = list(tables)
    typed_dfs = run_concurrently(
        lake.spark, lambda table: read_landed(lake, table, load_date), tables
    )
    dfs_by_table = dict(zip(tables, typed_dfs, strict=True))
    run_concurrently(
        lake.spark,
        lambda table: lake.raw(table).write(dfs_by_table[table], load_date),
        tables,
    )


def read_landed(lake: Lake, table: str, load_date: DateLike) -> DataFrame:
    """Read one partition of a landed CSV table and apply its schema.

    Declared columns are required and matched by name; extra columns are kept as strings. Undeclared
    tables use schema inference, which takes a second pass and strips leading zeros.
    """
    landing = lake.landing(table)
    if table not in SHOP_TABLES:
        return landing.read(load_date, inferSchema=True).drop(*DATE_COLUMNS)

    column_types = SHOP_TABLES[table].types
    df = landing.read(load_date).drop(*DATE_COLUMNS)
    missing_columns = column_types.keys() - {name.lower() for name in df.columns}
    if missing_columns:
        raise ValueError(
            f"{landing.folder(load_date)} lacks the columns {sorted(missing_columns)}"
        )
    extra_columns = [
        exact_column(name) for name in df.columns if name.lower() not in column_types
    ]
    return cast_columns(df, column_types).select(*column_types, *extra_columns)


def promote_feed(lake: Lake, load_date: DateLike) -> None:
    """Promote the landed feed to the raw layer, flattening nested fields into columns.

    Uses ``parse_json_lines`` because Spark's JSON reader would accept the start of a truncated
    line as a record.
    """
    lines_df = lake.landing(FEED_TABLE, TEXT_LINES).read(load_date, "json_line string")
    lake.raw(FEED_TABLE).write(parse_json_lines(lines_df), load_date)
