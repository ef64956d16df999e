"""Parse numbers and timestamps from exported strings. Invalid values yield null, never an error.

The functions also accept columns that already have the target type, so reports run on both text
exports and the typed raw layer. Only text distinguishes missing from unparseable values, so
non-null counts, such as the number of items sold, can be lower on the raw layer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "string"
INTEGER = "bigint"
TIMESTAMP = "timestamp"
# A scale of six preserves sub-cent prices until the total is rounded.
AMOUNT = "decimal(24,6)"

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def empty_to_null(column: Column | str) -> Column:
    return F.nullif(as_column(column), F.lit(""))


def amount(column: Column | str) -> Column:
    """Parse a monetary amount as a decimal. A decimal comma or currency symbol yields null."""
    return as_column(column).try_cast(AMOUNT)


def whole_number(column: Column | str) -> Column:
    return as_column(column).try_cast(INTEGER)


def instant(text: Column | str) -> Column:
    """Parse a UTC string in ``yyyy-MM-dd HH:mm:ss`` format as a ``timestamp``."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast(TIMESTAMP)
    )


def utc_time(column: Column | str) -> Column:
    """Convert a timestamp or a ``yyyy-MM-dd HH:mm:ss`` string to a ``timestamp_ntz`` in UTC.

    Dates and months derived from the result do not depend on the session time zone.
    """
    column = as_column(column)
    data_type = F.typeof(column)
    wall_clock = column.try_cast("timestamp_ntz")
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(column.try_cast(TIMESTAMP)))
    return (
        F.when(
            data_type == TEXT,
            F.when(column.cast(TEXT).rlike(_TIMESTAMP_PATTERN), wall_clock),
        )
        .when(
            data_type == TIMESTAMP,
            F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch,
        )
        .otherwise(wall_clock)
    )


def utc_date(column: Column | str) -> Column:
    return utc_time(column).cast("date")


def utc_month(column: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(column), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds between two wall-clock timestamps."""
    return (as_column(end) - as_column(start)).cast(INTEGER)


_PARSERS = {
    TEXT: empty_to_null,
    INTEGER: whole_number,
    TIMESTAMP: instant,
    AMOUNT: amount,
}


def parse_as(text: Column | str, data_type: str) -> Column:
    """Parse text as ``TEXT``, ``INTEGER``, ``TIMESTAMP`` or ``AMOUNT``; empty text yields null."""
    return _PARSERS[data_type](text)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types, preserving all rows and other columns."""
    return df.withColumns(
        {name: parse_as(name, data_type) for name, data_type in types.items()}
    )
