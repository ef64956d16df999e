"""Parse records and fields from CSV file contents stored in a string column.

Spark's ``from_csv`` parses a single record with a fixed schema. Input files each have their own
header and contain quoted line breaks, so they are split with regular expressions instead. All
quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_OF_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD_OF_FILE}(?:,{_FIELD_OF_FILE})*+"
_FIELD_OF_RECORD = rf"((?:{_QUOTED})?+[^,]*+),"
_BYTE_ORDER_MARK = "\ufeff"


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, header first, dropping line terminators and empty lines."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD), 0)


def header(text: Column) -> Column:
    """Return the column names from the first record, or null if there are no records."""
    return parse_fields(F.regexp_substr(_strip_bom(text), F.lit(_RECORD)))


def parse_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_OF_RECORD), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    without_quoted_values = F.regexp_replace(record, rf"(?<![^,]){_QUOTED}", "")
    stripped = F.when(record.contains('"'), without_quoted_values).otherwise(record)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line, parsed as the start of a record, ends inside a quoted field."""
    return line.rlike(rf'^(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z')


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
