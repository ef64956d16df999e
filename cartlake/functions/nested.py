"""Helpers for defining, flattening and transforming nested structs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType


def build_nested_schema(ancestors: Sequence[str], leaves: Sequence[str]) -> StructType:
    """Build a schema with one nesting level per ancestor and string ``leaves`` at every level."""
    fields = [StructField(leaf, StringType()) for leaf in leaves]
    if ancestors:
        fields.append(
            StructField(ancestors[0], build_nested_schema(ancestors[1:], leaves))
        )
    return StructType(fields)


def exact_column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs into leaf columns, each prefixed with its immediate parent's name only.

    ``grupo.divisao.secao.id`` becomes ``secao_id``, and a null struct yields null leaves. Raises
    ``ValueError`` if the flattened column names collide.
    """
    leaves = [
        leaf
        for field in df.schema
        for leaf in _flatten_field(
            exact_column(field.name), field, flat_name=field.name
        )
    ]
    name_counts = Counter(name.lower() for name, _ in leaves)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"flattening would repeat the column names {duplicates}")
    return df.select(*(column.alias(name) for name, column in leaves))


def _flatten_field(
    column: Column, field: StructField, flat_name: str
) -> Iterator[tuple[str, Column]]:
    if not isinstance(field.dataType, StructType):
        yield flat_name, column
        return
    for child in field.dataType:
        yield from _flatten_field(
            column[child.name], child, f"{field.name}_{child.name}"
        )


def map_text_leaves(
    column: Column, data_type: DataType, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to every string leaf of a ``data_type`` column, preserving null structs."""
    if isinstance(data_type, StringType):
        return func(column)
    if not isinstance(data_type, StructType):
        return column
    fields = [
        map_text_leaves(column[f.name], f.dataType, func).alias(f.name)
        for f in data_type
    ]
    return F.when(column.isNotNull(), F.struct(*fields))
