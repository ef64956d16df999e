"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or max, of an array without nulls.

    Combining the array with shifted copies of itself, doubling the shift each time, takes
    ``O(n log n)`` steps. Appending one result at a time would take ``O(n^2)``.
    """

    def combine_shifted(acc: Column, shift: Column) -> Column:
        def combine_element(value: Column, i: Column) -> Column:
            return F.when(i < shift, value).otherwise(combine(acc[i - shift], value))

        return F.transform(acc, combine_element)

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        shifts = F.transform(levels, lambda level: F.pow(F.lit(2), level).cast("int"))
        return F.aggregate(shifts, array, combine_shifted)

    return bind(values, scan)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing existing columns with the same names.

    The struct passes through a generator, which the optimizer does not inline into later filters or
    projections, so ``struct_col`` is evaluated once per row regardless of how its fields are used.
    """
    expanded_df = df.select("*", F.inline(F.array(struct_col)))
    names = expanded_df.columns
    n_input_cols = len(df.columns)
    new_names = {name.lower() for name in names[n_input_cols:]}
    keep_indices = [
        i
        for i, name in enumerate(names)
        if i >= n_input_cols or name.lower() not in new_names
    ]
    if len(keep_indices) == len(names):
        return expanded_df
    positional_df = expanded_df.toDF(*(f"_{i}" for i in range(len(names))))
    return positional_df.select(*(F.col(f"_{i}").alias(names[i]) for i in keep_indices))
