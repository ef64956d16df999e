"""Sums and means of monetary amounts.

Amounts are summed as decimals and rounded once at the end, so results do not depend on row order
or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.values import AMOUNT, as_column

MONEY_TYPE = "decimal(18,2)"


def round_to_cents(total: Column | str) -> Column:
    """Round half-up to cents; return null if the total overflows ``MONEY_TYPE``."""
    return as_column(total).try_cast(MONEY_TYPE)


def sum_money(amounts: Column | str) -> Column:
    """Sum amounts and round to cents; return null for a group with no non-null amounts."""
    return round_to_cents(F.try_sum(amounts))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounded half-up to six decimal places.

    Spark's decimal division also rounds, and double rounding can be off by one unit in the last
    place (ULP). The remainder is therefore subtracted first and alone determines the rounding.
    """
    ulp = F.lit(Decimal("0.000001"))
    modulus = count * ulp
    remainder = F.try_mod(total, modulus)
    truncated = F.try_divide(total - remainder, count).cast(AMOUNT)
    return (
        F.when(remainder * 2 >= modulus, truncated + ulp)
        .when(remainder * -2 >= modulus, truncated - ulp)
        .otherwise(truncated)
        .cast(AMOUNT)
    )
