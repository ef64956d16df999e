import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from cartlake.functions.money import sum_money, rounded_mean
from cartlake.functions.values import amount


@pytest.mark.parametrize(
    ("prices", "total"),
    [
        (["1.005"], Decimal("1.01")),
        (["-1.005"], Decimal("-1.01")),
        (["0.004", "0.004"], Decimal("0.01")),
        (["1.5", "x", None], Decimal("1.50")),
        (["x", None], None),
        (["9999999999999999.99", "0.01"], None),
    ],
)
def test_sum_money_rounds_once_and_is_null_without_amounts_or_on_overflow(
    spark, prices, total
):
    df = spark.createDataFrame([(price,) for price in prices], "price string")
    assert df.agg(sum_money(amount("price"))).first()[0] == total


def test_rounded_mean_matches_exact_decimal_rounding(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-(10**9), 10**9)).scaleb(-6), n) for n in range(1, 200)
    ]
    # Means just below the rounding midpoint, which double rounding would incorrectly round up.
    cases += [
        (Decimal("0.5"), 1_000_001),
        (Decimal("-0.5"), 1_000_001),
        (Decimal("0.5"), 10**6),
    ]
    cases += [(Decimal("999999999999999999.999999") * 3, 3)]
    df = spark.createDataFrame([*cases, (None, 0)], "total decimal(34,6), n bigint")

    means = [
        row[0] for row in df.select(rounded_mean(F.col("total"), F.col("n"))).collect()
    ]

    with localcontext() as context:
        context.prec = 60
        expected = [
            (total / n).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            for total, n in cases
        ]
    assert means == [*expected, None]
