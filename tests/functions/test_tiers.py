import pytest

from cartlake.functions.tiers import STANDARD_TIERS, TierSpec


def labels(spark, tier_spec, cutoffs):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "value int")
    return [row[0] for row in df.select(tier_spec.label("value", cutoffs)).collect()]


def test_boundary_value_gets_lower_tier_and_null_gets_top_tier(spark):
    assert labels(spark, STANDARD_TIERS, [2, 3]) == [
        "baixo",
        "baixo",
        "medio",
        "alto",
        "alto",
    ]


def test_equal_cutoffs_leave_middle_tier_empty(spark):
    assert "medio" not in labels(spark, STANDARD_TIERS, [2, 2])


def test_null_cutoffs_yield_null_tiers(spark):
    assert labels(spark, STANDARD_TIERS, [None, None]) == [None] * 5


def test_supports_custom_quantiles_and_labels(spark):
    assert labels(spark, TierSpec((0.5,), ("a", "b")), [1]) == ["a", "b", "b", "b", "b"]


@pytest.mark.parametrize("quantiles", [(), (0.5,), (0.7, 0.3), (0.5, 1.5)])
def test_rejects_invalid_quantiles(quantiles):
    with pytest.raises(ValueError):
        TierSpec(quantiles, ("a", "b", "c"))
