"""Quantile-based bucketing into low, medium and high tiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.values import as_column


@dataclass(frozen=True)
class TierSpec:
    """Quantile boundaries and labels for a set of tiers."""

    quantiles: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.quantiles or len(self.labels) != len(self.quantiles) + 1:
            raise ValueError(
                "tiers need at least one quantile, and one label more than quantiles"
            )
        bounds = [0, *self.quantiles, 1]
        if bounds != sorted(bounds):
            raise ValueError(f"quantiles must rise from 0 to 1, got {self.quantiles}")

    def label(
        self, value: Column | str, thresholds: Sequence[Column | Decimal | float | None]
    ) -> Column:
        """Return the tier label for ``value``, given one threshold per quantile.

        A value equal to a threshold belongs to the lower tier. A null value falls through to the
        top tier. Null thresholds mean there was no data to rank, and yield null.
        """
        value, thresholds = as_column(value), [
            F.lit(threshold) for threshold in thresholds
        ]
        tier = F.when(thresholds[0].isNull(), F.lit(None))
        for threshold, label in zip(thresholds, self.labels[:-1], strict=True):
            tier = tier.when(value <= threshold, label)
        return tier.otherwise(self.labels[-1])


# Quantiles and labels used in published reports (Portuguese for low, medium and high).
STANDARD_TIERS = TierSpec(quantiles=(0.33, 0.66), labels=("baixo", "medio", "alto"))
