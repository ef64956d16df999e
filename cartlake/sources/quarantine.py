"""Quarantine invalid rows instead of dropping them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows produced by validation."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_invalid: Column, target: str
) -> QuarantineResult:
    """Write the tables ``outcome=accepted`` and ``outcome=quarantined`` under ``target``.

    Both come from one scan and one commit, so together they always hold each input row once.
    """
    tagged_df = df.withColumn(
        "outcome", F.when(is_invalid, "quarantined").otherwise("accepted")
    )
    writer = tagged_df.write.partitionBy("outcome").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(target)
    stored_df = df.sparkSession.read.schema(tagged_df.schema).parquet(target)
    return QuarantineResult(
        accepted=stored_df.filter(F.col("outcome") == "accepted").drop("outcome"),
        quarantined=stored_df.filter(F.col("outcome") == "quarantined").drop("outcome"),
    )
