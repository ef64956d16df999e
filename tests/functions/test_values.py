from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.functions.values import (
    amount,
    instant,
    seconds_between,
    utc_time,
    whole_number,
)
from tests.support import settings

TIMESTAMP_CASES = {
    "2025-05-22 10:56:33": datetime(2025, 5, 22, 10, 56, 33),
    "2024-02-29 00:00:00": datetime(2024, 2, 29),
    # DST transitions in the session time zone: the first hour is skipped, the second is repeated.
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2024-11-03 06:30:00": datetime(2024, 11, 3, 6, 30),
    "1500-03-01 00:00:01": datetime(1500, 3, 1, 0, 0, 1),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    **dict.fromkeys(
        ["2025-02-30 10:00:00", "2025-05-22 24:00:00", "2025-05-22 10:00:60"]
    ),
    **dict.fromkeys(
        ["0000-00-00 00:00:00", "0000-01-01 00:00:00", "22/05/2025 10:56", "", None]
    ),
    **dict.fromkeys(["2025-05-22", "2025-5-22 10:56:33", "2025-05-22T10:56:33"]),
    **dict.fromkeys(
        [" 2025-05-22 10:56:33", "2025-05-22 10:56:33\n", "2025-05-22 10:56:33.5"]
    ),
}


def parse_each(spark, texts, parser):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, ansi):
    expected = {
        "41.90": Decimal("41.9"),
        " -3 ": Decimal(-3),
        "0.0000005": Decimal("0.000001"),
        **dict.fromkeys(["41,90", "$ 41.90", "n/d", "NaN", "", None, "1" + "0" * 18]),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_each(spark, expected, amount) == expected


def test_parses_integers(spark):
    expected = {
        "7": 7,
        " 007 ": 7,
        "-2": -2,
        **dict.fromkeys(["3x", "1.5", "", None, "9" * 19]),
    }
    assert parse_each(spark, expected, whole_number) == expected


def test_parses_only_valid_timestamps_in_export_format(spark):
    assert parse_each(spark, TIMESTAMP_CASES, utc_time) == TIMESTAMP_CASES


def test_instant_interprets_text_as_utc(spark):
    epoch_seconds = parse_each(
        spark, TIMESTAMP_CASES, lambda text: F.unix_seconds(instant(text))
    )
    assert epoch_seconds == {
        text: dt and dt.replace(tzinfo=timezone.utc).timestamp()
        for text, dt in TIMESTAMP_CASES.items()
    }


@pytest.mark.parametrize("typed", [instant, utc_time])
def test_utc_time_treats_timestamp_and_string_inputs_the_same(spark, typed):
    assert (
        parse_each(spark, TIMESTAMP_CASES, lambda text: utc_time(typed(text)))
        == TIMESTAMP_CASES
    )


def test_seconds_between_ignores_daylight_saving(spark):
    start = utc_time(F.lit("2025-03-08 12:00:00"))
    end = utc_time(F.lit("2025-03-09 12:00:01"))
    assert spark.range(1).select(seconds_between(start, end)).first()[0] == 86_401
