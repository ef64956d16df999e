from datetime import date, datetime

import pytest

from cartlake.dates import as_date, date_range, days_before


@pytest.mark.parametrize(
    "value", ["2024-02-29", date(2024, 2, 29), datetime(2024, 2, 29, 23, 59)]
)
def test_as_date_accepts_string_date_and_datetime(value):
    assert as_date(value) == date(2024, 2, 29)


@pytest.mark.parametrize(
    "value",
    [
        "2024-13-01",
        "2025-02-29",
        "2025-5-22",
        "20250522",
        "2025-W21-4",
        "2025-05-22 ",
        None,
    ],
)
def test_as_date_rejects_invalid_dates(value):
    with pytest.raises(ValueError, match="invalid date"):
        as_date(value)


def test_days_before_handles_leap_day_and_zero_lag():
    assert days_before("2024-03-01") == date(2024, 2, 29)
    assert days_before("2025-01-01", 0) == date(2025, 1, 1)


def test_date_range_is_inclusive_and_rejects_start_after_end():
    assert date_range("2024-12-31", "2025-01-01") == [
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    with pytest.raises(ValueError, match="after"):
        date_range("2025-01-02", "2025-01-01")
