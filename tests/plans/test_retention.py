import pytest

from cartlake.plans.lake import Lake
from cartlake.plans.retention import expire_landing, retention_report
from cartlake.sources import files
from cartlake.sources.scratch import scratch_path
from cartlake.sources.snapshots import MissingSnapshotError
from tests.support import DAY, DAY_BEFORE, to_multiset, files_under

TODAY = "2025-05-29"


def populate_lake(lake):
    df = lake.spark.createDataFrame([("x", "y\nz"), (None, None)], "a string, b string")
    for day in (DAY_BEFORE, DAY):
        lake.landing("sellers").write(df, day)
        lake.raw("sellers").write(df, day)
    return df


def test_eight_day_old_load_expires_from_landing_and_stays_in_raw(lake):
    populate_lake(lake)
    raw_files = files_under(lake.raw_root)

    assert expire_landing(lake, TODAY) == [("sellers", DAY_BEFORE)]
    assert expire_landing(lake, TODAY) == []

    assert files_under(lake.raw_root) == raw_files
    assert to_multiset(retention_report(lake, TODAY)) == to_multiset(
        [("sellers", DAY_BEFORE, 8, True, 0, 2), ("sellers", DAY, 7, False, 2, 2)]
    )
    with pytest.raises(MissingSnapshotError):
        lake.landing("sellers").read(DAY_BEFORE)


def test_expiry_does_not_delete_files_in_user_managed_lake(lake):
    populate_lake(lake)
    landing_files = files_under(lake.landing_root)
    expire_landing(lake, TODAY)
    assert landing_files.items() <= files_under(lake.landing_root).items()


def test_expiry_deletes_files_in_scratch_space(spark):
    lake = Lake.under(spark, scratch_path(spark, "lake"))
    populate_lake(lake)
    expire_landing(lake, TODAY)
    assert not files.exists(spark, lake.landing("sellers").folder(DAY_BEFORE))
    assert files.exists(spark, lake.landing("sellers").folder(DAY))


def test_expired_date_can_be_landed_again(lake):
    df = populate_lake(lake)
    expire_landing(lake, TODAY)
    lake.landing("sellers").write(df, DAY_BEFORE)
    assert lake.landing("sellers").dates() == [DAY_BEFORE, DAY]
