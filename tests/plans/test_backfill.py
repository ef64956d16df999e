from datetime import date

import pytest

from cartlake.plans.backfill import backfill_state_history, sales_history_backfill
from cartlake.plans.catalog import Publication, publish_to_catalog
from cartlake.sources.snapshots import SnapshotTable
from tests.support import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    to_multiset,
    files_under,
    make_rows,
    write_archive,
)


@pytest.fixture
def source(tmp_path):
    """Write an archive with three daily loads.

    The first has one sale, the second only a canceled order, and the third no customers.
    """
    statuses = {DAY_BEFORE: "delivered", DAY: "canceled", DAY_AFTER: "delivered"}
    tables = {
        "shop_orders": make_rows(
            "load_date order_status order_id",
            *((*load, "o") for load in statuses.items())
        ),
        "order_items": make_rows(
            "load_date order_id price",
            *((load_date, "o", "5") for load_date in statuses)
        ),
        "customers": make_rows("load_date", (DAY_BEFORE,), (DAY,)),
    }
    return write_archive(tmp_path / "archive", tables)


def test_backfill_reports_runs_without_complete_load(spark, source, tmp_path):
    history = SnapshotTable(spark, str(tmp_path / "history"))
    skipped_dates = backfill_state_history(history, source, "2025-05-21", "2025-05-24")
    assert skipped_dates == [date(2025, 5, 21), date(2025, 5, 24)]
    assert history.dates() == [DAY_BEFORE, DAY]


def test_backfill_is_idempotent_with_custom_lag(spark, source, tmp_path):
    target = str(tmp_path / "history")
    for _ in range(2):
        history_df = sales_history_backfill(
            spark, source, DAY, DAY_AFTER, target, lag_days=2
        )
        assert history_df.collect() == [(DAY_AFTER, None, 5, "2025", "05", "21")]


def test_publish_writes_to_catalog_table_unless_dry_run(spark, source, tmp_path):
    steps = [Publication(DAY_BEFORE), Publication(DAY_AFTER, "append")]
    args = (spark, source, steps, str(tmp_path / "served"), "orc", "served_states")

    dry_run_df = publish_to_catalog(*args, dry_run=True)
    assert to_multiset(dry_run_df) == to_multiset([(1, None, 5), (2, None, 5)])
    assert not spark.catalog.tableExists("served_states")
    assert files_under(tmp_path / "served") == {}

    assert to_multiset(publish_to_catalog(*args)) == to_multiset(
        [(1, None, 5), (2, None, 5), (2, None, 5)]
    )
    assert spark.table("served_states").count() == 2
