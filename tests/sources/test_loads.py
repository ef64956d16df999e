import pytest

from cartlake.functions.values import cast_columns
from cartlake.plans.jobs import TABLE_JOBS
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.loads import Load, load_dates, read_loads
from cartlake.sources.snapshots import MissingSnapshotError, SnapshotTable
from cartlake.streaming.raw import stream_promote_order_items
from tests.made_up import LOAD_DATES
from tests.support import DAY, to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def raw_layer(spark, sample, tmp_path_factory):
    """Build a typed raw layer from the sample: streamed items, order and customer snapshots."""
    root = tmp_path_factory.mktemp("raw")
    stream_promote_order_items(spark, sample, str(root / "order_items"))
    for name in ("shop_orders", "customers"):
        typed_df = cast_columns(
            read_loads(spark, sample, name), SHOP_TABLES[name].types
        )
        SnapshotTable(spark, str(root / name)).write_loads(typed_df)
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        "daily_sales_rolling",
        "delivery_performance",
        "late_arriving_orders",
        "revenue_reconciliation",
        "sales_per_state",
    ],
)
def test_job_results_match_between_raw_layer_and_archive(spark, sample, raw_layer, job):
    assert to_multiset(TABLE_JOBS[job](spark, raw_layer)) == to_multiset(
        TABLE_JOBS[job](spark, sample)
    )


@pytest.mark.parametrize("table", ["order_items", "customers"])
def test_load_date_filter_prunes_raw_partitions(spark, raw_layer, table, capsys):
    assert load_dates(spark, raw_layer, table) == list(LOAD_DATES)
    df = read_loads(spark, raw_layer, table)
    assert "PartitionFilters" in get_physical_plan(
        df.filter(df.load_date == DAY), capsys
    )


def test_missing_raw_snapshot_raises(spark, raw_layer):
    with pytest.raises(MissingSnapshotError):
        Load(spark, raw_layer, "2025-05-01").table("customers")
