import csv
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pytest

from cartlake.operators.joins import SkewedKeys
from cartlake.plans import refresh
from cartlake.plans.landing import FeedRejectedError
from cartlake.plans.refresh import daily_refresh, is_refreshed, refresh_load
from cartlake.reports.sales import sales_consolidated, sales_per_state
from cartlake.schemas import FEED_TABLE
from cartlake.sources.snapshots import DATE_COLUMNS, MissingSnapshotError
from tests.support import DAY, DAY_BEFORE, to_multiset, connect_duckdb, files_under

STATE_REPORT = {
    "tables": ["shop_orders", "order_items", "customers"],
    "reports": [sales_per_state],
}


def read_published(lake, name="sales_per_state"):
    return lake.spark.read.parquet(lake.curated(name)).collect()


def fail_refresh_in_raw_items(lake, monkeypatch):
    """Run a refresh of ``DAY`` that fails, leaving a partial write in raw ``order_items``."""
    original_promote = refresh.promote_tables

    def promote_with_failure(lake, day, tables):
        if tables != ["order_items"]:
            return original_promote(lake, day, tables)
        writer = lake.spark.range(3).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(lake.raw("order_items").folder(day))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "promote_tables", promote_with_failure)
        refresh_load(lake, DAY, **STATE_REPORT)


def test_daily_refresh_publishes_all_reports_for_previous_day(
    spark, lake, deliver, tmp_path
):
    deliver(DAY)
    spark.sql("CREATE DATABASE refreshed")

    assert (
        daily_refresh(spark, str(tmp_path), "2025-05-23", database="refreshed") == DAY
    )

    assert is_refreshed(lake, DAY)
    assert read_published(lake) == [("SP", Decimal("58.90"))]
    assert read_published(lake, "sales_consolidated") == [
        ("SP", "toys", Decimal("58.90"), 1)
    ]
    assert (
        spark.table("refreshed.product_price_tiers").first().price_category == "baixo"
    )
    assert lake.raw(FEED_TABLE).read(DAY).first().secao_id == "A"


def test_refresh_handles_mixed_line_endings_without_data_loss(spark, lake, sample):
    source_rows = {}
    for table, path in lake.exports(DAY).items():
        relation = connect_duckdb(sample).view(table).filter(f"load_date = '{DAY}'")
        relation = relation.select("* EXCLUDE load_date")
        source_rows[table] = relation.select(
            "nullif(COLUMNS(*)::VARCHAR, '')"
        ).fetchall()
        Path(path).parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as export_file:
            for record, eol in zip(
                [relation.columns, *source_rows[table]], cycle(["\r\n", "\n"])
            ):
                csv.writer(export_file, lineterminator=eol).writerow(record)

    refresh_load(lake, DAY, tables=source_rows, reports=[sales_per_state])

    for table, records in source_rows.items():
        assert to_multiset(
            lake.landing(table).read(DAY).drop(*DATE_COLUMNS)
        ) == to_multiset(records)
        assert lake.raw(table).read(DAY).count() == len(records)
    assert to_multiset(read_published(lake)) == to_multiset(
        sales_per_state(spark, sample)
    )


def test_refresh_samples_each_table_for_skew_only_once(lake, deliver, monkeypatch):
    deliver(DAY)
    sampled_files = []
    original_init = SkewedKeys.__init__

    def spy_init(self, df, *key_lists):
        sampled_files.extend(df.inputFiles())
        original_init(self, df, *key_lists)

    monkeypatch.setattr(SkewedKeys, "__init__", spy_init)
    refresh_load(lake, DAY)

    assert len(sampled_files) == len(set(sampled_files)) == 4


def test_reports_published_together_preserve_null_duplicate_and_skewed_keys(
    spark, lake, deliver, as_if_large
):
    deliver(DAY, "10")
    extra_rows = {
        "shop_orders": "1,1,delivered\n" * 4
        + ",1,delivered\n" * 5
        + "2,,delivered\n" * 5
        + ",\n",
        "order_items": "2,1,,1,,3\n,1,1,1,,7\n,\n",
        "customers": "1,1,1,1,RJ\n" * 4 + ",1,1,1,MG\n" * 5,
    }
    for table, path in lake.exports(DAY, extra_rows).items():
        Path(path).write_text(Path(path).read_text() + extra_rows[table])

    refresh_load(lake, DAY)

    assert to_multiset(read_published(lake)) == to_multiset(
        [("SP", 50), ("RJ", 200), (None, 15)]
    )
    standalone_df = sales_consolidated(spark, lake.raw_root, DAY)
    assert to_multiset(read_published(lake, "sales_consolidated")) == to_multiset(
        standalone_df
    )
    assert {("SP", "toys", 50, 5), ("RJ", "toys", 200, 20), (None, None, 15, 5)} < set(
        to_multiset(standalone_df)
    )


def test_rerun_loads_corrected_export_and_leaves_other_dates_unchanged(lake, deliver):
    for day, price in ((DAY_BEFORE, "1"), (DAY, "2")):
        deliver(day, price)
        refresh_load(lake, day, **STATE_REPORT)
    previous_day_files = files_under(lake.raw("order_items").folder(DAY_BEFORE))

    deliver(DAY, "3")
    refresh_load(lake, DAY, **STATE_REPORT)

    assert read_published(lake) == [("SP", 3)]
    assert files_under(lake.raw("order_items").folder(DAY_BEFORE)) == previous_day_files


def test_failed_layer_blocks_downstream_layers(lake, deliver):
    deliver(DAY, response="<html>made-up error page</html>")
    with pytest.raises(FeedRejectedError):
        refresh_load(lake, DAY)
    assert (
        files_under(lake.raw_root) == files_under(lake.curated("sales_per_state")) == {}
    )
    assert not is_refreshed(lake, DAY)


def test_retry_after_rejected_load_lands_corrected_export(lake, deliver):
    deliver(DAY, "58.90", response="<html>made-up error page</html>")
    with pytest.raises(FeedRejectedError):
        refresh_load(lake, DAY)
    deliver(DAY, "0")
    refresh_load(lake, DAY)
    assert read_published(lake) == [("SP", 0)]


def test_refresh_is_not_marked_complete_if_report_fails(lake, deliver):
    deliver(DAY)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        refresh_load(lake, DAY, file_format="no_such_format", **STATE_REPORT)
    assert not is_refreshed(lake, DAY)


def test_resume_reprocesses_only_incomplete_tables(spark, lake, deliver, monkeypatch):
    deliver(DAY_BEFORE, "1")
    refresh_load(lake, DAY_BEFORE, **STATE_REPORT)
    deliver(DAY, "2")

    fail_refresh_in_raw_items(lake, monkeypatch)

    assert read_published(lake) == [("SP", 1)]
    assert not is_refreshed(lake, DAY)
    with pytest.raises(MissingSnapshotError):
        sales_per_state(spark, lake.raw_root, DAY)
    previous_items_path = lake.raw("order_items").folder(DAY_BEFORE)
    completed_paths = [
        lake.landing_root,
        lake.raw("customers").root,
        previous_items_path,
    ]
    files_before = [files_under(path) for path in completed_paths]

    refresh_load(lake, DAY, **STATE_REPORT)

    assert read_published(lake) == [("SP", 2)]
    assert is_refreshed(lake, DAY)
    assert [files_under(path) for path in completed_paths] == files_before


def test_failed_rerun_invalidates_previous_completion_status(
    lake, deliver, monkeypatch
):
    deliver(DAY, "1")
    refresh_load(lake, DAY, **STATE_REPORT)
    deliver(DAY, "2")
    fail_refresh_in_raw_items(lake, monkeypatch)
    assert not is_refreshed(lake, DAY)

    deliver(DAY, "3")
    refresh_load(lake, DAY, resume=False, **STATE_REPORT)

    assert read_published(lake) == [("SP", 3)]
