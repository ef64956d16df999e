"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pytest

from cartlake import streaming
from cartlake.intake.feed import get_invalid_responses
from cartlake.plans.jobs import TABLE_JOBS
from cartlake.sources.loads import read_loads
from cartlake.sources.snapshots import SnapshotTable
from cartlake.streaming.classes import stream_current_classes
from cartlake.streaming.orders import read_order_status, start_order_status
from cartlake.streaming.payments import stream_order_payment_match
from cartlake.streaming.raw import stream_promote_order_items
from cartlake.streaming.runtime import read_stream
from tests.support import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    MONTH_BEFORE,
    add_parquet_file,
    to_multiset,
    files_under,
    make_rows,
    write_archive,
)

STREAMED_TABLES = {
    "stream_promote_order_items": ["order_items"],
    "stream_promote_feed": ["activity_lines"],
    "stream_current_classes": ["activity_responses"],
    "stream_sales_per_state": ["order_items"],
    "stream_order_status": ["shop_orders"],
    "stream_hourly_orders": ["shop_orders"],
    "stream_order_payment_match": ["shop_orders", "order_payments"],
}


def remove_last_batch_commit(target):
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = Path(target, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_arriving_payments_update_unmatched_orders(spark, tmp_path):
    source = write_archive(tmp_path, {"shop_orders": make_rows("order_id", ("o",))})

    def run_payment_match():
        return stream_order_payment_match(
            spark, source, str(tmp_path / "target")
        ).collect()

    assert run_payment_match() == [("o", DAY, "missing")]
    add_parquet_file(
        source, "order_payments", make_rows("order_id load_date", ("o", DAY_AFTER))
    )
    assert run_payment_match() == [("o", DAY, "next_day")]
    add_parquet_file(
        source, "order_payments", make_rows("order_id load_date", ("o", DAY))
    )
    assert run_payment_match() == []


def test_payment_batch_rewrites_only_affected_partitions_without_state_store(
    spark, tmp_path
):
    orders = make_rows("order_id load_date", ("o", MONTH_BEFORE), ("o", DAY))
    source = write_archive(tmp_path, {"shop_orders": orders})
    target = tmp_path / "target"
    stream_order_payment_match(spark, source, str(target))
    old_partitions = [
        target / "flags" / str(MONTH_BEFORE),
        target / "unmatched/YEAR=2025/MONTH=04",
    ]
    files_before = list(map(files_under, old_partitions))

    add_parquet_file(source, "order_payments", make_rows("order_id", ("o",)))

    unmatched_df = stream_order_payment_match(spark, source, str(target))
    assert unmatched_df.collect() == [("o", MONTH_BEFORE, "missing")]
    assert all(files_before) and list(map(files_under, old_partitions)) == files_before
    assert not (target / "_checkpoint" / "state").exists()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, empty, tmp_path
):
    TABLE_JOBS["stream_order_status"](spark, empty, str(tmp_path / "target"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert (
        "RocksDB" in (tmp_path / "target" / "_checkpoint" / "offsets" / "0").read_text()
    )


def test_running_stream_merges_older_load_without_overwriting_latest_status(
    spark, tmp_path
):
    source = write_archive(tmp_path, {})
    target = str(tmp_path / "target")
    query = start_order_status(
        read_stream(spark, source, "shop_orders"), target, "50 milliseconds"
    )

    def process_status_update(status, load_date):
        orders = make_rows("order_id order_status load_date", ("o", status, load_date))
        add_parquet_file(source, "shop_orders", orders)
        query.processAllAvailable()
        return read_order_status(spark, target).collect()

    try:
        assert process_status_update("canceled", DAY) == [
            ("o", "canceled", DAY, None, False)
        ]
        assert process_status_update("delivered", DAY_BEFORE) == [
            ("o", "canceled", DAY, DAY_BEFORE, True)
        ]
    finally:
        query.stop()


def test_invalid_responses_are_quarantined_exactly_once(spark, unruly, tmp_path):
    stream_current_classes(spark, unruly, str(tmp_path), maxFilesPerTrigger=2)
    remove_last_batch_commit(tmp_path)
    stream_current_classes(spark, unruly, str(tmp_path))

    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("batch")
    assert to_multiset(quarantined_df) == to_multiset(
        get_invalid_responses(read_loads(spark, unruly, "activity_responses"))
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    source = write_archive(tmp_path, {})
    target = str(tmp_path / "target")
    stream_promote_order_items(spark, source, target)
    os.utime(
        add_parquet_file(source, "order_items", [{"order_id": "o"}]), (10**9, 10**9)
    )
    assert stream_promote_order_items(spark, source, target).count() == 1


def test_raw_table_rejects_mixed_streaming_and_snapshot_writes(spark, empty, tmp_path):
    streaming_table, snapshot_table = (
        SnapshotTable(spark, str(tmp_path / name)) for name in ("streamed", "dated")
    )
    stream_promote_order_items(spark, empty, streaming_table.root)
    snapshot_table.write(spark.range(1), DAY)

    with pytest.raises(ValueError, match="written by a stream"):
        streaming_table.write(spark.range(1), DAY)
    with pytest.raises(ValueError, match="holds snapshots"):
        stream_promote_order_items(spark, empty, snapshot_table.root)


def test_missing_archive_table_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_items"):
        stream_promote_order_items(spark, str(tmp_path))
