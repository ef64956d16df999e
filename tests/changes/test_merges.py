"""Tests that merging loads into stored tables is idempotent and independent of load order."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlake import changes
from cartlake.changes.orders import merge_order_load, diff_orders, orders_upsert
from cartlake.changes.products import merge_product_load, product_history
from cartlake.changes.sales import apply_changes, sales_incremental_update
from cartlake.reports.sales import sales_consolidated
from cartlake.sources.loads import Load
from cartlake.sources.stored import StoredTable
from tests.made_up import generate_dirty_tables
from tests.support import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    MONTH_BEFORE,
    add_parquet_file,
    assert_matches_sql,
    to_multiset,
    make_rows,
    write_archive,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path))


def test_order_merge_is_idempotent_and_independent_of_load_order(spark, unruly, table):
    for load_date in (DAY, DAY_AFTER, MONTH_BEFORE, DAY, DAY_BEFORE):
        merge_order_load(table, Load(spark, unruly, load_date).orders, load_date)
    assert to_multiset(table.read()) == to_multiset(orders_upsert(spark, unruly))


def test_latest_load_without_valid_orders_still_flags_missing_orders(spark, table):
    def make_load(order_id):
        return spark.createDataFrame(
            [(order_id, "created")], "order_id string, status string"
        )

    merge_order_load(table, make_load(None), DAY)
    merge_order_load(table, make_load("o1"), DAY_BEFORE)
    assert table.read().collect() == [("o1", "created", DAY_BEFORE, DAY_BEFORE, True)]


def test_failed_merge_leaves_table_unchanged(spark, unruly, table):
    merge_order_load(table, Load(spark, unruly, DAY_BEFORE).orders, DAY_BEFORE)
    rows_before = to_multiset(table.read())
    fails_on_some_rows = F.assert_true(F.length("order_id") < 5).isNull()
    failing_df = Load(spark, unruly, DAY).orders.filter(fails_on_some_rows)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        merge_order_load(table, failing_df, DAY)
    assert to_multiset(table.read()) == rows_before


def test_upsert_merges_only_unprocessed_loads_including_late_arrivals(
    spark, table, tmp_path
):
    source = write_archive(
        tmp_path / "archive", {"shop_orders": make_rows("order_id", ("o",))}
    )
    orders_upsert(spark, source, table.root)
    add_parquet_file(
        source, "shop_orders", make_rows("order_id load_date", ("o", MONTH_BEFORE))
    )

    current_df = orders_upsert(spark, source, table.root)

    assert current_df.select("first_load_date", "last_load_date").collect() == [
        (MONTH_BEFORE, DAY)
    ]
    assert table.current().number == 1


def test_product_history_rerun_skips_merged_loads(spark, unruly, table):
    first_run_rows = to_multiset(product_history(spark, unruly, table.root))
    version = table.current().number
    assert to_multiset(product_history(spark, unruly, table.root)) == first_run_rows
    assert table.current().number == version


@pytest.mark.parametrize(
    ("job", "name"), [(orders_upsert, "shop_orders"), (product_history, "products")]
)
def test_merging_late_data_and_corrections_matches_full_rebuild(
    spark, tmp_path, job, name
):
    rows = generate_dirty_tables(seed=5)[name]
    target = str(tmp_path / "stored")
    snapshots = {
        "a load and some rows missing": [
            row for row in rows[::2] if row["load_date"] != DAY
        ],
        "complete": rows,
        "rows withdrawn": [
            r for i, r in enumerate(rows) if i % 3 == 0 or r["load_date"] == DAY
        ],
    }
    for scenario, snapshot_rows in snapshots.items():
        source = write_archive(tmp_path / scenario, {name: snapshot_rows})
        sql_path = Path(changes.__file__).with_name("sql") / f"{job.__name__}.sql"
        assert_matches_sql(
            job(spark, source, target), sql_path.read_text("utf-8"), source
        )


def test_corrected_product_load_replaces_previous_merge(spark, table):
    def merge(load_date, *rows):
        merge_product_load(
            table,
            spark.createDataFrame(rows, "product_id string, weight int"),
            load_date,
        )

    merge(DAY_BEFORE, ("kept", 1), ("changed", 1))
    merge(DAY, ("kept", 99), ("mistake", 1))
    merge(DAY, ("kept", 1), ("changed", None))

    assert to_multiset(table.read()) == to_multiset(
        [
            ("kept", 1, DAY_BEFORE, None),
            ("changed", 1, DAY_BEFORE, DAY),
            ("changed", None, DAY, None),
        ]
    )
    with pytest.raises(ValueError, match="already goes beyond"):
        merge(DAY_BEFORE, ("kept", 1))


def test_incremental_sales_update_matches_full_rebuild_and_is_idempotent(
    spark, sample, table
):
    changes_df = sales_incremental_update(spark, sample, DAY, table.root)
    rebuilt_rows = to_multiset(sales_consolidated(spark, sample, DAY))

    assert {row.change_type for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
        "keep",
    }
    assert not changes_df.filter(
        "sales_state IS NULL AND change_type = 'update'"
    ).isEmpty()
    assert to_multiset(table.read()) == rebuilt_rows
    assert to_multiset(apply_changes(table.read(), changes_df)) == rebuilt_rows

    rerun_df = sales_incremental_update(spark, sample, DAY, table.root)
    assert {row.change_type for row in rerun_df.collect()} == {"keep"}


def test_values_swapped_between_rows_yield_update_with_no_changed_columns(spark):
    schema = "order_id string, a string, b string"
    old_df = spark.createDataFrame([("o", "1", None), ("o", None, "2")], schema)
    new_df = spark.createDataFrame([("o", "1", "2"), ("o", None, None)], schema)
    assert diff_orders(old_df, new_df).collect() == [("o", "update", "")]
