from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.plans.jobs import run_job
from cartlake.plans.lake import Lake
from cartlake.plans.raw import promote_tables
from cartlake.quality.keys import check_primary_keys
from cartlake.quality.profiles import control_totals, check_volume_changes
from cartlake.quality.timelines import order_timeline_validation
from cartlake.reports.pricing import price_cuts_exact
from cartlake.sources.loads import Load
from tests.support import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    MONTH_BEFORE,
    to_multiset,
    make_rows,
    write_archive,
)


def test_valid_and_quarantined_orders_reconcile_with_source(spark, unruly, tmp_path):
    order_timeline_validation(spark, unruly, DAY_BEFORE, str(tmp_path))
    violations_df = order_timeline_validation(spark, unruly, DAY, str(tmp_path))

    valid_df = spark.read.parquet(str(tmp_path / "outcome=accepted"))
    quarantined_df = spark.read.parquet(str(tmp_path / "outcome=quarantined"))
    assert to_multiset(valid_df.union(quarantined_df).drop("fault")) == to_multiset(
        Load(spark, unruly, DAY).orders
    )
    assert to_multiset(quarantined_df.select(violations_df.columns)) == to_multiset(
        violations_df
    )
    assert set(to_multiset(valid_df.select("fault"))) == {(None,)}


def test_primary_key_check_distinguishes_near_duplicate_keys_and_rows(spark):
    rows = [
        ("1", "23", "x", None),
        ("12", "3", "x", None),
        ("null moves", "1", "x", None),
        ("null moves", "1", None, "x"),
        ("border moves", "1", "ab", "c"),
        ("border moves", "1", "a", "bc"),
        ("exact repeat", "1", None, None),
        ("exact repeat", "1", None, None),
        ("half a key", None, "x", "y"),
    ]
    df = spark.createDataFrame(rows, "k1 string, k2 string, a string, b string")

    result_df = check_primary_keys(
        {"t": df.withColumn("load_date", F.lit(DAY))}, {"t": ["k1", "k2"]}
    )

    assert result_df.collect() == [("t", DAY, 9, 1, 5, 3, 2)]


def test_control_totals_sum_numbers_epoch_seconds_and_string_lengths(spark):
    timestamp = datetime(1970, 1, 1, 0, 1, tzinfo=timezone.utc)
    rows = [(Decimal("1.5"), timestamp, "🏠7", None)] * 2 + [(None, None, "7", None)]
    df = spark.createDataFrame(
        rows, "n decimal(24,6), t timestamp, s string, unused bigint"
    )

    totals_df = control_totals({"full": df, "empty": spark.range(0)})

    assert to_multiset(totals_df) == to_multiset(
        [
            ("full", "n", "decimal(24,6)", 3, 2, 1, 3),
            ("full", "t", "timestamp", 3, 2, 1, 120),
            ("full", "s", "string", 3, 3, 2, 5),
            ("full", "unused", "bigint", 3, 0, 0, None),
            ("empty", "id", "bigint", 0, 0, 0, None),
        ]
    )


def make_loads(spark, row_counts):
    rows = [(day,) for day, row_count in row_counts.items() for _ in range(row_count)]
    return spark.createDataFrame(rows, "load_date date")


def test_volume_tolerance_grows_with_gap_between_loads(spark):
    row_counts = {MONTH_BEFORE: 100, DAY_BEFORE: 130, DAY: 169, DAY_AFTER: 130}
    changes_df = check_volume_changes({"t": make_loads(spark, row_counts)})
    verdicts = [row.verdict for row in changes_df.orderBy("load_date").collect()]
    assert verdicts == ["first", "steady", "jumped", "shrank"]


def test_missing_halved_and_doubled_loads_are_flagged_regardless_of_gap(spark):
    row_counts = {"absent": 0, "shrank": 50, "jumped": 200}
    tables = {
        name: make_loads(spark, {MONTH_BEFORE: 100, DAY: n})
        for name, n in row_counts.items()
    }
    latest_df = check_volume_changes(tables).filter(F.col("load_date") == DAY)
    assert to_multiset(latest_df) == to_multiset(
        (name, DAY, n, 100, name) for name, n in row_counts.items()
    )


def test_price_cuts_include_load_with_no_parseable_prices(spark, tmp_path):
    source = write_archive(
        tmp_path, {"order_items": make_rows("product_id price", ("p", "n/d"))}
    )
    assert price_cuts_exact(spark, source).collect() == [(DAY, 0, None, None)]


def test_timeline_violations_match_between_lake_and_archive(spark, sample, tmp_path):
    lake = Lake.under(spark, str(tmp_path))
    lake.landing("shop_orders").write(Load(spark, sample, DAY).orders, DAY)
    promote_tables(lake, DAY, ["shop_orders"])

    run_job(lake, "order_timeline_validation", DAY)

    actual_df = (
        spark.read.parquet(lake.curated("order_timeline_validation"))
        .select("fault")
        .dropna()
    )
    assert to_multiset(actual_df) == to_multiset(
        order_timeline_validation(spark, sample).select("fault")
    )
    assert to_multiset(actual_df)["bad_time",] > 0
    with pytest.raises(ValueError, match="hides unreadable times"):
        order_timeline_validation(spark, lake.raw_root, DAY)
