from datetime import datetime, timezone
from decimal import Decimal

import pytest

from cartlake.plans.jobs import run_job
from cartlake.plans.landing import land_tables
from cartlake.plans.raw import promote_feed, promote_tables
from cartlake.schemas import FEED_TABLE, SHOP_TABLES
from cartlake.sources.inbox import csv_manifest
from cartlake.sources.snapshots import MissingSnapshotError
from tests.support import DAY, DAY_BEFORE, to_multiset, files_under


def land_text(lake, tmp_path, table, csv_text):
    (tmp_path / "export.csv").write_text(csv_text)
    land_tables(lake, {table: str(tmp_path / "export.csv")}, DAY)


def test_promotes_only_requested_date_and_casts_to_declared_types(lake, deliver):
    for day in (DAY_BEFORE, DAY):
        deliver(day)
        run_job(lake, "land_tables", day)

    promote_tables(lake, DAY)

    for name, table in SHOP_TABLES.items():
        assert lake.raw(name).dates() == [DAY]
        assert lake.raw(name).read(DAY).dtypes[:-3] == list(table.types.items())
    item = lake.raw("order_items").read(DAY).first()
    assert item.price == Decimal("58.9")
    assert item.shipping_limit_date.astimezone() == datetime(
        2025, 3, 9, 2, 30, tzinfo=timezone.utc
    )
    assert lake.raw("customers").read(DAY).first().customer_zip_code_prefix == "01037"


def test_resolves_columns_by_name_and_keeps_rows_with_unparseable_values(
    lake, tmp_path
):
    header = "note,PAYMENT_VALUE,payment_installments,payment_type,payment_sequential,order_id"
    land_text(
        lake,
        tmp_path,
        "order_payments",
        f'{header}\nx,"4,5",3x, card , 2 ,007\n,,,,,\n',
    )

    promote_tables(lake, DAY, ["order_payments"])

    promoted_df = lake.raw("order_payments").read(DAY).drop("YEAR", "MONTH", "DAY")
    assert promoted_df.columns == [*SHOP_TABLES["order_payments"].columns, "note"]
    assert to_multiset(promoted_df) == to_multiset(
        [("007", 2, " card ", None, None, "x"), (None,) * 6]
    )


def test_missing_column_raises(lake, tmp_path):
    land_text(lake, tmp_path, "sellers", "seller_id,seller_city\n1,x\n")
    with pytest.raises(ValueError, match="seller_state"):
        promote_tables(lake, DAY, ["sellers"])


def test_infers_schema_for_undeclared_table(lake, tmp_path):
    land_text(
        lake,
        tmp_path,
        "reviews",
        "stars,share,at,text\n05,0.5,2025-05-01 10:00:00,ok\n",
    )
    promote_tables(lake, DAY, ["reviews"])
    dtypes = [dtype for _, dtype in lake.raw("reviews").read(DAY).dtypes]
    assert dtypes[:4] == ["int", "double", "timestamp", "string"]


def test_missing_snapshot_for_one_table_leaves_raw_unchanged(lake, deliver):
    deliver(DAY)
    land_tables(lake, csv_manifest(lake.inbox, DAY, list(SHOP_TABLES)[:-1]), DAY)

    with pytest.raises(MissingSnapshotError):
        promote_tables(lake, DAY)
    with pytest.raises(MissingSnapshotError):
        promote_feed(lake, DAY)

    assert files_under(lake.raw_root) == {}


def test_feed_promotion_flattens_nested_fields(lake, deliver):
    deliver(DAY)
    run_job(lake, "land_feed", DAY)
    promote_feed(lake, DAY)
    promote_feed(lake, DAY)

    leaf_values = ("1", None, None, *[None] * 6, "A", None, None)
    assert lake.raw(FEED_TABLE).read_all().collect() == [
        (*leaf_values, "2025", "05", "22")
    ]
