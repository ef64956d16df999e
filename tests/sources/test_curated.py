from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from cartlake.sources.curated import publish
from tests.support import to_multiset, files_under


@pytest.fixture(params=["folder only", "named"])
def table(request):
    return f"report_{uuid4().hex}" if request.param == "named" else None


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "report")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_publish_overwrites_by_default_and_supports_append(
    spark, target, table, file_format
):
    publish(spark.range(5), target, file_format, table)
    assert publish(spark.range(7, 8), target, file_format, table).collect() == [(7,)]
    result_df = publish(spark.range(8, 9), target, file_format, table, mode="append")

    assert (
        to_multiset(result_df)
        == to_multiset(spark.read.load(target, file_format))
        == to_multiset([(7,), (8,)])
    )
    assert table is None or to_multiset(spark.table(table)) == to_multiset(result_df)


def test_unavailable_format_raises_and_preserves_existing_output(spark, target, table):
    publish(spark.range(5), target, table=table)
    files_before = files_under(target)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        publish(spark.range(1), target, "no_such_format", table)
    assert files_under(target) == files_before
    assert table is None or spark.table(table).count() == 5


def test_failed_report_preserves_existing_output(spark, target, table):
    publish(spark.range(5), target, table=table)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            target,
            table=table,
        )
    assert spark.read.parquet(target).count() == 5


def test_dry_run_returns_rows_without_writing(spark, tmp_path, target, table):
    assert publish(spark.range(2), target, table=table, dry_run=True).count() == 2
    assert files_under(tmp_path) == {}
    assert table is None or not spark.catalog.tableExists(table)


def test_table_name_without_path_creates_managed_table(spark):
    publish(spark.range(2), table="managed_report")
    assert spark.catalog.getTable("managed_report").tableType == "MANAGED"
