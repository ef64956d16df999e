import pytest
from pyspark.sql import functions as F

from cartlake.sources.stored import StoredTable


def test_self_overwrite_retains_only_two_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    for step in range(11):
        table.replace(
            table.read().withColumn("id", F.col("id") + 1), note=f"step_{step}"
        )

    assert table.read().collect() == [(11,)]
    assert table.current().note == "step_10"
    assert len(list(tmp_path.iterdir())) == 2


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(100))

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(table.read().filter(F.assert_true(F.col("id") < 99).isNull()))

    assert table.read().count() == 100


def test_read_requires_schema_when_no_versions_exist(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.read(spark.range(1).schema).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()
