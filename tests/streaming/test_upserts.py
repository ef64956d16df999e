from pyspark.sql import functions as F

from cartlake.streaming.upserts import UpsertTable
from tests.support import files_under


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_upsert_is_idempotent_and_compacts_periodically(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, n bigint", add_up, max_pending=2
    )
    batch_df = spark.range(1).withColumn("n", F.lit(1).cast("bigint"))
    assert table.read().collect() == []

    compaction_batch_ids = []
    for batch_id in range(8):
        files_before = files_under(tmp_path / "base")
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
        assert table.read().collect() == [(0, batch_id + 1)]
        if files_under(tmp_path / "base") != files_before:
            compaction_batch_ids.append(batch_id)

    assert compaction_batch_ids == [0, 3, 6]
    assert len(list((tmp_path / "pending").iterdir())) == 2
