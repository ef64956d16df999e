"""Maintain the current activity classes from a stream of feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.intake.feed import get_invalid_responses, parse_response_records
from cartlake.schemas import FEED_OUTLINE_SCHEMA, to_ddl
from cartlake.sources.scratch import scratch_path
from cartlake.streaming.runtime import read_stream, start_updates
from cartlake.streaming.upserts import UpsertTable

# Ordering columns, by precedence. The record with the highest values is the latest for its class.
_RECENCY_COLUMNS = {
    "load_date": "date",
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    "record_no": "int",
}
_DETAIL_COLUMNS = ("descricao", "grupo_id", "divisao_id", "secao_id")
_SCHEMA = to_ddl(
    {"id": "string", **_RECENCY_COLUMNS, **dict.fromkeys(_DETAIL_COLUMNS, "string")}
)


def start_current_classes(
    responses: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert records from valid responses and write invalid ones to ``<target>/quarantine``."""
    table = _classes_table(responses.sparkSession, target)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{target}/quarantine/batch={batch_id}"
        get_invalid_responses(batch).write.mode("overwrite").parquet(quarantine_path)
        records = parse_response_records(
            batch, "load_date", "fetched_at", schema=FEED_OUTLINE_SCHEMA
        )
        table.upsert(
            _latest_per_class(records.filter(F.col("id").isNotNull())), batch_id
        )

    return start_updates(responses, upsert_batch, target, interval)


def read_current_classes(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest record for each class, with its source response ID and load date."""
    return (
        _classes_table(spark, target)
        .read()
        .select("id", *_DETAIL_COLUMNS, "response_id", "load_date")
    )


def stream_current_classes(
    spark: SparkSession, source: str, target: str | None = None, **read_options: object
) -> DataFrame:
    """Process new feed responses and return the current activity classes."""
    target = target or scratch_path(spark, "current-classes")
    responses = read_stream(spark, source, "activity_responses", **read_options)
    start_current_classes(responses, target).awaitTermination()
    return read_current_classes(spark, target)


def _classes_table(spark: SparkSession, target: str) -> UpsertTable:
    return UpsertTable(spark, target, _SCHEMA, _latest_per_class)


def _latest_per_class(records: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*_RECENCY_COLUMNS, *_DETAIL_COLUMNS)).alias("newest")
    return records.groupBy("id").agg(latest_record).select("id", "newest.*")
