"""Validate and parse the activity-class feed from saved responses and landed JSON lines.

Parsing follows the declared four-level schema. Unknown keys are dropped, missing keys and
non-object ancestors produce nulls, and non-string leaves are serialized as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions import json_text
from cartlake.functions.nested import flatten, map_text_leaves
from cartlake.schemas import FEED_OUTLINE_SCHEMA, FEED_SCHEMA
from cartlake.sources.loads import read_loads
from cartlake.sources.scratch import materialize, scratch_path
from cartlake.sources.snapshots import distinct_load_dates

OK = "ok"
FIRST_ERROR_STATUS = 400


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and, if that is ``ok``, its ``record_count``.

    A valid response has an HTTP status below 400 and a JSON array of objects as its body.
    """
    status = F.col("http_status")
    body = F.col("response_body")
    verdict = (
        F.when(F.col("record_count").isNotNull(), OK)
        .when(status.isNull(), "no_answer")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(json_text.is_blank(body), "empty_body")
        .when(json_text.is_single_value(body), "wrong_shape")
        .otherwise("bad_json")
    )
    record_count = F.array_size(_parse_valid_response(StructType())).cast("bigint")
    return responses.withColumn("record_count", record_count).withColumn(
        "verdict", verdict
    )


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that must not be landed, each with its rejection ``reason``."""
    invalid_df = validate_responses(responses).filter(F.col("record_count").isNull())
    return invalid_df.drop("record_count").withColumnRenamed("verdict", "reason")


def parse_nested_records(valid_responses: DataFrame) -> DataFrame:
    """Parse already validated responses into one row per record, preserving the nesting."""
    records = json_text.decode_unchecked(F.col("response_body"), FEED_SCHEMA)
    return _restore_leaf_values(valid_responses.select(F.inline(records)))


def parse_response_records(
    responses: DataFrame, *passthrough_cols: str, schema: StructType = FEED_SCHEMA
) -> DataFrame:
    """Parse valid responses into one flattened row per record.

    The leading columns are ``response_id``, ``record_no`` and ``passthrough_cols``.
    """
    records = F.posexplode(_parse_valid_response(schema)).alias("position", "record")
    numbered = responses.select("response_id", *passthrough_cols, records).select(
        "response_id",
        (F.col("position") + 1).alias("record_no"),
        *passthrough_cols,
        "record.*",
    )
    return _restore_leaf_values(flatten(numbered), "response_id", *passthrough_cols)


def parse_json_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each ``json_line`` into one flattened row per record, followed by ``passthrough_cols``.

    A blank line yields no records, and an array of objects yields one per element. A malformed line
    yields one all-null record, so that the data loss stays visible in the raw layer.
    """
    line = F.col("json_line")
    records = F.coalesce(
        json_text.parse_single_object(line, FEED_SCHEMA),
        json_text.parse_object_array(line, FEED_SCHEMA),
        F.when(~json_text.is_blank(line), F.array(F.lit(None).cast(FEED_SCHEMA))),
    )
    return _restore_leaf_values(
        flatten(lines.select(F.inline(records), *passthrough_cols)), *passthrough_cols
    )


def parse_class_summaries(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like ``parse_json_lines``, but omit the long notes and parse only single-object lines."""
    records = json_text.parse_single_object(F.col("json_line"), FEED_OUTLINE_SCHEMA)
    return _restore_leaf_values(
        flatten(lines.select(F.inline(records), *passthrough_cols)), *passthrough_cols
    )


def check_landing_readiness(responses: DataFrame) -> DataFrame:
    """Return each response's verdict, and whether all responses for its ``load_date`` are valid."""
    verdicts = materialize(
        validate_responses(responses).select(
            "response_id", "load_date", "verdict", "record_count"
        )
    )
    rejected_dates = distinct_load_dates(verdicts.filter(F.col("verdict") != OK))
    return verdicts.withColumn("day_may_land", ~F.col("load_date").isin(rejected_dates))


def feed_response_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate every saved response, and report which load dates are ready to land."""
    return check_landing_readiness(read_loads(spark, source, "activity_responses"))


def feed_decode_tolerant(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Flatten all archived responses, quarantining invalid ones instead of failing."""
    responses = read_loads(spark, source, "activity_responses")
    quarantine = quarantine or scratch_path(spark, "bad-responses")
    get_invalid_responses(responses).write.mode("overwrite").parquet(quarantine)
    return parse_response_records(responses, "load_date")


def _parse_valid_response(schema: StructType) -> Column:
    records = json_text.parse_object_array(F.col("response_body"), schema)
    return F.when(F.col("http_status") < FIRST_ERROR_STATUS, records)


def _restore_leaf_values(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    parsed_schema = records.drop(*passthrough_cols).schema
    return records.withColumns(
        {
            f.name: map_text_leaves(F.col(f.name), f.dataType, json_text.exact_leaf)
            for f in parsed_schema
        }
    )
