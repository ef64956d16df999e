"""The inbox: the landing zone for daily exports and feed responses.

::

    <inbox>/YYYY-MM-DD/customers.csv                 a file, or a folder of files sharing a header
    <inbox>/YYYY-MM-DD/activities/                   one saved response body per file, or
    <inbox>/YYYY-MM-DD/activity_responses.parquet    response_id, http_status, response_body
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DateLike, as_date
from cartlake.schemas import FEED_TABLE, SHOP_TABLES
from cartlake.sources import files


def csv_manifest(
    inbox: str,
    load_date: DateLike,
    tables: Iterable[str] = SHOP_TABLES,
    file_names: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each table to its export path. File names default to ``<table>.csv``."""
    folder = f"{inbox}/{as_date(load_date)}"
    names = file_names or {}
    return {table: f"{folder}/{names.get(table, f'{table}.csv')}" for table in tables}


def response_folder(inbox: str, load_date: DateLike) -> str:
    return f"{inbox}/{as_date(load_date)}/{FEED_TABLE}"


def response_log_path(inbox: str, load_date: DateLike) -> str:
    return f"{inbox}/{as_date(load_date)}/activity_responses.parquet"


def read_responses(spark: SparkSession, inbox: str, load_date: DateLike) -> DataFrame:
    """Read a day's feed responses as ``response_id``, ``http_status`` and ``response_body``.

    Responses saved as individual files use the file name as their ID and get HTTP status 200.
    """
    log_path = response_log_path(inbox, load_date)
    if files.exists(spark, log_path):
        return spark.read.parquet(log_path)
    folder = response_folder(inbox, load_date)
    bodies = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("response_id"),
        F.col("value").alias("response_body"),
    )
    # Spark lists zero-byte files but does not scan them, which would drop empty responses.
    files_df = spark.read.format("binaryFile").load(folder)
    empty_files_df = spark.range(len(files_df.inputFiles()) - files_df.count())
    empty_bodies = empty_files_df.select(F.lit(None), F.lit("")).toDF(*bodies.columns)
    return bodies.unionByName(empty_bodies).withColumn("http_status", F.lit(200))
