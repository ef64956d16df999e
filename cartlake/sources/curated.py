"""Publish a report to the curated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlake.sources import files
from cartlake.sources.scratch import materialize, scratch_path

# File formats with no transaction log, unlike table formats such as Delta.
_PLAIN_FORMATS = ("avro", "csv", "json", "orc", "parquet")


def publish(
    report: DataFrame,
    target: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
    *,
    mode: str = "overwrite",
    dry_run: bool = False,
) -> DataFrame:
    """Write ``report`` and return a DataFrame that reads the written output.

    Args:
        target: Output directory. If omitted, the report is saved as a managed table when
            ``table`` is set, and to scratch space otherwise.
        file_format: Any data source on the cluster, such as ``parquet``, ``orc`` or ``delta``.
            The write fails if it is not installed.
        table: Name under which the table is registered in the session's catalog.
        mode: One of Spark's save modes.
        dry_run: Return the report without writing anything.

    With plain file formats, Spark deletes existing data before computing its replacement. The
    report is therefore materialized before an overwrite, so a failed query leaves that data intact.
    """
    if dry_run:
        return report
    spark = report.sparkSession
    is_plain_format = file_format.lower() in _PLAIN_FORMATS
    table_exists = table is not None and spark.catalog.tableExists(table)
    target_exists = target is not None and files.exists(spark, target)
    if is_plain_format and mode == "overwrite" and (table_exists or target_exists):
        report = materialize(report)

    writer = report.write.format(file_format).mode(mode)
    if table is not None:
        (writer.option("path", target) if target else writer).saveAsTable(table)
        return spark.table(table)
    target = target or scratch_path(spark, "report")
    writer.save(target)
    return spark.read.load(
        target, file_format, schema=report.schema if is_plain_format else None
    )
