"""Parse and validate received CSV files, each against its own header.

The input has one row per file: ``file_id``, ``table_name`` and the full ``csv_text``. Headers may
omit, add, reorder or capitalise columns, which Spark's CSV reader cannot handle in one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions import csv_text
from cartlake.functions.values import empty_to_null, instant, parse_as
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.loads import read_loads
from cartlake.sources.quarantine import write_with_quarantine
from cartlake.sources.scratch import scratch_path

_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_records_by_header(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_id``, string ``columns``, ``record_text`` and ``fits_header`` per data record.

    Each column maps to the first header field with that name, matched case-insensitively. Missing
    and empty fields are null.
    """
    text = F.col("csv_text")
    header = F.transform(csv_text.header(text), F.lower)
    requested = F.lit([name.lower() for name in columns])
    positions = F.transform(
        requested, lambda name: F.array_position("header", name).cast("int") - 1
    )
    return (
        files.withColumn("header", header)
        .withColumns({"positions": positions, "width": F.size("header")})
        .select("file_id", "positions", "width", _explode_records(text))
        .filter(F.col("record_no") > 0)
        .withColumn("fields", csv_text.parse_fields(F.col("record_text")))
        .select(
            "file_id",
            *(
                empty_to_null(F.get("fields", F.col("positions")[index])).alias(name)
                for index, name in enumerate(columns)
            ),
            "record_text",
            (F.size("fields") == F.col("width")).alias("fits_header"),
        )
    )


def csv_text_scan(
    spark: SparkSession, source: str, export: str = "customers"
) -> DataFrame:
    """Read one table's received files as strings, preserving quoting and leading zeros."""
    columns = SHOP_TABLES[export].columns
    return parse_records_by_header(
        _read_table_files(spark, source, export), columns
    ).select("file_id", *columns)


def parse_typed_records(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return ``file_id``, the typed columns, ``verdict`` and ``record_text`` per data record.

    The verdict is ``field_count`` if the record and header have different field counts, which makes
    all its values unreliable; ``bad_value`` if a field fails to parse as its type; otherwise ``ok``.
    """
    fits_header = F.col("fits_header")
    typed_cols = [
        F.when(fits_header, parse_as(name, dtype)).alias(name)
        for name, dtype in types.items()
    ]
    parse_failures = [
        F.col(name).isNotNull() & F.col("typed")[name].isNull() for name in types
    ]
    has_bad_value = reduce(or_, parse_failures)
    verdict = (
        F.when(~fits_header, "field_count")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    return (
        parse_records_by_header(files, list(types))
        .withColumn("typed", F.struct(*typed_cols))
        .select("file_id", "typed.*", verdict.alias("verdict"), "record_text")
    )


def csv_typed_scan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export: str = "order_items",
) -> DataFrame:
    """Write one table's records with typed columns, quarantining invalid ones with their raw text."""
    is_invalid = F.col("verdict") != "ok"
    records = parse_typed_records(
        _read_table_files(spark, source, export), SHOP_TABLES[export].types
    )
    accepted, quarantined = write_with_quarantine(
        records.withColumn("record_text", F.when(is_invalid, F.col("record_text"))),
        is_invalid,
        target or scratch_path(spark, "typed-records"),
    )
    return accepted.unionByName(quarantined).drop("record_text")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and header field, and flag any loss of leading zeros.

    Empty values and records whose field count differs from the header's are ignored.
    """
    text = F.col("csv_text")
    fields = csv_text.parse_fields(F.col("record_text"))
    valid_fields = F.filter(
        F.array(fields), lambda values: F.size(values) == F.size("header")
    )
    cells = (
        files.withColumn("header", csv_text.header(text))
        .select("file_id", "header", _explode_records(text))
        .select("*", F.posexplode(F.flatten(valid_fields)).alias("position", "field"))
        .select(
            "file_id",
            (F.col("position") + 1).alias("field_no"),
            F.get("header", F.col("position")).alias("column_name"),
            # Treat the header as an all-null record so that every column appears in the output.
            F.when(F.col("record_no") > 0, empty_to_null("field")).alias("value"),
        )
    )
    # Types are ranked by list index: a numeric value can be widened to any type up to ``double``.
    type_names = ["int", "bigint", "double", "timestamp", "string"]
    value = F.col("value")
    is_integer = value.rlike(_INTEGER_PATTERN)
    type_rank = (
        F.when(is_integer & value.try_cast("int").isNotNull(), type_names.index("int"))
        .when(
            is_integer & value.try_cast("bigint").isNotNull(),
            type_names.index("bigint"),
        )
        .when(value.rlike(_DECIMAL_PATTERN), type_names.index("double"))
        .when(instant(value).isNotNull(), type_names.index("timestamp"))
        .when(value.isNotNull(), type_names.index("string"))
    )
    narrowest, widest = F.min("kind"), F.max("kind")
    is_numeric = widest <= type_names.index("double")
    inferred = F.when(
        is_numeric | (narrowest == widest), F.get(F.lit(type_names), widest)
    )
    loses_zeros = is_numeric & F.bool_or(value.rlike(r"^0\d"))
    return (
        cells.withColumn("kind", type_rank)
        .groupBy("file_id", "field_no", "column_name")
        .agg(
            inferred.otherwise("string").alias("inferred_type"),
            F.coalesce(loses_zeros, F.lit(False)).alias("loses_zeros"),
        )
    )


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer the schema of every received file, and flag columns that would lose leading zeros."""
    return infer_column_types(read_loads(spark, source, "csv_files"))


def detect_header_drift(
    files: DataFrame, declared: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare each file's lower-cased header with the columns ``declared`` for its table."""
    empty_array = F.array().cast("array<string>")
    columns_by_table = F.map_from_arrays(
        F.lit(list(declared)), F.lit(list(map(list, declared.values())))
    )
    found = F.transform(csv_text.header(F.col("csv_text")), F.lower)
    missing = F.array_except("expected", "found")
    extra = F.array_except("found", "expected")
    verdict = (
        F.when(F.size("found") == 0, "empty")
        .when(F.size(missing) + F.size(extra) > 0, "changed")
        .when(F.col("found") == F.col("expected"), "same")
        .otherwise("reordered")
    )
    return files.withColumns(
        {
            "expected": F.coalesce(
                F.try_element_at(columns_by_table, "table_name"), empty_array
            ),
            "found": F.coalesce(found, empty_array),
        }
    ).select(
        "file_id",
        "table_name",
        F.array_join(F.sort_array(missing), ",").alias("missing_columns"),
        F.array_join(F.sort_array(extra), ",").alias("extra_columns"),
        verdict.alias("verdict"),
    )


def csv_header_drift(spark: SparkSession, source: str) -> DataFrame:
    """Check every received header against its table's declared columns before landing."""
    declared = {name: table.columns for name, table in SHOP_TABLES.items()}
    return detect_header_drift(read_loads(spark, source, "csv_files"), declared)


def find_resent_files(files: DataFrame) -> DataFrame:
    """Return receipt and version counts, and first and last ids, for each duplicate file name.

    File contents are compared by SHA-256 hash to avoid shuffling the full text.
    """
    content_hash = F.coalesce(F.sha2("csv_text", 256), F.lit("no text"))
    return (
        files.groupBy("table_name", "file_name")
        .agg(
            F.count("*").alias("receipt_count"),
            F.count_distinct(content_hash).alias("version_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter(F.col("receipt_count") > 1)
    )


def csv_resent_files(spark: SparkSession, source: str) -> DataFrame:
    """List resent files, whose records would be double-counted if every copy were landed."""
    return find_resent_files(read_loads(spark, source, "csv_files"))


def _read_table_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    return read_loads(spark, source, "csv_files").filter(F.col("table_name") == table)


def _explode_records(text: Column) -> Column:
    return F.posexplode(csv_text.split_records(text)).alias("record_no", "record_text")
