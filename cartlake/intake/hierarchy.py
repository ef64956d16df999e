"""Build and compare the node hierarchy of the activity-class feed.

Every class record embeds a denormalized copy of each of its ancestors. An ancestor has many copies,
which may conflict, so they are always aggregated into value counts before they are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dates import DEFAULT_LOAD_DATE, DateLike, days_before
from cartlake.intake.feed import parse_class_summaries
from cartlake.operators.compare import compare_value_sets
from cartlake.schemas import FEED_ANCESTORS
from cartlake.sources.loads import Load, read_loads

CLASS_LEVEL = "classe"


def count_node_field_values(
    records: DataFrame, field_names: list[str], *group_cols: str
) -> DataFrame:
    """Count flattened ``records`` by ``group_cols``, node, field and ``value``, including null.

    Supported fields are a node's ``descricao``, its ``parent_id``, and the referencing ``class_id``.
    """
    levels = [CLASS_LEVEL, *FEED_ANCESTORS]
    field_structs = []
    for level, parent in zip(levels, [*FEED_ANCESTORS, None], strict=True):
        prefix = "" if level == CLASS_LEVEL else f"{level}_"
        fields = {
            "descricao": F.col(f"{prefix}descricao"),
            "parent_id": (
                F.col(f"{parent}_id") if parent else F.lit(None).cast("string")
            ),
            "class_id": F.col("id"),
        }
        field_structs += [
            F.struct(
                F.lit(level).alias("node_level"),
                F.col(f"{prefix}id").alias("node_id"),
                F.lit(name).alias("field_name"),
                fields[name].alias("value"),
            )
            for name in field_names
        ]
    return (
        records.select(*group_cols, F.inline(F.array(*field_structs)))
        .filter(F.col("node_id").isNotNull())
        .groupBy(*group_cols, "node_level", "node_id", "field_name", "value")
        .agg(F.count("*").alias("records"))
    )


def build_node_table(lines: DataFrame) -> DataFrame:
    """Return each node's most frequent parent and name, and its class count.

    Ties are broken by the smallest value.
    """
    field = F.col("field_name")
    most_frequent_first = F.struct(-F.col("records"), "value")
    value_counts = count_node_field_values(
        parse_class_summaries(lines), ["parent_id", "descricao", "class_id"]
    )
    has_value = F.col("value").isNotNull()
    return value_counts.groupBy("node_level", "node_id").agg(
        *(
            F.min(F.when((field == name) & has_value, most_frequent_first))[
                "value"
            ].alias(name)
            for name in ("parent_id", "descricao")
        ),
        F.count_if((field == "class_id") & has_value).alias("class_count"),
    )


def hierarchy_nodes(
    spark: SparkSession, source: str, load_date: DateLike = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Normalize the nested class records into a table of nodes at all four levels."""
    return build_node_table(Load(spark, source, load_date).table("activity_lines"))


def find_conflicting_nodes(lines: DataFrame) -> DataFrame:
    """Find nodes with more than one distinct name or parent within a load."""
    records = parse_class_summaries(lines, "load_date")
    return (
        count_node_field_values(records, ["descricao", "parent_id"], "load_date")
        .groupBy("load_date", "node_level", "node_id", "field_name")
        .agg(
            F.count("value").alias("variant_count"),
            F.sum("records").alias("record_count"),
        )
        .filter(F.col("variant_count") >= 2)
    )


def hierarchy_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find the nodes whose embedded copies conflict within a load."""
    return find_conflicting_nodes(read_loads(spark, source, "activity_lines"))


def diff_classes(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Label changed classes ``added``, ``removed``, ``moved`` or ``renamed``, in that precedence."""
    old = parse_class_summaries(old_lines)
    new = parse_class_summaries(new_lines)
    column_groups = {
        "moved": [f"{level}_id" for level in FEED_ANCESTORS],
        "renamed": ["descricao"],
    }
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .otherwise(F.get("differing", 0))
    )
    return (
        compare_value_sets(old, new, "id", column_groups)
        .filter(F.size("differing") > 0)
        .select(F.col("id").alias("class_id"), change_type.alias("change_type"))
    )


def hierarchy_changes(
    spark: SparkSession,
    source: str,
    load_date: DateLike = DEFAULT_LOAD_DATE,
    days_back: int = 1,
) -> DataFrame:
    """List the activity classes that changed since an earlier load."""
    old = Load(spark, source, days_before(load_date, days_back))
    new = Load(spark, source, load_date)
    return diff_classes(old.table("activity_lines"), new.table("activity_lines"))
