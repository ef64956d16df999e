import csv
import io
from collections import defaultdict

import pytest

from cartlake.plans.evolution import (
    get_evolving_table,
    quarantine,
    raw_schema_evolution,
)
from tests.support import (
    DAY,
    DAY_BEFORE,
    add_parquet_file,
    to_multiset,
    connect_duckdb,
    files_under,
    make_rows,
    write_archive,
)

COLUMNS = "file_id table_name csv_text load_date"


def reference_column_stats(source):
    rows_by_load = defaultdict(list)
    first_seen_dates = defaultdict(dict)
    source_files = connect_duckdb(source).sql(
        "SELECT table_name, load_date, csv_text FROM csv_files ORDER BY 2"
    )
    for table, load_date, text in source_files.fetchall():
        lines = io.StringIO((text or "").removeprefix("﻿"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        for record in (record for record in records if len(record) <= len(header)):
            rows_by_load[table, load_date].append(
                dict(zip(map(str.lower, header), record))
            )
            first_seen_dates[table] = (
                dict.fromkeys(map(str.lower, header), load_date)
                | first_seen_dates[table]
            )
    for (table, load_date), records in rows_by_load.items():
        for column, first_seen_date in first_seen_dates[table].items():
            values = [record[column] for record in records if record.get(column)]
            yield table, load_date, column, first_seen_date, len(records), len(
                values
            ), len(set(values))


@pytest.mark.parametrize("data", ["sample", "empty"])
def test_column_stats_match_reference_csv_parser(spark, request, data):
    source = request.getfixturevalue(data)
    assert to_multiset(raw_schema_evolution(spark, source)) == to_multiset(
        reference_column_stats(source)
    )


def test_adds_partition_with_new_columns_without_rewriting_existing_ones(
    spark, tmp_path
):
    initial_rows = make_rows(
        COLUMNS, (1, "a/b", "ID,old\n1,x\n2,y,surplus\n", DAY_BEFORE)
    )
    source = write_archive(tmp_path, {"csv_files": initial_rows})
    target = str(tmp_path / "raw")
    table = get_evolving_table(spark, target, "a/b")
    raw_schema_evolution(spark, source, target)
    files_before = files_under(table.folder(DAY_BEFORE))

    add_parquet_file(
        source,
        "csv_files",
        make_rows(COLUMNS, (2, "a/b", "load_date,id,x. y\nnew,3\n", DAY)),
    )

    assert raw_schema_evolution(spark, source, target).count() == 2 * 4
    merged_df = table.read_all(mergeSchema=True).select(
        "id", "old", "load_date", "`x. y`"
    )
    assert to_multiset(merged_df) == to_multiset(
        [("1", "x", None, None), ("3", None, "new", None)]
    )
    assert quarantine(spark, target).read(DAY_BEFORE).first()[:2] == (1, "2,y,surplus")
    assert files_before and files_under(table.folder(DAY_BEFORE)) == files_before
