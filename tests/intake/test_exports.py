"""Tests that CSV exports round-trip regardless of how the input is partitioned."""

import csv
import io
import random

import pytest

from cartlake.intake import exports
from cartlake.intake.exports import read_export
from cartlake.sources.scratch import materialize
from tests.made_up import EDGE_CASE_STRINGS
from tests.support import to_multiset, get_physical_plan, settings


@pytest.fixture(params=["one block", "many blocks"])
def read(request, spark, tmp_path):
    """Return a function that writes the given contents to files and reads them as one export.

    The "many blocks" variant uses small input partitions and Arrow batches.
    """

    def read_files(*contents):
        for i, content in enumerate(contents):
            (tmp_path / f"{i}.csv").write_bytes(content.encode())
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(len("".join(contents)) // 23 + 2),
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
        with settings(spark, split_conf if request.param == "many blocks" else {}):
            return read_export(spark, str(tmp_path))

    return read_files


def written(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("a,b\r\n" + "1,x\n" * 1000, [("1", "x")] * 1000),
        ("a,b\n1,x\r\n2,y\r\n", [("1", "x"), ("2", "y")]),
        ('a,b\r\n1,"two\r\nlines"\r\n', [("1", "two\r\nlines")]),
        ("\n\r\n\n\na,b\n  \n\r\n,\n1", [("  ", None), (None, None), ("1", None)]),
        (
            'a,b\n1,5" disk\n2",",\n"\n3,7"\n',
            [("1", '5" disk'), ('2"', ",\n"), ("3", '7"')],
        ),
        ('\ufeff"a",b', []),
    ],
    ids=[
        "LF after CRLF",
        "CRLF after LF",
        "quoted CRLF",
        "blanks",
        "inch marks",
        "header only",
    ],
)
def test_handles_mixed_line_endings_blank_lines_and_unescaped_quotes(
    read, content, expected
):
    df, surplus_df = read(content)
    assert (df.columns, to_multiset(df), surplus_df) == (
        ["a", "b"],
        to_multiset(expected),
        None,
    )


def test_single_line_records_preserve_nulls_duplicates_and_missing_fields(read):
    first_file = '\n"a,1",,c\r\n' + '1,"x,y,z",\r\n' * 2 + ',,\n\n2\n"a,1",,c\n'
    df, surplus_df = read(first_file, '"A,1",,C\n', '"a,1",,c\n,"",3')
    expected = [
        (None, None, None),
        ("2", None, None),
        ("a,1", None, "c"),
        (None, None, "3"),
    ]
    assert (df.columns, surplus_df) == (["A,1", "_c1", "C"], None)
    assert to_multiset(df) == to_multiset([*expected, *[("1", "x,y,z", None)] * 2])


@pytest.mark.parametrize(
    "record", ["1,x,", '1,"x\ny",z'], ids=["one line", "two narrow lines"]
)
def test_detects_extra_fields_in_last_record(read, record):
    df, surplus_df = read("a,b\n1,x\n", "a,b\n" + "1,x\n" * 200 + record)
    assert (to_multiset(df), to_multiset(surplus_df)) == (
        {("1", "x"): 201},
        {(record,): 1},
    )


@pytest.mark.parametrize(
    ("contents", "names"),
    [
        (["\n" * 100 + "a,b\n1,x\n"], ["a", "b"]),
        (["\n\n", "", "a,b\n1,x\n"], ["a", "b"]),
        (['a,"b\nc"\n1,x\n'], ["a", "b\nc"]),
    ],
    ids=["after blank blocks", "after blank files", "over two lines"],
)
def test_header_can_follow_blank_lines_or_span_lines(read, contents, names):
    df, surplus_df = read(*contents)
    assert (df.columns, to_multiset(df), surplus_df) == (names, {("1", "x"): 1}, None)


def test_reassembles_multiline_records_across_blocks_in_multiple_files(read):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_STRINGS,
        "\n",
        '\n"\n',
        "a,b,c\n" * 2000,
        'many\n\n"quoted"\nlines\n' * 50,
    ]
    records = [tuple(rng.choices(texts, k=3)) for _ in range(60)] + [("a", "b", "c")]
    first_file = written(["abc", *records[:40]], lineterminator="\n")
    df, _ = read(first_file, written(["abc", *records[40:]], lineterminator="\r\n"))
    assert to_multiset(df) == to_multiset(
        [value or None for value in record] for record in records
    )


def test_matches_python_csv_module_on_random_input(read):
    rng = random.Random(2)
    fields = [
        "",
        "x",
        ' "',
        'x"',
        'x""',
        '""',
        '""""',
        '"\n"',
        '",\r\n,"',
        '"""\n"""',
        '"\n,""x"',
    ]
    records = (",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(1500))
    content = "a,b,c\n" + "".join(
        record + rng.choice(["\n", "\r\n"]) for record in records
    )
    expected = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]

    df, surplus_df = read(content)

    padded_records = ([*record, "", ""][:3] for record in expected if len(record) <= 3)
    assert to_multiset(df) == to_multiset(
        [value or None for value in record] for record in padded_records
    )
    surplus_records = csv.reader(row.record_text for row in surplus_df.collect())
    assert to_multiset(surplus_records) == to_multiset(
        record for record in expected if len(record) > 3
    )


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        (['a,b\n"two\nlines",1\n', "b,a\n1,2\n"], "second header"),
        (['a,b\n1,"cut\noff'], "ends inside a quoted value"),
        (["\n\r\n"], "no header"),
    ],
)
def test_rejects_malformed_export(read, contents, complaint):
    with pytest.raises(ValueError, match=complaint):
        read(*contents)


def test_parallelism_change_between_passes_does_not_affect_result(
    spark, tmp_path, monkeypatch
):
    records = [(str(i), "two\nlines") for i in range(1000)]
    (tmp_path / "export.csv").write_text(written(["ab", *records], lineterminator="\n"))

    def materialize_with_higher_parallelism(df):
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "37"}):
            return materialize(df)

    monkeypatch.setattr(exports, "materialize", materialize_with_higher_parallelism)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert to_multiset(read_export(spark, str(tmp_path)).rows) == to_multiset(
            records
        )


def test_reads_single_file_in_parallel_and_shuffles_only_cross_block_records(
    spark, tmp_path, monkeypatch, capsys
):
    records = [(str(i), 'say "hi",\ntwice') for i in range(1000)]
    (tmp_path / "export.csv").write_text(written(["ab", *records], lineterminator="\n"))
    materialized = []
    monkeypatch.setattr(
        exports, "materialize", lambda df: materialized.append(df) or materialize(df)
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result_df = read_export(spark, str(tmp_path / "export.csv")).rows

    fragments_df, cross_block_df = materialized
    n_tasks = fragments_df.selectExpr("spark_partition_id()").distinct().count()
    assert to_multiset(result_df) == to_multiset(records)
    assert cross_block_df.count() < n_tasks and n_tasks > 10
    assert "Exchange" not in get_physical_plan(
        fragments_df, capsys
    ) + get_physical_plan(result_df, capsys)
