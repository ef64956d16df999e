"""Tests for the CSV jobs, using Python's csv module as the reference implementation."""

import csv
import io
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from cartlake.intake.csv_files import (
    csv_header_drift,
    csv_schema_inference,
    csv_text_scan,
    csv_typed_scan,
)
from cartlake.schemas import SHOP_TABLES
from tests.support import to_multiset, connect_duckdb, make_rows, write_archive


@pytest.fixture(params=["large_sample", "unruly", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def reference_parse_files(source, table_filter=None):
    files = connect_duckdb(source).sql(
        "SELECT file_id, table_name, csv_text FROM csv_files"
    )
    for file_id, table, text in files.fetchall():
        lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        if table_filter in (None, table):
            yield file_id, table, header, records


def get_field(header, record, name):
    names = [field.lower() for field in header][: len(record)]
    return record[names.index(name)] or None if name in names else None


def whole(text, bits=64):
    is_valid = (
        re.fullmatch(r" *[+-]?\d+ *", text) and -(2**bits) <= 2 * int(text) < 2**bits
    )
    return int(text) if is_valid else None


def number(text):
    is_valid = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,9})? *", text)
    return Decimal(text) if is_valid else None


def money(text):
    return (
        None
        if number(text) is None
        else number(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    )


def time(text):
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(
            tzinfo=timezone.utc
        )
    except ValueError:
        return None
    return timestamp.astimezone().replace(tzinfo=None)


def test_text_scan(spark, source):
    expected = [
        (
            file_id,
            *(
                get_field(header, record, name)
                for name in SHOP_TABLES["customers"].columns
            ),
        )
        for file_id, _, header, records in reference_parse_files(source, "customers")
        for record in records
    ]
    assert to_multiset(csv_text_scan(spark, source)) == to_multiset(expected)


def test_typed_scan(spark, source):
    parsers = [str, whole, str, str, time, money, money]
    expected = []
    for file_id, _, header, records in reference_parse_files(source, "order_items"):
        for record in records:
            if len(record) != len(header):
                expected.append((file_id, *[None] * 7, "field_count"))
                continue
            texts = [
                get_field(header, record, name)
                for name in SHOP_TABLES["order_items"].columns
            ]
            values = [text and parse(text) for parse, text in zip(parsers, texts)]
            verdict = "ok" if values.count(None) == texts.count(None) else "bad_value"
            expected.append((file_id, *values, verdict))
    assert to_multiset(csv_typed_scan(spark, source)) == to_multiset(expected)


def test_schema_inference(spark, source):
    parsers = {
        "int": partial(whole, bits=32),
        "bigint": whole,
        "double": number,
        "timestamp": time,
    }
    expected = []
    for file_id, _, header, records in reference_parse_files(source):
        for index, name in enumerate(header):
            values = [r[index] for r in records if len(r) == len(header) and r[index]]
            matching_types = [
                dtype
                for dtype, parse in parsers.items()
                if None not in map(parse, values)
            ]
            dtype = matching_types[0] if matching_types and values else "string"
            loses_zeros = "double" in matching_types and any(
                re.match(r"0\d", value) for value in values
            )
            expected.append((file_id, index + 1, name, dtype, loses_zeros))
    assert to_multiset(csv_schema_inference(spark, source)) == to_multiset(expected)


def test_header_drift(spark, source):
    expected = []
    for file_id, table, header, _ in reference_parse_files(source):
        declared = SHOP_TABLES[table].columns if table in SHOP_TABLES else []
        actual = [name.lower() for name in header]
        missing = sorted({*declared} - {*actual})
        extra = sorted({*actual} - {*declared})
        verdicts = {
            "empty": not actual,
            "changed": missing or extra,
            "same": actual == declared,
        }
        verdict = next(
            (name for name, applies in verdicts.items() if applies), "reordered"
        )
        expected.append((file_id, table, ",".join(missing), ",".join(extra), verdict))
    assert to_multiset(csv_header_drift(spark, source)) == to_multiset(expected)


def write_single_file_archive(tmp_path, table, text):
    files = make_rows("file_id table_name csv_text", (1, table, text))
    return write_archive(tmp_path / "archive", {"csv_files": files})


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # The last two records are deliberately malformed.
    source = write_single_file_archive(
        tmp_path, "order_items", 'order_id,price\r\na,1\r\n"b\n""",4 €\r\nc\r\n'
    )

    csv_typed_scan(spark, source, str(tmp_path / "items"))

    accepted_df = spark.read.parquet(str(tmp_path / "items" / "outcome=accepted"))
    quarantined_df = spark.read.parquet(str(tmp_path / "items" / "outcome=quarantined"))
    assert accepted_df.select("order_id", "price").collect() == [("a", 1)]
    assert to_multiset(
        quarantined_df.select("file_id", "verdict", "record_text")
    ) == to_multiset([(1, "bad_value", '"b\n""",4 €'), (1, "field_count", "c")])


def test_multi_megabyte_field_is_not_truncated(spark, tmp_path):
    city = 'a "b",\r\n' * 300_000
    source = write_single_file_archive(
        tmp_path, "customers", 'customer_city\n"' + city.replace('"', '""') + '"'
    )
    assert csv_text_scan(spark, source).first().customer_city == city
