import csv
import gzip
import random
from pathlib import Path

import pytest

from cartlake.plans.landing import (
    FeedRejectedError,
    land_export,
    land_feed,
    land_responses,
    land_tables,
    read_landing_verdicts,
)
from cartlake.schemas import FEED_SCHEMA, FEED_TABLE
from cartlake.sources import files
from cartlake.sources.formats import JSON_LINES
from cartlake.sources.inbox import read_responses
from tests.made_up import EDGE_CASE_STRINGS
from tests.support import DAY, to_multiset, files_under, settings, traffic


def land_and_read(lake, tmp_path, records, **csv_options):
    with open(
        tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig"
    ) as export_file:
        csv.writer(export_file, **csv_options).writerows(["abc", *records])
    land_tables(lake, {"notes": export_file.name}, DAY)
    return lake.landing("notes").read(DAY)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landing_preserves_source_values(lake, tmp_path, line_end, quoting):
    records = [(text, "middle", text) for text in EDGE_CASE_STRINGS] + [
        ("", "", "")
    ] * 2

    landed_df = land_and_read(
        lake, tmp_path, records, lineterminator=line_end, quoting=quoting
    )

    assert landed_df.columns == ["a", "b", "c", "YEAR", "MONTH", "DAY"]
    assert to_multiset(landed_df) == to_multiset(
        (*(value or None for value in record), "2025", "05", "22") for record in records
    )


def test_records_with_extra_fields_are_quarantined_until_corrected(
    lake, tmp_path, caplog
):
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(b'a,b\n1,"x\r\ny",extra\r\n2\n')
    land_export(lake, "notes", str(export_path), DAY)

    assert lake.quarantine("notes").read(DAY).first().record_text == '1,"x\r\ny",extra'
    assert to_multiset(
        read_landing_verdicts(lake, "notes", DAY).select("a", "b", "verdict")
    ) == to_multiset([("1", "x\r\ny", "quarantined"), ("2", None, "landed")])
    assert "surplus fields" in caplog.text

    export_path.write_text("a,b\n1,x\n")
    land_export(lake, "notes", str(export_path), DAY)
    assert to_multiset(read_landing_verdicts(lake, "notes", DAY).select("verdict")) == {
        ("landed",): 1
    }


def test_single_column_export_keeps_null_and_blank_records(lake, tmp_path):
    (tmp_path / "export.csv").write_text('a\n""\n  \n\nx\n')
    land_export(lake, "notes", str(tmp_path / "export.csv"), DAY)
    assert to_multiset(lake.landing("notes").read(DAY).select("a")) == to_multiset(
        [(None,), ("  ",), ("x",)]
    )


def test_rejects_export_with_reserved_partition_column(lake, tmp_path):
    (tmp_path / "export.csv").write_text("id,Year\n1,2024\n")
    with pytest.raises(ValueError, match="Year"):
        land_tables(lake, {"cars": str(tmp_path / "export.csv")}, DAY)
    assert lake.landing("cars").dates() == []


def test_rejects_part_files_with_mismatched_headers(lake, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "export" / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="second header"):
        land_tables(lake, {"parts": str(tmp_path / "export")}, DAY)
    assert lake.landing("parts").dates() == []


def test_rejects_invalid_date(lake):
    with pytest.raises(ValueError, match="invalid date"):
        land_tables(lake, {}, "2024-13-01")


def test_responses_are_landed_as_nested_json_lines(spark, lake, deliver):
    deliver(DAY)
    land_responses(lake, read_responses(spark, lake.inbox, DAY), DAY)

    landing_table = lake.landing(FEED_TABLE, JSON_LINES)
    content = "".join(
        path.read_text() for path in Path(landing_table.folder(DAY)).glob("part-*")
    )
    assert content == '{"id":"1","grupo":{"divisao":{"secao":{"id":"A"}}}}\n'
    assert landing_table.read(DAY, FEED_SCHEMA).first().grupo.divisao.secao.id == "A"


# The response bodies are intentionally malformed.
@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('[{"id":', "bad_json"),
        ("{}", "wrong_shape"),
        (" \n", "empty_body"),
        ("", "empty_body"),
    ],
)
def test_one_malformed_response_rejects_load_before_any_write(
    spark, lake, deliver, body, reason
):
    deliver(DAY)
    land_responses(lake, read_responses(spark, lake.inbox, DAY), DAY)
    files_before = files_under(lake.landing_root)
    Path(lake.inbox, str(DAY), FEED_TABLE, "page-2.json").write_text(body)

    with pytest.raises(FeedRejectedError) as exc_info:
        land_responses(lake, read_responses(spark, lake.inbox, DAY), DAY)

    assert exc_info.value.reasons == {reason: 1}
    assert files_under(lake.landing_root) == files_before


def test_rejected_archive_dates_are_logged(spark, unruly, caplog):
    landed_df = land_feed(spark, unruly)
    assert set(to_multiset(landed_df.select("MONTH", "DAY"))) == {
        ("04", "22"),
        ("05", "22"),
    }
    assert "2025-05-21" in caplog.text and "2025-05-23" in caplog.text


def test_landing_writes_export_only_once(lake, tmp_path):
    rng = random.Random(2)
    records = [(rng.randbytes(200).hex(), "two\nlines", "x") for _ in range(5000)]

    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        with traffic(lake.spark) as io_metrics:
            landed_df = land_and_read(lake, tmp_path, [*records, "wxyz"])

    assert to_multiset(landed_df.select(*"abc")) == to_multiset(records)
    assert io_metrics["written"] < 1.1 * (tmp_path / "export.csv").stat().st_size


@pytest.mark.parametrize(
    ("name", "pack"), [("notes.csv", bytes), ("notes.csv.gz", gzip.compress)]
)
def test_landing_scans_export_of_single_line_records_only_twice(
    lake, tmp_path, name, pack
):
    (tmp_path / name).write_bytes(pack(b"a,b\r\n" + b'1,"x, y"\r\n' * 999))

    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        with traffic(lake.spark) as io_metrics:
            land_export(lake, "notes", str(tmp_path / name), DAY)

    assert to_multiset(lake.landing("notes").read(DAY).select(*"ab")) == {
        ("1", "x, y"): 999
    }
    assert io_metrics["rows_read"] == 2 * 1000


def test_export_inside_target_partition_lands_without_data_loss(lake):
    landing_table = lake.landing("notes")
    export_path = f"{landing_table.folder(DAY)}/export.csv"
    files.write_bytes(lake.spark, export_path, b'a,b\n1,"two\nlines"\n2,x\n')

    land_export(lake, "notes", export_path, DAY)

    assert to_multiset(landing_table.read(DAY).select(*"ab")) == to_multiset(
        [("1", "two\nlines"), ("2", "x")]
    )
