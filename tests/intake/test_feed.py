"""Tests for feed decoding on synthetic payloads, many of them deliberately malformed."""

import json

from cartlake.intake.feed import (
    feed_decode_tolerant,
    validate_responses,
    parse_json_lines,
)
from tests.support import to_multiset, make_rows, write_archive


def get_verdicts(spark, bodies):
    schema = "http_status int, response_body string"
    df = spark.createDataFrame([(200, body) for body in bodies], schema)
    return dict(validate_responses(df).select("response_body", "verdict").collect())


def decoded(spark, lines):
    return parse_json_lines(
        spark.createDataFrame(lines, "string").toDF("json_line"), "json_line"
    )


def test_body_must_be_single_valid_json_array_of_objects(spark):
    expected = {
        **dict.fromkeys(
            ["[]", " [ {} ]\n", '[{"id":1,"id":2}]', '[{"grupo":[1]}]'], "ok"
        ),
        **dict.fromkeys([None, "", " \t\r\n"], "empty_body"),
        **dict.fromkeys(["{}", "7", "null"], "wrong_shape"),
        **dict.fromkeys(["[null]", '["{}"]', "[{},[]]", '[{},""]'], "wrong_shape"),
        **dict.fromkeys(
            ["[][]", "[],[]", "[]]", "[]}", '[],"a":1', "[] x", "\u00a0"], "bad_json"
        ),
        **dict.fromkeys(
            ["[{},]", "[{'a':1}]", '[{"a":NaN}]', '[{"a":"\t"}]', "[]//"], "bad_json"
        ),
    }
    assert get_verdicts(spark, expected) == expected


def test_body_truncated_at_any_offset_is_bad_json(spark):
    body = json.dumps(
        [{"id": "1", "grupo": {"id": 2, "observacoes": ["]}", None]}}, {"id": "3"}]
    )
    truncated_bodies = [body[:length] for length in range(1, len(body))]
    assert set(get_verdicts(spark, truncated_bodies).values()) == {"bad_json"}


def test_non_string_leaves_become_compact_json_and_strings_are_unchanged(spark):
    values = [
        7,
        -1.5,
        True,
        [],
        ["é", "🏠", "\\uD83C", '"\\🏠'],
        {"🏠": [1, {"a": None}]},
    ]
    texts = [
        "🏠",
        "\\uD83C\\uDFE0",
        "[\\uD83C\\uDFE0]",
        ' a\n"b" ',
        "[1, 2]",
        "x" * 100_000,
    ]
    texts += ['["\\uD83C\\uDFE0"]', '{"a":"\\uD83C\\uDFE0","b":1.50}', '\\" 1.50 \\']
    expected = {
        json.dumps({"observacoes": leaf}, ensure_ascii=ensure_ascii): (
            leaf
            if leaf in texts
            else json.dumps(leaf, ensure_ascii=False, separators=(",", ":"))
        )
        for leaf in values + texts
        for ensure_ascii in (True, False)
    }
    notes_df = decoded(spark, list(expected)).select("json_line", "observacoes")
    assert dict(notes_df.collect()) == expected


def test_preserves_numeric_precision(spark):
    leaves = [
        "12345678901234567890.123",
        "1e400",
        "-0",
        "9" * 50,
        '[1.50,"2.50",{"a":-1E-400}]',
    ]
    expected = {
        f'{{"id":7,"descricao":"0.10","observacoes":{leaf}}}': leaf for leaf in leaves
    }
    notes_df = decoded(spark, list(expected)).select("json_line", "observacoes")
    assert dict(notes_df.collect()) == expected


def test_parse_json_lines_skips_empty_lines_and_yields_null_row_if_malformed(spark):
    expected = {
        None: [],
        " ": [],
        "[]": [],
        '{"id":"a","ID":"b","grupo":"no object"}': ["a"],
        '[{"id":"a"},{"id":"a"}]': ["a", "a"],
        '{"id":"a","grupo":{': [None],
        '{"id":"a"} and more': [None],
        '[{"id":"a"},7]': [None],
    }
    assert to_multiset(
        decoded(spark, list(expected)).select("json_line", "id")
    ) == to_multiset(
        (line, class_id) for line, ids in expected.items() for class_id in ids
    )


def test_bad_responses_are_quarantined_with_reason_and_body(spark, tmp_path):
    body = '[{"id":"a"}]'
    responses = make_rows(
        "response_id http_status response_body",
        (1, 399, body),
        (2, 400, body),
        (3, None, body),
    )
    source = write_archive(tmp_path, {"activity_responses": responses})

    records_df = feed_decode_tolerant(spark, source, str(tmp_path / "quarantine"))

    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert records_df.select("response_id", "record_no", "id").collect() == [
        (1, 1, "a")
    ]
    assert to_multiset(
        quarantined_df.select("response_id", "reason", "response_body")
    ) == to_multiset([(2, "http_error", body), (3, "no_answer", body)])
