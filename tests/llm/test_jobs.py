"""Tests for behavior shared by all operators and corpus-level jobs."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from cartlake.llm import bpe, cli, pii, quality_rules, queries, simhash
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.language_id import fit_language_model, identify_language
from cartlake.llm.tasks import BATCH_BYTES_SETTING
from cartlake.llm.token_counts import count_tokens
from tests.llm.corpus import LONG_TEXTS, EDGE_CASE_TEXTS, make_documents
from tests.llm.test_tokenizing import BYTES
from tests.support import to_multiset, get_physical_plan, settings

# Operators that add columns, each keyed by the name of one of its output columns.
COLUMN_ADDING_STEPS = {
    "failed_rules": quality_rules.evaluate_rules,
    "n_hit": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id item_id", "text")
    ),
    "score": lambda docs: identify_language(docs, fit_language_model(docs, steps=1)),
    "token_ids": lambda docs: bpe.encode(docs, BYTES),
    "spans": pii.find_personal_data,
    "fingerprint": simhash.fingerprints,
    "n_tokens": lambda docs: count_tokens(docs, BYTES),
}
SQL_FILES = sorted(Path(queries.__file__).with_name("sql").glob("*.sql"))


def write_corpus(spark, corpus_dir, texts):
    docs = make_documents(spark, texts).withColumn(
        "lang", F.expr("if(doc_id % 4 = 0, null, 'en')")
    )
    tables = {
        "documents": docs,
        "benchmark": docs.where("doc_id < 9").selectExpr("doc_id item_id", "text"),
        "pages": docs.selectExpr("doc_id page_id", "lang url", "text html"),
        "labels": docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) toxic"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_TEXTS + LONG_TEXTS
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_returns_one_row_per_input_row(spark, job, odd_corpus, empty_corpus):
    result = job(spark, odd_corpus)
    assert sorted(row[0] for row in result.collect()) == list(
        range(len(EDGE_CASE_TEXTS + LONG_TEXTS))
    )
    empty_result = job(spark, empty_corpus)
    assert (empty_result.collect(), empty_result.dtypes) == ([], result.dtypes)


def test_cli_runs_job_by_name_and_persists_output(spark, odd_corpus, tmp_path):
    records_dir = tmp_path / "records"
    shards_dir = tmp_path / "shards"
    cli.main(
        [
            "balanced_shards",
            odd_corpus,
            str(records_dir),
            "--n-shards=2",
            f"--folder={shards_dir}",
        ]
    )
    assignments = [
        spark.read.parquet(str(path))["doc_id", "shard"]
        for path in (records_dir, shards_dir)
    ]
    assert to_multiset(assignments[0]) == to_multiset(assignments[1])
    assert {shard for _, shard in to_multiset(assignments[0])} == {0, 1}


@pytest.mark.parametrize("data", ["sample", "odd_corpus"])
@pytest.mark.parametrize("definition", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, request, definition, data):
    corpus = request.getfixturevalue(data)
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "labels"):
        path = Path(corpus, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    expected = connection.sql(definition.read_text(encoding="utf-8"))
    result = getattr(queries, definition.stem)(spark, corpus)
    assert (result.columns, to_multiset(result)) == (
        expected.columns,
        to_multiset(expected.fetchall()),
    )


@pytest.mark.parametrize("result", COLUMN_ADDING_STEPS)
def test_preserves_duplicates_and_extra_columns_and_overwrites_conflicting_column(
    spark, result
):
    rows = [(1, "a b", "en", 5, "old"), (1, "a b", "en", 5, "old"), (None,) * 5]
    schema = f"doc_id int, text string, lang string, `x.y` int, {result.upper()} string"
    output_df = COLUMN_ADDING_STEPS[result](spark.createDataFrame(rows, schema))
    assert output_df.columns[:4] == ["doc_id", "text", "lang", "x.y"]
    output_rows = output_df.collect()
    assert to_multiset(row[:4] for row in output_rows) == to_multiset(
        row[:4] for row in rows
    )
    assert all("old" not in row[4:] and row[result] is not None for row in output_rows)


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 0 AS doc_id, string(x'61ff62') AS text")
    assert bpe.encode(docs, BYTES, with_decoded=True).first().decoded == "a\ufffdb"


@pytest.mark.parametrize("result", ["failed_rules", "spans"])
def test_quality_rules_and_pii_avoid_python_udfs_and_shuffles(
    spark, sample, result, capsys
):
    plan = get_physical_plan(
        COLUMN_ADDING_STEPS[result](queries.read_table(spark, sample, "documents")),
        capsys,
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_preserves_session_batch_size_limit(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "1k"}):
        assert count_tokens(make_documents(spark, ["a"]), BYTES).first().n_tokens == 1
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1k"


def test_filter_on_udf_output_evaluates_udf_once(spark, capsys):
    filtered_df = count_tokens(make_documents(spark, ["a"]), BYTES).where(
        "n_tokens > 0"
    )
    assert get_physical_plan(filtered_df, capsys).count(") ArrowEvalPython") == 1
