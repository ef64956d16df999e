import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    make_prose,
)
from tests.llm.test_tokenizing import BYTES, reference_token_ids
from tests.support import files_under

CLEAN = make_prose(1, 80)
LONG = make_prose(2, 4000)
QUESTION = make_prose(3, 15)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus with one test case per pipeline stage and return its path."""
    texts = [
        LONG.upper(),
        LONG,
        f"{LONG} postscript",
        CLEAN,
        CLEAN,
        f"{make_prose(4, 40)} {QUESTION} {make_prose(5, 40)}",
        f"{make_prose(6, 40)} ann@example.com",
        None,
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = make_documents(spark, [QUESTION]).toDF("item_id", "text")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, corpus):
    expected_token_ids = reference_token_ids(
        BYTES, [LONG, CLEAN, f"{make_prose(6, 40)} [email]"]
    )
    result = corpus_pipeline.run(spark, corpus)
    assert collect_ordered(result, "doc_id", "token_ids") == list(
        zip([1, 3, 6], expected_token_ids)
    )


def test_cli_rerun_reuses_stage_checkpoints(spark, corpus, tmp_path, capsys):
    stages_dir = tmp_path / "stages"
    corpus_pipeline.main([corpus, str(tmp_path / "first"), f"--stages={stages_dir}"])
    assert re.findall(r"(\d+) documents", capsys.readouterr().out) == [
        "6",
        "4",
        "3",
        "3",
        "3",
    ]

    checkpoint_files = files_under(stages_dir)
    corpus_pipeline.main([corpus, str(tmp_path / "second"), f"--stages={stages_dir}"])
    assert files_under(stages_dir) == checkpoint_files
    assert collect_ordered(spark.read.parquet(str(tmp_path / "second")), "doc_id") == [
        1,
        3,
        6,
    ]


def test_redaction_updates_n_chars(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs, corpus)
    assert redacted_df.dtypes == docs.dtypes
    assert redacted_df.filter("n_chars <=> length(text)").count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    conflicting_cols = "kept n_words fingerprint identity first row n_hit spans document token_ids".split()
    docs = make_documents(spark, [CLEAN, *EDGE_CASE_TEXTS, *LONG_TEXTS])
    null_df = spark.createDataFrame([(None, None)], docs.schema)
    docs = (
        docs.union(docs)
        .union(null_df)
        .withColumns({column: F.lit("own") for column in conflicting_cols})
    )

    result = stage(spark, docs, corpus)
    rows = result.collect()
    assert sum(row.doc_id == 0 for row in rows) == (
        1 if name == "simhash_near_dedup" else 2
    )
    if name != "bpe":
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in conflicting_cols} == {"own"}
    assert stage(spark, docs.limit(0), corpus).collect() == []
