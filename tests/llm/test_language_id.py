import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import byte_network, queries
from cartlake.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import make_documents, collect_ordered, make_random_texts
from tests.support import to_multiset

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ka": ["ka", "ki", "ko", "ka "], "kk": ["akk", "ikk", "okk", "aio "]}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, t)
        for lang, syllables in SYLLABLES.items()
        for t in make_random_texts(1, syllables, 60, 80)
    ]
    invalid_rows = [(None, "kakiko"), ("digits", "123"), ("none", None)]
    return spark.createDataFrame(rows + invalid_rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=60)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_network.Network(
        *(w.astype(float) for w in byte_network.init_network(3, rng))
    )
    data = rng.integers(256, size=400, dtype=np.uint8)
    classes = np.array([0, 2, 1, 2])
    windows = byte_network.extract_windows(
        data, np.arange(4) * 90, np.array([64, 64, 9, 30])
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    for weights, grads in zip(network, network.gradient(windows, classes)):
        max_idx = np.abs(grads).argmax()
        base_loss = compute_loss()
        weights.flat[max_idx] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grads.flat[max_idx], rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        "kakiko " * 300 + "akkokk aio " * 30_000,
        "akkokk aio " * 50 + "kakiko " * 3000,
    ]
    assert collect_ordered(
        identify_language(make_documents(spark, texts), model), "lang_pred"
    ) == ["kk", "ka"]


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("ka", "kk")
    scored_df = identify_language(
        make_documents(spark, [None, "", "12 + 3 😀", "字", "kaki"]), model
    )
    results = collect_ordered(scored_df, "lang_pred", "score")
    assert results[:3] == [("und", 0.0)] * 3
    assert all(
        lang in model.languages and 0.5 <= score <= 1 for lang, score in results[3:]
    )


def test_model_is_invariant_to_row_order_and_duplicates(labelled, model):
    refit_model = fit_language_model(labelled.union(labelled).repartition(3), steps=60)
    assert all(
        np.array_equal(*pair) for pair in zip(model.network, refit_model.network)
    )


def test_small_training_sample_includes_rare_language(spark, labelled):
    rare_df = spark.createDataFrame([("zu", "zuzu zuzuzu")], labelled.schema)
    assert (
        "zu"
        in fit_language_model(
            labelled.union(rare_df), sample_size=12, steps=1
        ).languages
    )


def test_model_fit_without_labels_predicts_undetermined(spark, labelled):
    scored_df = identify_language(
        make_documents(spark, ["kaki"]), fit_language_model(labelled.limit(0))
    )
    assert collect_ordered(scored_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_on_sample(spark, sample):
    labels_df = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, sample).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, small_sample, tmp_path):
    docs = queries.read_table(spark, small_sample, "documents")
    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_df, rerun_df = (
        queries.predicted_languages(spark, corpus).drop("score")
        for corpus in (small_sample, str(tmp_path))
    )
    assert to_multiset(baseline_df) == to_multiset(rerun_df)
