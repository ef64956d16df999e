"""Tests for learning flagged words. All texts and toxic terms here are synthetic."""

from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.flagged_words import learn_flagged_words
from cartlake.llm.quality_rules import PROSE_POLICY, apply_policy, evaluate_rules
from tests.llm.corpus import LONG_TEXTS, EDGE_CASE_TEXTS, make_documents, make_prose

HARMLESS = [f"the {make_prose(seed, 10)}" for seed in range(60)]
TOXIC = [f"the ZÖRK, {make_prose(seed, 10)} blarg" for seed in range(100, 106)]


def learn_from_texts(spark, toxic, harmless, extra_labels=(), **options):
    label_values = [1] * len(toxic) + [0] * len(harmless)
    labels = spark.createDataFrame(
        [*enumerate(label_values), *extra_labels], "doc_id bigint, toxic int"
    )
    colliding_columns = {name: F.lit("own") for name in ("words", "word", "n_toxic")}
    docs = make_documents(spark, [*toxic, *harmless]).withColumns(
        colliding_columns | {"toxic": F.lit(1)}
    )
    return learn_flagged_words(
        docs.union(docs), labels.withColumns(colliding_columns), **options
    )


def test_learns_only_words_that_distinguish_toxic_texts(spark):
    dirty_labels = [(None, 1), (0, None), (0, 0), (1, 1), (999, 1)]
    harmless = HARMLESS + EDGE_CASE_TEXTS + LONG_TEXTS
    assert learn_from_texts(spark, TOXIC, harmless, dirty_labels) == ["blarg", "zörk"]


def test_duplicate_texts_count_as_one_example(spark):
    assert learn_from_texts(spark, TOXIC[:1] * 20, HARMLESS) == []


def test_learns_no_words_unless_both_classes_are_present(spark):
    assert (
        learn_from_texts(spark, TOXIC, [])
        == learn_from_texts(spark, [], HARMLESS)
        == learn_from_texts(spark, [], [])
        == []
    )


def test_respects_max_words_and_sample_size(spark):
    assert learn_from_texts(spark, [*TOXIC, "zörk"], HARMLESS, max_words=1) == ["zörk"]
    assert learn_from_texts(spark, TOXIC, HARMLESS, sample_size=4) == []


def test_flagged_words_detect_held_out_toxic_documents(spark, large_sample):
    docs, labels = (
        queries.read_table(spark, large_sample, t) for t in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    flagged_words = learn_flagged_words(docs, labelled_df.filter(~is_held_out))
    rule_results_df = evaluate_rules(
        labelled_df.filter(is_held_out), flagged_words=flagged_words
    )
    valid_prose_df = rule_results_df.filter(PROSE_POLICY.violations() == 0)
    keep_rates_df = (
        apply_policy(valid_prose_df)
        .groupBy("toxic")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rate_by_label = dict(keep_rates_df.collect())
    assert keep_rate_by_label[0] > 0.995
    assert keep_rate_by_label[1] < 0.2
