import re
from collections import Counter

import pytest

from cartlake.llm import queries
from cartlake.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Policy,
    Rule,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
    write_ledger,
)
from cartlake.llm.text_measures import SYMBOL
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    make_prose,
    make_random_texts,
)
from tests.support import to_multiset, get_physical_plan

CLEAN = make_prose(1, 60)
# Synthetic low-quality texts, each keyed by the one rule it fails.
JUNK = {
    "too_short": make_prose(2, 19),
    "repeated_passages": f"{CLEAN} {CLEAN}",
    "many_symbols": CLEAN.replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"{make_prose(seed, 12)}\nread more" for seed in range(6)
    ),
    "odd_word_length": " ".join(
        make_prose(seed, 5).replace(" ", "") for seed in range(30)
    ),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "shouting": CLEAN.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN.split()),
    "abusive": f"{CLEAN} you stupid Idiots!",
    "flagged_words": f"{CLEAN} ZÖRK, you zörk",
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *("a " * n for n in range(6, 12)),
        *make_random_texts(1, ["a ", "b ", "a\n", "b ", "a "], 300, 90),
        *make_random_texts(2, [*"ab#<|😀 \n\r\x0b\u00a0"], 200, 60),
    ]
    metric_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    expected = [reference_metrics(text or "") for text in texts]
    assert (
        collect_ordered(evaluate_rules(make_documents(spark, texts)), *metric_cols)
        == expected
    )


def test_each_rule_violation_sets_its_own_bit(spark):
    docs = make_documents(spark, [CLEAN, None, *(JUNK[rule.name] for rule in RULES)])
    ledger_df = evaluate_rules(docs, flagged_words=["zörk"])
    assert collect_ordered(ledger_df, "failed_rules") == [
        0,
        1,
        *(rule.mask for rule in RULES),
    ]


def test_blocklists_match_whole_words_only(spark):
    docs = make_documents(
        spark, ["Fool, fools foolish 1fool", "zörk zörks unzörk Zörk's", "", None]
    )
    ledger_df = evaluate_rules(docs, flagged_words=["zörk", "fool"])
    assert collect_ordered(ledger_df, "n_insults", "n_flagged") == [
        (3, 2),
        (0, 2),
        (0, 0),
        (0, 0),
    ]


def test_policies_apply_to_persisted_ledger(spark, tmp_path):
    texts = [CLEAN, JUNK["shouting"], JUNK["too_short"]]
    ledger_df = write_ledger(make_documents(spark, texts), str(tmp_path / "ledger"))
    assert "text" not in ledger_df.columns
    assert collect_ordered(apply_policy(ledger_df), "kept") == [True, False, False]
    base_policy_df = apply_policy(ledger_df, BASE_POLICY)
    assert collect_ordered(base_policy_df, "kept", "policy_version") == [
        (True, 1),
        (True, 1),
        (False, 1),
    ]


def test_ablations_report_rejections_unique_to_each_rule(spark):
    rows = [(0b0000, 1), (0b0001, 10), (0b1001, 20), (0b0011, 40), (0b0111, 80)]
    ledger_df = spark.createDataFrame(rows, "failed_rules bigint, n_words bigint")
    assert list(
        map(tuple, compute_rule_ablations(ledger_df, Policy(9, RULES[:3])).collect())
    ) == [
        ("too_short", 4, 2, 30, 0b110, 0),
        ("repeated_passages", 2, 0, 0, 0b101, 0b001),
        ("many_symbols", 1, 0, 0, 0b011, 0b011),
    ]
    assert to_multiset(compute_rule_ablations(ledger_df.limit(0)).drop("rule")) == {
        (0, 0, 0, 0, 0): len(RULES)
    }


def test_filter_does_not_recompute_metrics(spark, capsys):
    filtered_df = apply_policy(evaluate_rules(make_documents(spark, [CLEAN]))).filter(
        "kept"
    )
    assert get_physical_plan(filtered_df, capsys).count(SYMBOL) == 1


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="own bit"):
        evaluate_rules(make_documents(spark, []), [*RULES, Rule(0, "again", "false")])


def test_quality_verdicts_agree_with_sample_labels(spark, large_sample):
    docs, labels_df = (
        queries.read_table(spark, large_sample, t) for t in ("documents", "labels")
    )
    labels_df = labels_df.join(docs.select("doc_id", "lang"), "doc_id")
    verdicts_df = queries.quality_verdicts(spark, large_sample).join(
        labels_df, "doc_id"
    )
    pass_rates = (
        verdicts_df.filter("NOT base_failed")
        .selectExpr(
            "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0) AS clean",
            "avg(int(kept)) FILTER (WHERE quality = 0) AS junk",
            "avg(int(kept)) FILTER (WHERE toxic = 1) AS toxic",
            "avg(int(kept)) FILTER (WHERE toxic = 1 AND lang = 'en') AS toxic_english",
        )
        .first()
    )
    assert pass_rates.clean > 0.99
    assert pass_rates.junk < 0.02
    assert pass_rates.toxic < 0.1
    assert pass_rates.toxic_english < 0.1
