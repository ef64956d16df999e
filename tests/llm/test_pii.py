"""PII detection and redaction tests. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest

from cartlake.llm import queries, weak_supervision
from cartlake.llm.pii import find_personal_data, fit_span_model, redact
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_ordered,
    sample_texts,
    make_random_texts,
)

CARD = "4111111111111111"


def is_luhn_valid(digits):
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def base_by_hand(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module", params=["fitted to the sample", "fitted to nothing"])
def model(request, spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    return fit_span_model(
        docs.limit(0) if request.param == "fitted to nothing" else docs
    )


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"..@+- (a😀\n",
        *"1 25 256 007 1.2. b.cd x@y.z".split(),
        "+49 ",
        CARD,
        "4111 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *make_random_texts(1, fragments, 4000, 20),
    ]
    spans_per_doc = collect_ordered(
        find_personal_data(make_documents(spark, texts)), "spans"
    )
    base_spans = [
        [tuple(span[:3]) for span in spans if span.is_base] for spans in spans_per_doc
    ]
    assert base_spans == list(map(base_by_hand, texts))


def test_redaction_scales_to_long_runs_and_many_matches(spark):
    runs = ["a" * 300_000 + " @", "1" * 300_000, "1 " * 150_000, "+1" + " " * 300_000]
    texts = [*LONG_TEXTS, *runs, "a@b" + ".c" * 100_000, "é 10.0.0.1," * 30_000]
    redacted = collect_ordered(
        redact(find_personal_data(make_documents(spark, texts))), "text"
    )
    assert redacted == [*LONG_TEXTS, *runs, "[email]", "é [ip]," * 30_000]


def test_classifier_detects_pii_missed_by_base_rules(spark, model):
    cases = {
        'token = "0123abcd4567ef890123abcd4567ef89"': 'token = "[secret]"',
        "call (202) 555-0147 today": "call [phone] today",
        "his SSN is 219-09-9999.": "his SSN is [ssn].",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [iban] now",
        "amex 378282246310005": "amex [card]",
        "4012888888881881 4929123456789015": "[card] [card]",
        "ask Mr. Quill Fenwick or Maria Lindqvist": "ask Mr. [name] or [name]",
        "she lives at 12 Larkspur Road, I think": "she lives at [address], I think",
    }
    redacted_df = redact(find_personal_data(make_documents(spark, cases), model))
    assert collect_ordered(redacted_df, "text") == list(cases.values())


def test_no_false_positives_on_text_resembling_pii(spark, model):
    texts = [
        "commit 0123abcd4567ef890123abcd4567ef890123abcd",
        "order number 1234567890123456",
        "ISBN 978-3-16-148410-0",
        "version 10.0.19045.300",
        "under the General Public License in New York",
        "page 12 Of The Book",
        None,
    ]
    assert (
        collect_ordered(
            redact(find_personal_data(make_documents(spark, texts), model)), "text"
        )
        == texts
    )


def test_redaction_merges_overlapping_spans(spark, model):
    docs = make_documents(spark, ["😀 me@10.0.0.1 and +1 (202) 555-0147"])
    annotated_df = find_personal_data(docs, model)
    assert [span.kind for span in collect_ordered(annotated_df, "spans")[0]] == [
        "email",
        "ip",
        "phone",
    ]
    assert collect_ordered(redact(annotated_df), "text") == ["😀 [email] and [phone]"]


def test_weak_supervision_recovers_accuracies_and_weights():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    raw_votes = np.where(
        rng.random((50_000, 4)) < true_accuracies, true_labels, -true_labels
    )
    votes, counts = np.unique(
        raw_votes * (rng.random(raw_votes.shape) < 0.7), axis=0, return_counts=True
    )

    accuracies = weak_supervision.estimate_accuracies(votes, counts, np.full(4, 0.75))
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)
    soft_labels = weak_supervision.compute_posteriors(votes, accuracies)
    weights = weak_supervision.fit_logistic(votes, soft_labels, counts, np.zeros(4))
    assert weights == pytest.approx(weak_supervision.log_odds(accuracies), abs=0.02)


def test_pii_report_on_sample(spark, sample):
    columns = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    report = collect_ordered(queries.personal_data(spark, sample), *columns)
    for text, (*counts, base_sha256, spans) in zip(
        sample_texts(sample), report, strict=True
    ):
        base_spans = [":".join(map(str, span)) for span in base_by_hand(text)]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        assert base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(spans.split(","))
        assert spans.count("secret") == len(re.findall('"[0-9a-fA-F]{40}"', text))
        assert re.search("[0-9]", text) or not spans
