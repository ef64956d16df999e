"""Detect and redact personally identifiable information (PII) using weak supervision.

Labelers vote on every candidate span in the corpus, and Spark counts the distinct patterns of votes
and features. Expectation-maximisation estimates each labeler's accuracy from those counts. The
resulting soft labels train a logistic span classifier, which is applied as a column expression.
Both passes over the texts stay in the JVM, and no text is shuffled.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import weak_supervision
from cartlake.llm.columns import bind, record, prefix_scan, sanitize_text, expand_struct
from cartlake.llm.pii_labelers import KINDS, LABELERS, find_candidates
from cartlake.llm.spans import replace_spans

# Classifier features in addition to kind and votes, as (candidate field, regex) pairs.
_REGEX_FEATURES = (
    ("before", r"""[=:] ?["']?$"""),
    ("before", r"(?:^|[.!?]\s|\n)$"),
    ("value", r"[ .-]"),
)
# The classifier's prior weight for each vote, as a fraction of the labeler's estimated log-odds.
_PRIOR_VOTE_WEIGHT = 0.5


@dataclass(frozen=True)
class SpanModel:
    """The labeler accuracies, and the classifier weights for votes, kinds and regex features."""

    accuracies: dict[str, float]
    weights: tuple[float, ...]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans. If there are none, the labelers keep their priors.

    Only distinct patterns of votes, kinds and regex features are collected: at most about 21,000.
    """
    pattern_counts = (
        docs.select(
            F.explode(
                F.transform(find_candidates(sanitize_text()), _build_features)
            ).alias("features")
        )
        .groupBy("features")
        .count()
        .collect()
    )
    patterns = sorted(
        [*features, n]
        for features, n in pattern_counts
        if any(features[: len(LABELERS)])
    )
    n_extra_features = len(KINDS) + len(_REGEX_FEATURES)
    table = np.array(patterns, float).reshape(-1, len(LABELERS) + n_extra_features + 1)
    features = table[:, :-1]
    votes = table[:, : len(LABELERS)]
    counts = table[:, -1]

    priors = np.array([labeler.prior_accuracy for labeler in LABELERS])
    accuracies = weak_supervision.estimate_accuracies(votes, counts, priors)
    soft_labels = weak_supervision.compute_posteriors(votes, accuracies)
    prior_weights = np.pad(
        _PRIOR_VOTE_WEIGHT * weak_supervision.log_odds(accuracies),
        (0, n_extra_features),
    )
    weights = weak_supervision.fit_logistic(
        features, soft_labels, counts, prior_weights
    )
    names = [labeler.name for labeler in LABELERS]
    return SpanModel(dict(zip(names, accuracies.tolist())), tuple(weights.tolist()))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``is_base``), ordered by ``KINDS``, then start.

    Base spans (well-formed emails, IPv4 addresses, card numbers and international phone numbers)
    are always reported. Any other candidate is added if at least one labeler votes for it, the
    classifier accepts it and no reported span contains it. Offsets are in code points, and the end
    is exclusive.

    Null and empty texts have no spans, and long texts are not truncated. All rows are searched,
    including duplicates, and an existing ``spans`` column is replaced.

    Args:
        model: Defaults to a model fitted on ``docs``.
    """
    weights = (model or fit_span_model(docs)).weights

    def is_predicted_pii(features: Column) -> Column:
        score = reduce(
            operator.add, (features[i] * weight for i, weight in enumerate(weights))
        )
        return F.array_contains(F.slice(features, 1, len(LABELERS)), 1) & (score > 0)

    def is_accepted(candidate: Column) -> Column:
        return candidate["is_base"] | bind(_build_features(candidate), is_predicted_pii)

    return expand_struct(
        docs,
        record(
            spans=_normalize_spans(
                F.filter(find_candidates(sanitize_text()), is_accepted)
            )
        ),
    )


def redact(annotated_df: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with their kinds, e.g. ``[email]``. Nulls are kept."""
    redacted_text = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", span["kind"]),
    )
    return annotated_df.withColumn("text", redacted_text)


def _build_features(candidate: Column) -> Column:
    return F.array(
        *(labeler.vote(candidate) for labeler in LABELERS),
        *((candidate["kind"] == kind).cast("int") for kind in KINDS),
        *(
            candidate[field].rlike(pattern).cast("int")
            for field, pattern in _REGEX_FEATURES
        ),
    )


def _normalize_spans(candidates: Column) -> Column:
    """Drop non-base spans contained in other spans, and sort the rest by ``KINDS``, then start."""
    kinds = F.lit(list(KINDS))

    def add_sort_keys(candidate: Column) -> Column:
        rank = F.array_position(kinds, candidate["kind"])
        span = record(
            **{field: candidate[field] for field in ("kind", "start", "end", "is_base")}
        )
        sort_key = record(
            start=candidate["start"],
            shortness=-candidate["end"],
            added=~candidate["is_base"],
        )
        return record(order=sort_key, ranked=record(rank=rank, span=span))

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            def should_keep(entry: Column, i: Column) -> Column:
                span = entry["span"]
                return (
                    span["is_base"]
                    | (i == 0)
                    | (span["end"] > F.get(running_max_end, i - 1))
                )

            return F.filter(sorted_spans, should_keep)

        return bind(
            prefix_scan(sorted_spans["span"]["end"], F.greatest), filter_by_max_end
        )

    by_position = F.sort_array(F.transform(candidates, add_sort_keys))["ranked"]
    return F.sort_array(bind(by_position, drop_nested_spans))["span"]
