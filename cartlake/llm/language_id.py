"""Language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartlake.llm import byte_network
from cartlake.llm.arrays import flatten_to_bytes, lengths_to_offsets, concat_ranges
from cartlake.llm.byte_network import WINDOW_BYTES, Network, extract_windows
from cartlake.llm.columns import sanitize_text
from cartlake.llm.tasks import Columns, map_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_BYTES = 1024
_BATCH_WINDOWS = 128
# Fraction of training windows to truncate, so that the model also handles very short texts.
_TRUNCATION_RATE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels and a network with one output class per language."""

    languages: tuple[str, ...]
    network: Network


def fit_language_model(
    labelled_df: DataFrame, sample_size: int = 8000, steps: int = 400, seed: int = 0
) -> LanguageModel:
    """Train a model using only ``text`` and ``lang``. The result is independent of row order.

    Rows with no language or no letters are ignored, and duplicate rows count once. If no rows
    remain, the model classifies every text as undetermined.

    Args:
        sample_size: Maximum number of documents to collect for training, split evenly across
            languages. Each contributes a 1 KiB excerpt from a pseudorandom offset.
        steps: Number of training batches. Increase it when there are many languages.
    """
    sample = _collect_training_sample(labelled_df, sample_size)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = byte_network.init_network(len(languages), rng)
    data, offsets = flatten_to_bytes(
        pa.array([row.excerpt for row in sample], pa.binary())
    )
    sizes = np.diff(offsets)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        indices = rng.integers(len(sample), size=_BATCH_WINDOWS)
        truncated_lengths = rng.integers(2, WINDOW_BYTES, _BATCH_WINDOWS)
        max_lengths = np.where(
            rng.random(_BATCH_WINDOWS) < _TRUNCATION_RATE,
            truncated_lengths,
            WINDOW_BYTES,
        )
        lengths = np.minimum(max_lengths, sizes[indices])
        starts = offsets[indices] + rng.integers(sizes[indices] - lengths + 1)
        return extract_windows(data, starts, lengths), labels[indices]

    if sample:
        byte_network.train(network, next_batch, steps)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its length-weighted mean probability over all text windows.

    Null texts and texts with no letters get ``und`` with score 0. Ties go to the language that
    sorts first. All rows are scored, including duplicates. Columns with these names are replaced.
    """
    return map_texts(
        docs, lambda texts: _predict(model, texts), "lang_pred string, score double"
    )


def _collect_training_sample(labelled_df: DataFrame, sample_size: int) -> list[Row]:
    valid_df = (
        labelled_df.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumn("hash", F.xxhash64("text"))
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .take(sample_size + 1)
    )
    if len(lang_counts) > sample_size:
        raise ValueError("there are more languages than sample_size")
    if not lang_counts:
        return []

    count_by_lang = F.create_map(
        *(F.lit(value) for pair in lang_counts for value in pair)
    )
    # The document's approximate rank in a random ordering of its language's distinct texts.
    approx_rank = (
        F.pmod("hash", F.lit(1 << 53)) / (1 << 53) * count_by_lang[F.col("lang")]
    )
    n_valid_starts = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("hash"), n_valid_starts).cast("int") + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, F.lit(_EXCERPT_BYTES))
    return (
        valid_df.filter(approx_rank < sample_size / len(lang_counts))
        .select(approx_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .take(sample_size)
    )


def _predict(model: LanguageModel, texts: pa.Array) -> Columns:
    data, offsets = flatten_to_bytes(texts)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets) * (has_letter & bool(model.languages))
    n_windows = -(-sizes // WINDOW_BYTES)
    doc_indices = np.repeat(np.arange(len(texts)), n_windows)
    window_offsets = concat_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_BYTES
    lengths = np.minimum(sizes[doc_indices] - window_offsets, WINDOW_BYTES)

    # Column 0 is the undetermined class; argmax selects it only for texts with no scored windows.
    scores = np.zeros((len(texts), 1 + len(model.languages)))
    if len(doc_indices):
        probs = model.network.probabilities(
            extract_windows(data, offsets[doc_indices] + window_offsets, lengths)
        )
        weighted = probs * (lengths / sizes[doc_indices])[:, None]
        scores[sizes > 0, 1:] = np.add.reduceat(
            weighted, lengths_to_offsets(n_windows)[:-1][sizes > 0]
        )
    return {
        "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        ),
        "score": scores.max(axis=1).clip(0, 1),
    }
