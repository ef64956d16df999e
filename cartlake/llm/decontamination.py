"""Detect benchmark contamination in training documents, using one FM-index per training shard.

Each task splits its documents into shards, indexes the words of one shard at a time and searches it
for all benchmark phrases. The corpus is never shuffled. For each index, the benchmark is streamed
in batches from the shared scratch folder, so it can be any size and is neither collected nor
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import filesets
from cartlake.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from cartlake.llm.columns import sanitize_text
from cartlake.llm.fm_index import FMIndex
from cartlake.llm.spans import replace_spans
from cartlake.llm.tasks import SLICE_BYTES, Columns, map_texts
from cartlake.sources import files
from cartlake.sources.scratch import scratch_path

_BLOCK_ITEMS = 2048
_RESULT_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start int, end int>>"
# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to 0.
_NORMALIZATION_TABLE = bytes(
    byte * (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flag the words in each text that match a phrase from ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. An
    item's phrases are its n-grams of ``window`` words; a shorter item is one phrase. Adds:

    ``n_words``, ``n_hit``  the document's word count, and the number of words covered by a match
    ``item_ids``            the sorted, distinct ids of the matching items, as strings
    ``spans``               the merged spans of matched words, for ``remove_contamination``

    Null and empty texts have no words, and an empty benchmark matches nothing. Items with the same
    id count as one, and a null id becomes the empty string. Every document is searched in full,
    including long and duplicate ones. Existing columns with these names are replaced.

    Args:
        shard_bytes: Bytes of text to index at a time; does not affect results. The benchmark is
            read once per shard, so use larger shards for a large benchmark. Memory usage is tens
            of times the shard size.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    folder = scratch_path(spark, "benchmark")
    items_df = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    items_df.hint("rebalance").write.parquet(folder)
    benchmark_files = files.glob(spark, f"{folder}/*.parquet")

    def process_shard(texts: pa.Array) -> Columns:
        return _search_shard(texts, _read_benchmark_batches(benchmark_files), window)

    return map_texts(docs, process_shard, _RESULT_SCHEMA, shard_bytes)


def remove_contamination(annotated_df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from each ``text``."""
    cleaned = replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit(""))
    return annotated_df.withColumn("text", cleaned)


@dataclass
class _TokenizedTexts:
    """A tokenized batch of texts: normalized words, their byte ranges and per-text word offsets."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        data, offsets = flatten_to_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = np.append(normalized > 0, False)
        prev_in_word = np.append(False, normalized > 0)
        mid_word = in_word & prev_in_word
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word)
        ends = np.flatnonzero(prev_in_word & ~mid_word)
        words = to_binary_array(
            normalized[in_word[:-1]], lengths_to_offsets(ends - starts)
        )
        return cls(words, starts, ends, np.searchsorted(starts, offsets))


def _read_benchmark_batches(benchmark_files: list[str]) -> Iterator[pa.RecordBatch]:
    for uri in benchmark_files:
        with filesets.open_file(uri) as source:
            yield from pq.ParquetFile(source).iter_batches(
                _BLOCK_ITEMS, use_threads=False
            )


def _search_shard(
    texts: pa.Array, batches: Iterable[pa.RecordBatch], window: int
) -> Columns:
    words = _TokenizedTexts.of(texts)
    doc_indices = np.arange(len(texts))
    encoded = words.spellings.dictionary_encode()
    # End each document with a unique sentinel so that no match crosses a document boundary.
    sentinels = len(encoded.dictionary) + doc_indices
    index = FMIndex(np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels))
    doc_ends = words.bounds[1:] + doc_indices

    match_ends = np.zeros(len(words.starts), np.int64)
    item_ids_by_doc: list[set[str]] = [set() for _ in doc_indices]
    for batch in batches:
        rows, counts, lengths, item_ids = _find_matching_phrases(
            index, encoded.dictionary, batch, window
        )
        positions = index.locate(concat_ranges(rows, counts))
        phrases = np.repeat(np.arange(len(rows)), counts)
        docs = np.searchsorted(doc_ends, positions)
        match_starts = positions - docs
        np.maximum.at(match_ends, match_starts, match_starts + lengths[phrases])
        for phrase, doc in zip(
            *np.divmod(np.unique(phrases * len(texts) + docs), len(texts))
        ):
            item_ids_by_doc[doc] |= item_ids[phrase]

    hit_indices = np.flatnonzero(
        np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.diff(np.searchsorted(hit_indices, words.bounds)),
        "item_ids": pa.array(
            [sorted(ids) for ids in item_ids_by_doc], pa.list_(pa.string())
        ),
        "spans": _merge_hit_spans(texts, words, hit_indices),
    }


def _find_matching_phrases(
    index: FMIndex, vocabulary: pa.Array, items: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """Return each distinct matching phrase's first index row, row count, length and item ids."""
    words = _TokenizedTexts.of(items["text"])
    symbols = (
        pc.index_in(words.spellings, value_set=vocabulary).fill_null(-1).to_numpy()
    )
    n_words = np.diff(words.bounds)
    n_phrases = np.maximum(n_words - window + 1, n_words > 0)
    item_indices = np.repeat(np.arange(len(n_words)), n_phrases)
    starts = concat_ranges(words.bounds[:-1], n_phrases)
    lengths = np.minimum(n_words, window)[item_indices]

    # Prefilter: adjacent phrases share a half-length seed and can only match if the seed does.
    seed_length = (window + 1) // 2
    seed_starts = starts + (words.bounds[item_indices] - starts) % (
        window - seed_length + 1
    )
    is_new = np.diff(seed_starts, prepend=-1) != 0
    _, seed_counts = index.search(
        symbols, seed_starts[is_new], lengths[is_new].clip(max=seed_length)
    )
    is_candidate = seed_counts[np.cumsum(is_new) - 1] > 0
    item_indices = item_indices[is_candidate]
    starts = starts[is_candidate]
    lengths = lengths[is_candidate]
    rows, counts = index.search(symbols, starts, lengths)

    item_ids = items["item_id"].to_pylist()
    matches: dict[tuple[int, int, int], set[str]] = {}
    for i in np.flatnonzero(counts):
        matches.setdefault((rows[i], counts[i], lengths[i]), set()).add(
            item_ids[item_indices[i]]
        )
    return *np.array(list(matches), np.int64).reshape(-1, 3).T, list(matches.values())


def _merge_hit_spans(
    texts: pa.Array, words: _TokenizedTexts, hit_indices: np.ndarray
) -> pa.Array:
    """Merge consecutive matched words into spans, as code point offsets within each text."""
    data, offsets = flatten_to_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    docs = np.searchsorted(words.bounds, hit_indices, "right") - 1
    is_boundary = np.diff(hit_indices + docs, prepend=-2, append=-2) != 1
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).astype(np.int32)

    doc_starts = to_code_points(offsets[docs[is_first]])
    starts = to_code_points(words.starts[hit_indices[is_first]])
    ends = to_code_points(words.ends[hit_indices[is_last]])
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return to_list_array(
        spans, np.searchsorted(docs[is_first], np.arange(len(texts) + 1))
    )
