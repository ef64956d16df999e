"""Count byte-pair encoding (BPE) tokens without generating token ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.pieces import PieceCache, RaggedArray
from cartlake.llm.tasks import Columns, map_texts
from cartlake.llm.vocabulary import Vocabulary, broadcast_definition


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    Null or empty text has zero tokens. A special token that appears in the text counts as one.
    Texts are never truncated, duplicate rows are each counted, and an existing ``n_tokens`` column
    is replaced.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> Columns:
        piece_counts, offsets = _get_cached_counter(definition.value)(texts)
        return {"n_tokens": np.diff(lengths_to_offsets(piece_counts)[offsets])}

    return map_texts(docs, count_batch_tokens, "n_tokens bigint")


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of ``n`` symbols
    takes ``O(n log n)`` time. Stale heap entries are discarded when popped.
    """
    get_rank = ranks.get
    # The empty string is a sentinel for both list ends and for deleted nodes. It never merges.
    nodes = ["", *symbols, ""]
    prev_links = list(range(-1, len(nodes)))
    next_links = list(range(1, len(nodes) + 1))
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])), start=1)
    heap = [(rank, i) for i, rank in pair_ranks if rank is not None]
    heapify(heap)

    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((nodes[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, nodes[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


@lru_cache(maxsize=1)
def _get_cached_counter(definition: str) -> PieceCache:
    """Return a token counter, cached per worker so its piece cache is reused across tasks."""
    vocabulary = Vocabulary(definition)
    ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}

    def count_word_tokens(word: str | int) -> int:
        if isinstance(word, int):
            return 1
        return len(word) - count_merges(
            [*word[:-1], word[-1] + vocabulary.word_end], ranks
        )

    def count_piece_tokens(pieces: list[str]) -> RaggedArray:
        counts = [
            sum(map(count_word_tokens, vocabulary.words(piece))) for piece in pieces
        ]
        return np.array(counts, np.int32), np.arange(len(pieces) + 1)

    return PieceCache(count_piece_tokens)
