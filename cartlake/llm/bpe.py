"""Byte-pair encoding (BPE) and decoding, vectorized across words with numpy.

The symbols of all words are stored in one flat array. Each round merges all occurrences of each
word's lowest-ranked pair, and removes words with no mergeable pair from the array. Ranks are looked
up by binary search over the sorted keys of all mergeable pairs.

Token length is bounded, so no token spans distant positions in a very long word. Such words are
processed in chunks that merge their locally lowest-ranked pairs, so the number of rounds barely
grows with word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from cartlake.llm.pieces import PieceCache, RaggedArray
from cartlake.llm.tasks import SLICE_BYTES, Columns, map_texts, prepare_session
from cartlake.llm.vocabulary import Vocabulary, byte_symbols, broadcast_definition

_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output without added special tokens.

    Null or empty text produces no ids. A special token that appears in the text is encoded as its
    id. Texts are never truncated, duplicate rows are kept, and an existing column with the same name
    as a result column is overwritten.

    Args:
        with_decoded: Also decode the ids into ``decoded``, without a second round trip to Python.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_cached_codec(definition.value)
        ids = to_list_array(*codec.encode(texts))
        return {"token_ids": ids} | (
            {"decoded": codec.decode(ids)} if with_decoded else {}
        )

    return map_texts(
        docs, encode_batch, "token_ids array<int>" + ", decoded string" * with_decoded
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Special tokens are kept as text, and end-of-word suffixes become spaces. Null and unknown ids are
    skipped, a null array decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    definition = broadcast_definition(df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(ids, SLICE_BYTES):
                yield _get_cached_codec(definition.value).decode(ids[row_slice])

    prepare_session(df.sparkSession)
    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")("token_ids"))


class MergeTable:
    """A vocabulary's merge rules, stored as arrays for vectorized lookup and merging."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, longest: int
    ):
        """Index merge rules given in rank order. ``longest`` is the maximum token length."""
        ranks = np.arange(len(merged), dtype=np.int32)
        creation_rank = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        creation_rank[merged] = ranks
        # Without this ordering, merging all occurrences at once could preempt a lower-ranked merge.
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("every merge must rank after those that make its parts")
        keys = _pack_pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))
        self._merged = merged
        self._longest = longest

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``symbols`` grouped by ascending ``word_ids``; return tokens and their word ids."""
        symbols = symbols.copy()
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1) != 0)
            lengths = np.diff(starts, append=len(word_ids))
            is_active = (np.minimum.reduceat(ranks, starts) != _NO_MERGE).repeat(
                lengths
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_positions = _drop_overlapping_pairs(
                self._lowest_nearby(ranks, starts, lengths), ranks
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_at(stale, symbols, word_ids)

        tokens, token_word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(token_word_ids, kind="stable")
        return tokens[order], token_word_ids[order]

    def _lowest_nearby(
        self, ranks: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return positions of pairs that rank lowest in their own and adjacent chunks of a word."""
        n_chunks = -(-lengths // self._longest)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = word_starts.repeat(n_chunks) + chunk_indices * self._longest
        chunk_min = np.minimum.reduceat(ranks, starts)
        local_min = chunk_min.clip(max=_NO_MERGE - 1)
        non_first = np.flatnonzero(chunk_indices)
        local_min[non_first] = np.minimum(
            local_min[non_first], chunk_min[non_first - 1]
        )
        local_min[non_first - 1] = np.minimum(
            local_min[non_first - 1], chunk_min[non_first]
        )
        return np.flatnonzero(
            ranks == local_min.repeat(np.diff(starts, append=len(ranks)))
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs that start at ``positions``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pack_pair_keys(symbols[positions], symbols[next_positions])
        key_indices = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[key_indices] == keys)
            & (word_ids[positions] == word_ids[next_positions])
            & (next_positions > positions)
        )
        return np.where(can_merge, self._ranks[key_indices], _NO_MERGE)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``.

    A run is deferred if it extends left into pairs that were not selected for this round.
    """
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    is_whole_run = ranks[run_start - 1] != ranks[positions]
    return positions[is_whole_run & ((positions - run_start) % 2 == 0)]


class Codec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ids, symbols = vocabulary.ids, byte_symbols()
        merge_rules = [
            (ids[left], ids[right], ids[left + right])
            for left, right in vocabulary.merges
        ]
        max_token_length = max(map(len, ids))
        self._merges = MergeTable(
            *np.array(merge_rules, np.int32).reshape(-1, 3).T, max_token_length
        )
        self._words_of = vocabulary.words
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(symbols)) + 1), np.int32
        )
        for symbol in symbols:
            self._inner_ids[ord(symbol)] = ids[symbol]
            self._final_ids[ord(symbol)] = ids[symbol + vocabulary.word_end]
        self._spellings = _spellings(vocabulary)
        self.encode = PieceCache(self._encode_pieces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sentinel_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > sentinel_id), sentinel_id, flat_ids)
        )
        data, offsets = flatten_to_bytes(tokens)
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        words_per_piece = [self._words_of(piece) for piece in pieces]
        words = [word for piece_words in words_per_piece for word in piece_words]
        tokens, word_ids = self._merges.apply(*self._symbols_of(words))
        return tokens, np.searchsorted(
            word_ids, lengths_to_offsets(list(map(len, words_per_piece)))
        )

    def _symbols_of(self, words: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbols and their word ids. A special token is a single symbol."""
        special_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        word_strings = ["?" if isinstance(word, int) else word for word in words]
        lengths = np.fromiter(map(len, word_strings), np.int64, len(words))
        characters = np.frombuffer("".join(word_strings).encode("utf-16-le"), "<u2")
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner_ids[characters]
        symbols[word_ends] = self._final_ids[characters[word_ends]]
        symbols[word_ends[list(special_ids)]] = list(special_ids.values())
        return symbols, np.repeat(np.arange(len(words), dtype=np.int32), lengths)


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty sentinel entry."""
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
    bytes_by_id = {}
    for token, token_id in vocabulary.ids.items():
        stem = token.removesuffix(vocabulary.word_end)
        suffix = b"" if stem == token else b" "
        bytes_by_id[token_id] = (
            stem.translate(symbol_to_byte).encode("latin-1", "replace") + suffix
        )
    bytes_by_id |= {
        token_id: token.encode() for token, token_id in vocabulary.special_ids.items()
    }
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    """Return the worker's cached codec, so that its piece cache is reused across tasks."""
    return Codec(Vocabulary(definition))
