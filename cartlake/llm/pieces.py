"""Cache tokenization results so that each distinct piece of text is tokenized once.

A piece is a run of whitespace followed by a run of other characters. The supported tokenizers never
merge across piece boundaries, so a text's tokens are the concatenated tokens of its pieces. Most
pieces in a corpus are repeats, and only cache misses need to be tokenized.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import to_binary_array, flatten_to_bytes

# A flat array of 32-bit integers, and the offsets that delimit each text's or piece's values.
RaggedArray = tuple[np.ndarray, np.ndarray]

CACHE_BYTES = 40 << 20

_PAGE_PIECES = 1 << 14


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte suffixes where UTF-8 text may end in whitespace."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for character in map(chr, range(0x80, 0x3001)):
        if character.isspace():
            table[tuple(character.encode()[-2:])] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts, and the offsets that delimit each text's pieces."""
    data, offsets = flatten_to_bytes(texts)
    separators = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        separators[
            ~_WHITESPACE_SUFFIX_TABLE[data[separators - 2], data[separators - 1]]
        ]
    ] = True
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


class _CachePage(NamedTuple):
    """A page of cached pieces, their packed results, and the call number of each last access."""

    pieces: pa.Array
    results: pa.Array
    last_call: np.ndarray

    @property
    def n_bytes(self) -> int:
        return sum(column.nbytes for column in self)

    def take(self, indices: np.ndarray) -> _CachePage:
        return _CachePage(*(column.take(indices) for column in self))

    def followed_by(self, other: _CachePage) -> _CachePage:
        pieces, results, last_call = zip(self, other)
        return _CachePage(
            pa.concat_arrays(pieces),
            pa.concat_arrays(results),
            np.concatenate(last_call),
        )


class PieceCache:
    """Applies a per-piece function to whole texts, keeping the results in an LRU cache.

    Entries are stored in small pages, so inserts and evictions never copy the whole cache at once.
    """

    def __init__(
        self, compute: Callable[[list[str]], RaggedArray], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pages: list[_CachePage] = []
        self._n_calls = 0

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated results of each text's pieces."""
        self._n_calls += 1
        pieces, piece_offsets = split_into_pieces(texts)
        encoded = pieces.dictionary_encode()
        results = self._results_of(encoded.dictionary.cast(pa.binary()))
        self._forget_idlest()
        data, offsets = flatten_to_bytes(
            results.cast(pa.large_binary()).take(encoded.indices)
        )
        return data.view(np.int32), offsets[piece_offsets] // 4

    def _results_of(self, unique_pieces: pa.Array) -> pa.Array:
        cached_pieces = pa.chunked_array(
            [page.pieces for page in self._pages], pa.binary()
        )
        query_indices = pc.index_in(cached_pieces, value_set=unique_pieces)
        results = [pa.array([], pa.binary())]
        resolved_indices = [np.empty(0, np.int32)]
        for page in self._pages:
            page_query_indices = (
                query_indices[: len(page.pieces)].fill_null(-1).to_numpy()
            )
            query_indices = query_indices[len(page_query_indices) :]
            hits = np.flatnonzero(page_query_indices >= 0)
            page.last_call[hits] = self._n_calls
            results.append(page.results.take(hits))
            resolved_indices.append(page_query_indices[hits])

        misses = np.delete(
            np.arange(len(unique_pieces)), np.concatenate(resolved_indices)
        )
        for start in range(0, len(misses), _PAGE_PIECES):
            results.append(
                self._learn(unique_pieces.take(misses[start : start + _PAGE_PIECES]))
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([*resolved_indices, misses]))
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        computed = self._compute(pieces.cast(pa.string()).to_pylist())
        results = to_binary_array(*computed).cast(pa.binary())
        self._add(
            _CachePage(pieces, results, np.full(len(pieces), self._n_calls, np.int32))
        )
        return results

    def _add(self, page: _CachePage) -> None:
        if self._pages and len(self._pages[-1].pieces) < _PAGE_PIECES:
            page = self._pages.pop().followed_by(page)
        self._pages.append(page)

    def _forget_idlest(self) -> None:
        while sum(page.n_bytes for page in self._pages) > self._max_bytes:
            cutoff = np.quantile(
                np.concatenate([page.last_call for page in self._pages]), 0.2
            )
            old_pages, self._pages = self._pages, []
            while old_pages:
                page = old_pages.pop()
                self._add(page.take(np.flatnonzero(page.last_call > cutoff)))
