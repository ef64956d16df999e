"""Conversions between Arrow arrays and the flat numpy views used by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_to_bytes``. Offsets count elements of ``data``, regardless of item size."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(values: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split strings or numeric lists into even slices of about ``n_bytes``, at row boundaries."""
    if pa.types.is_nested(values.type):
        lengths = values.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths) * values.type.value_type.byte_width
    else:
        _, offsets = flatten_to_bytes(values)
    split_points = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / n_bytes)), endpoint=False
    )
    bounds = np.union1d(np.searchsorted(offsets, split_points), len(values)).tolist()
    return map(slice, bounds, bounds[1:])
