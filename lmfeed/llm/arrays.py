"""Arrow and NumPy helpers for processing batches in Python workers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of roughly this many bytes to bound memory usage per task.
CHUNK_BYTES = 1 << 18

_WHITE_SPACE = re.compile(rb"\s")
_HASH_BASE = (
    0x9E3779B97F4A7C15  # 2^64 divided by the golden ratio; any odd number works
)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``len(texts) + 1`` offsets that delimit the texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield chunks of text segments, with the source row index of each segment.

    Every text produces at least one segment. Long texts are split at whitespace.
    """
    row_indices = []
    segments = []
    remaining_bytes = CHUNK_BYTES
    for row_index, text in enumerate(iter_utf8_bytes(texts)):
        start = 0
        while start <= len(text):
            separator = _WHITE_SPACE.search(text, start + remaining_bytes)
            end = separator.start() if separator else len(text)
            row_indices.append(row_index)
            segments.append(text[start:end])
            remaining_bytes -= end + 1 - start
            start = end + 1
            if remaining_bytes <= 0:
                yield np.array(row_indices), segments
                row_indices = []
                segments = []
                remaining_bytes = CHUNK_BYTES
    if row_indices:
        yield np.array(row_indices), segments


def whole_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more slices of roughly ``CHUNK_BYTES`` each, without splitting any text."""
    _, offsets = flatten_bytes(texts)
    splits = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_BYTES)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def join_entries(
    entries: pa.Array,
    ids: np.ndarray | pa.Array,
    offsets: np.ndarray,
    separator: bytes = b"",
) -> pa.Array:
    """Look up binary ``entries`` by ``ids`` and concatenate each group delimited by ``offsets``."""
    lists = pa.ListArray.from_arrays(offsets.astype(np.int32), entries.take(ids))
    return pc.binary_join(lists, pa.scalar(separator))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, starts[i] + j)`` for ``j`` in ``range(counts[i])``, as two arrays."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class SpanHasher:
    """Position-independent 64-bit polynomial hash of any span of an unsigned array, in O(1)."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _powers(max(len(values) + 1, 2 * CHUNK_BYTES))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix_bits(polynomial * _HASH_BASE + (ends - starts).astype(np.uint64))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
