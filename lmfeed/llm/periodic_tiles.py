"""Find periodic fragments in tiles of words by computing Z-functions at their boundaries.

A tile covers one octave of periods, the range ``[scale, 2 * scale)``, and has a boundary every
``scale`` words. A run of at least three periods contains a boundary followed by two full periods,
so the Z-function of the words from that boundary identifies the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lmfeed.llm.arrays import flatten_bytes, expand_ranges

WORD_ID_DTYPE = np.dtype("<i4")
# Maximum number of initial Z-function comparisons vectorized across all boundaries of a batch.
LOCKSTEP_WORDS = 8


def find_run_fragments(
    tiles: pa.RecordBatch, min_repeats: int, min_words: int
) -> pa.RecordBatch:
    """Find fragments ``doc, period, start, end`` in tiles ``doc, scale, first, stride, words``.

    A tile's boundaries lie within the ``stride`` words starting at document position ``first``, and
    its ``words`` begin up to ``scale`` earlier. In a fragment, every word in ``[start, end)``
    equals the word one period later. It ends at the first mismatch or at the end of the tile.
    """
    data, offsets = flatten_bytes(tiles["words"])
    words = data.view(WORD_ID_DTYPE)
    offsets = offsets // WORD_ID_DTYPE.itemsize
    scales, doc_offsets, strides = (
        tiles[name].to_numpy() for name in ("scale", "first", "stride")
    )
    left_overlaps = np.minimum(doc_offsets, scales)
    results = []
    for scale in np.unique(scales).tolist():
        indices = np.flatnonzero(scales == scale)
        starts = offsets[indices] + left_overlaps[indices]
        counts = (
            np.minimum(strides[indices], offsets[indices + 1] - starts - scale) // scale
        )
        parent_indices, steps = expand_ranges(
            np.zeros_like(counts), np.maximum(counts, 0)
        )
        # At the first boundary in any run of this octave, this many words match one period later.
        min_match = (
            max(min_words - 2 * scale + 1, (min_repeats - 1) * scale) - scale + 1
        )
        positions = starts[parent_indices] + steps * scale
        positions = _filter_candidate_boundaries(
            words, positions, scale, min(min_match, LOCKSTEP_WORDS)
        )
        rows, splits = np.unique(
            np.searchsorted(offsets, positions, "right") - 1, return_index=True
        )
        for row, boundaries in zip(rows.tolist(), np.split(positions, splits[1:])):
            tile, base = (
                words[offsets[row] : offsets[row + 1]],
                doc_offsets[row] - left_overlaps[row],
            )
            fragments = _find_tile_fragments(tile, boundaries - offsets[row], scale)
            results += [
                (row, period, base + start, base + end)
                for period, start, end in fragments
            ]
    rows, *columns = np.array(results, np.int64).reshape(-1, 4).T
    return pa.record_batch(
        [tiles["doc"].take(rows), *columns], ["doc", "period", "start", "end"]
    )


def _filter_candidate_boundaries(
    words: np.ndarray, boundaries: np.ndarray, scale: int, min_match: int
) -> np.ndarray:
    """Return the boundaries whose Z-function may reach ``min_match`` at a shift in the octave."""
    words = np.pad(words, (0, 2 * scale + min_match), constant_values=-1)
    windows = sliding_window_view(words, scale)[boundaries + scale]
    hits, shifts = np.nonzero(windows == words[boundaries, None])
    starts = boundaries[hits]
    shifted_starts = boundaries[hits] + scale + shifts
    for step in range(1, min_match):
        is_match = words[starts + step] == words[shifted_starts + step]
        starts = starts[is_match]
        shifted_starts = shifted_starts[is_match]
    return np.unique(starts)


def _find_tile_fragments(
    tile: np.ndarray, boundaries: np.ndarray, scale: int
) -> set[tuple[int, int, int]]:
    fragments, index = set(), 0
    while index < len(boundaries):
        pos, box_end = int(boundaries[index]), 0
        for period, forward_len in _z_boxes(tile[pos:], 2 * scale):
            box_end = period + forward_len
            # A multiple of a smaller period never starts a Z-box, so this period is the smallest.
            if scale <= period <= forward_len:
                backward_len = _common_prefix(
                    tile[:pos][::-1], tile[: pos + period][::-1]
                )
                fragments.add((period, pos - backward_len, pos + forward_len))
        # Skip ahead: three periods of another run cannot fit inside a periodic span of this octave.
        index = max(
            index + 1, np.searchsorted(boundaries, pos + box_end - 6 * scale, "right")
        )
    return fragments


def _z_boxes(words: np.ndarray, stop: int) -> Iterator[tuple[int, int]]:
    """Yield each shift below ``stop`` that starts a new rightmost Z-box, with its Z-value.

    Runs the Z-algorithm only where the first word recurs, since Z is 0 elsewhere. The search ends
    once a box reaches ``2 * stop``, as no later shift can then be a new period that repeats twice.
    """
    z, left, right = {}, 0, 0
    for shift in (np.flatnonzero(words[1:stop] == words[0]) + 1).tolist():
        match_len = max(min(z.get(shift - left, 0), right - shift), 0)
        if shift + match_len >= right:
            match_len += _common_prefix(words[match_len:], words[shift + match_len :])
        z[shift] = match_len
        if shift + match_len > right:
            left, right = shift, shift + match_len
            yield shift, match_len
            if right >= 2 * stop:
                return


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, comparing in growing blocks so the cost scales with it."""
    offset, limit = 0, min(len(left), len(right))
    while offset < limit:
        end = min(4 * offset + 64, limit)
        mismatches = left[offset:end] != right[offset:end]
        if mismatches[index := mismatches.argmax()]:
            return offset + int(index)
        offset = end
    return limit
