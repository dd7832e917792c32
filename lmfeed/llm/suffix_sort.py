"""Sort a bucket of byte strings within a task using multikey quicksort."""

from __future__ import annotations

import numpy as np

from lmfeed.llm.arrays import expand_ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    This is the three-way radix quicksort of Bentley and Sedgewick (1997). Each range is partitioned
    around a pivot in one column, and only the equal partition advances to the next column. Each
    iteration is vectorized across all unsorted ranges.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids, positions = expand_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the byte strings concatenated in ``data``.

    Returns the sort indices and the longest common prefix (LCP) array: the number of leading bytes
    each sorted string shares with its predecessor.
    """
    width = (lengths.max() // 8 + 1) * 8
    padded = np.zeros((len(lengths), width), np.uint8)
    padded[np.arange(width) < lengths[:, None]] = data
    # Pack eight bytes per sort key. Length breaks ties to distinguish padding from real zero bytes.
    order = multikey_quicksort(
        np.column_stack([padded.view(">u8"), lengths.astype(np.uint64)])
    )
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(0, lcp)
