"""Word shingling, MinHash and parity sketches, and Jaccard similarity over full texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lmfeed.llm.arrays import (
    SpanHasher,
    iter_chunks,
    matrix_to_lists,
    mix_bits,
    true_runs,
    iter_utf8_bytes,
)

# A parity sketch has two to four bits per shingle, within these bounds.
MIN_PARITY_BITS = 1 << 11
MAX_PARITY_BITS = 1 << 16
_SHINGLES_PER_STEP = 1024
# Longer words use xxHash, because long, regular patterns can collide under a polynomial hash.
_MAX_POLYNOMIAL_BYTES = 64


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row index and word hashes of each text chunk, after ASCII lowercasing."""
    for rows, chunks in iter_chunks(texts):
        data = np.frombuffer(b" ".join(chunks).lower(), np.uint8)
        starts, ends = true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        chunk_ends = np.cumsum([len(chunk) + 1 for chunk in chunks])
        hashes = SpanHasher(data)(starts, ends)
        for word_idx in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                data[starts[word_idx] : ends[word_idx]]
            )
        yield from zip(rows, np.split(hashes, np.searchsorted(starts, chunk_ends)))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    for _, chunks in groupby(_word_hashes(texts), itemgetter(0)):
        word_hashes = np.concatenate([hashes for _, hashes in chunks])
        effective_width = max(min(width, len(word_hashes)), 1)
        n_shingles = len(word_hashes) - effective_width + 1
        shingles = word_hashes[:n_shingles].copy()
        for offset in range(1, effective_width):
            shingles *= 0x9E3779B97F4A7C15
            shingles += word_hashes[offset : offset + n_shingles]
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def sketch(text: Column | str, width: int, n_permutations: int) -> Column:
    """Return a struct column that summarizes a text's shingle set.

    - ``n_shingles``: the size of the set.
    - ``digest``: a 128-bit hash of the set.
    - ``signature``: MinHash values, each hashed with its permutation to identify that pair.
    - ``parity``: one bit per hash bucket, set if the bucket holds an odd number of shingles. The
      Hamming distance between two parities is a lower bound on the size of the sets' symmetric
      difference. Larger sets use more buckets; ``fold_parities`` reduces them to a common length.
    """

    @F.arrow_udf(
        "n_shingles bigint, digest binary, signature array<bigint>, parity array<bigint>"
    )
    def sketch_texts(texts: pa.Array) -> pa.Array:
        permutations = mix_bits(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1
        min_hashes = np.full(
            (len(texts), n_permutations), np.iinfo(np.uint64).max, np.uint64
        )
        sizes, digests, parities = [], [], []
        for row, shingles in enumerate(shingle_sets(texts, width)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = (
                    permutations[:, None] * shingles[start : start + _SHINGLES_PER_STEP]
                )
                np.minimum(min_hashes[row], permuted.min(axis=1), out=min_hashes[row])
            n_bits = min(
                max(2 << len(shingles).bit_length(), MIN_PARITY_BITS), MAX_PARITY_BITS
            )
            bucket_counts = np.bincount(
                shingles.view(np.int64) & n_bits - 1, minlength=n_bits
            )
            parities.append(
                np.packbits(bucket_counts.astype(np.uint8) & 1).view(np.int64)
            )
        fields = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "signature": matrix_to_lists(
                mix_bits(min_hashes + permutations).view(np.int64)
            ),
            "parity": pa.array(parities, pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    return sketch_texts(text)


def fold_parities(parities: pa.ListArray, length: int) -> np.ndarray:
    """XOR-fold parity sketches of at least ``length`` 64-bit values down to exactly ``length``."""
    blocks = parities.flatten().to_numpy().view(np.uint64).reshape(-1, length)
    block_counts = parities.value_lengths().to_numpy() // length
    return np.bitwise_xor.reduceat(blocks, np.cumsum(block_counts) - block_counts)


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return each text's hashes from ``shingle_sets`` as an array column."""

    @F.arrow_udf("array<bigint>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        sets = [shingles.view(np.int64) for shingles in shingle_sets(texts, width)]
        return pa.array(sets, pa.list_(pa.int64()))

    return hash_texts(text)


def jaccard(left: Column | str, right: Column | str, width: int) -> Column:
    """Return the Jaccard similarity of two texts' shingle sets, or 0 if both are empty.

    Shingles are compared word by word, so hash collisions cannot cause a false match.
    """

    @F.arrow_udf("double")
    def compare_texts(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(2)(partial(_exact_shingles, width))
        similarities = []
        for text_pair in zip(iter_utf8_bytes(right_texts), iter_utf8_bytes(left_texts)):
            a, b = map(get_shingles, text_pair)
            intersection_size = len(a & b)
            similarities.append(
                intersection_size / max(len(a) + len(b) - intersection_size, 1)
            )
        return pa.array(similarities, pa.float64())

    return compare_texts(left, right)


def _exact_shingles(width: int, text: bytes) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
