"""Size-bounded, per-worker cache of results computed for short text chunks, such as words.

Most words in a batch have been seen before. Keys and results are stored in Arrow arrays, so lookups
are vectorized, and a million entries take tens of megabytes rather than hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_BYTES = 40 << 20
CHUNKS_PER_CALL = 1 << 15
# Exponential decay factor applied to usage counts on each batch.
_DECAY = 0.95


class ChunkCache:
    def __init__(
        self, compute: Callable[[Sequence[bytes]], pa.Array], result_type: pa.DataType
    ):
        self._compute = compute
        self._uses = np.empty(0, np.float32)
        self._chunks = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def recall(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing each distinct cache miss only once."""
        dict_encoded = chunks.dictionary_encode()
        dict_indices = (
            pc.index_in(self._chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        is_hit = dict_indices >= 0
        cache_indices[dict_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(dict_indices) + np.arange(len(misses))
        computed = map(self._compute, batched(misses.to_pylist(), CHUNKS_PER_CALL))
        self._results = pa.concat_arrays([self._results, *computed])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.append(
            _DECAY * self._uses + is_hit, np.ones(len(misses), np.float32)
        )
        results = self._results.take(cache_indices).take(dict_encoded.indices)
        while self._chunks.nbytes + self._results.nbytes > REMEMBERED_BYTES:
            self._forget_a_third()
        return results

    def _forget_a_third(self) -> None:
        uses_per_byte = self._uses / pc.binary_length(self._chunks).to_numpy().clip(32)
        retained = np.sort(np.argsort(-uses_per_byte)[: 2 * len(uses_per_byte) // 3])
        self._chunks, self._results = self._chunks.take(retained), self._results.take(
            retained
        )
        self._uses = self._uses[retained]
