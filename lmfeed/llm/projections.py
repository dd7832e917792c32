"""Random-projection LSH keys, and block pairing for vector comparisons."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lmfeed.llm.arrays import lists_to_matrix

# Sign bits per key. The rest is a tie-breaking hash, so range partitions can split equal signs.
SIGN_BITS = 40


@dataclass(frozen=True)
class ProjectionSettings:
    """Similarity and recall settings for near-duplicate vector detection."""

    threshold: float = 0.9  # minimum cosine similarity of a match
    window: int = (
        1024  # number of preceding neighbours each vector is compared with per pass
    )
    miss_rate: float = (
        0.01  # for an isolated pair at the threshold; falls steeply above it
    )
    seed: int = 0

    def passes(self, bits: float) -> int:
        """Return the number of passes needed to meet ``miss_rate`` with ``bits`` sign bits."""
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** bits
        return math.ceil(
            math.log(self.miss_rate) / math.log(max(1 - p_collision, self.miss_rate))
        )

    def cheapest_bits(
        self, sample: np.ndarray, n_vectors: int, min_bits: float = 0
    ) -> float:
        """Choose the lowest-cost number of sign bits per bucket, given a sample of unit vectors.

        A pass costs one window plus half a bucket per vector. Matching pairs are excluded, since
        no key prefix would separate them.
        """
        cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        p_same_sign = (
            1 - np.arccos(cosines[cosines < self.threshold].clip(-1)) / math.pi
        )

        def estimate_cost(bits: float) -> float:
            bucket_size = n_vectors * (p_same_sign**bits).sum() / max(len(cosines), 1)
            return self.passes(bits) * (self.window + bucket_size / 2)

        return min(
            [min_bits, *range(math.ceil(min_bits), SIGN_BITS + 1)], key=estimate_cost
        )

    def keys(
        self, vectors: np.ndarray, tiebreakers: np.ndarray | int, pass_id: int
    ) -> np.ndarray:
        """Compute the non-negative LSH keys of unit vectors for one pass."""
        planes = np.random.default_rng([self.seed, pass_id]).normal(
            size=(vectors.shape[1], SIGN_BITS)
        )
        signs = (vectors @ planes > 0) @ (1 << 62 - np.arange(SIGN_BITS))
        return signs | tiebreakers & (1 << 63 - SIGN_BITS) - 1

    def doubt(self, angle_error: float, dim: int) -> tuple[float, float]:
        """Return the cosine range in which a match is uncertain, if the angle may be off by
        ``angle_error`` and the cosine is a single-precision sum of ``dim`` products."""
        angle = math.acos(self.threshold)
        rounding_error = (dim + 8) * 2.0**-22
        upper = (
            math.cos(angle - angle_error) + rounding_error
            if angle > angle_error
            else math.inf
        )
        return math.cos(min(angle + angle_error, math.pi)) - rounding_error, upper


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = lists_to_matrix(embeddings).astype(np.float64)
    rows /= np.abs(rows).max(
        axis=1, keepdims=True
    )  # rescale to avoid overflow when squaring
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by embedding dimension, yielding each sub-batch with its unit vectors."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            sub_batch = batch.filter(dims == dim)
            yield sub_batch, unit_vectors(sub_batch["embedding"])


def block_pairs(rows: DataFrame, group: str, carried: list[str]) -> GroupedData:
    """Group rows by ``group`` and block pair (``low``, ``high``), skipping core-to-core pairs."""
    return (
        rows.filter("rim_blocks > 0")
        .selectExpr(
            *[group, *carried],
            "if(core, rim_blocks + pmod(tie, core_blocks), pmod(tie, rim_blocks)) AS block",
            "explode(sequence(0, rim_blocks + if(core, 0, core_blocks) - 1)) AS facing",
        )
        .selectExpr(
            "*", "least(block, facing) AS low", "greatest(block, facing) AS high"
        )
        .groupBy(group, "low", "high")
    )
