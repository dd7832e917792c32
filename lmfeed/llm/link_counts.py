"""Count each vector's links within its connected component without materializing the pairs.

Vectors in a component's core are guaranteed to link, so a tight cluster takes linear time. Non-core
vectors (the rim) are compared with each other and with the core in tiles. When projection passes
are cheaper, as for a long chain, only vectors that share a bucket in some pass are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.arrays import lists_to_matrix, matrix_to_lists
from lmfeed.llm.columns import broadcast_if_small
from lmfeed.llm.projections import (
    ProjectionSettings,
    block_pairs,
    group_by_dimension,
    unit_vectors,
)
from lmfeed.operators.partitioning import join_lookup, hash_salt
from lmfeed.session import materialize

# Average number of vectors per side of a tile.
BLOCK_VECTORS = 1024
# Components with at most this many blocks are always compared exhaustively, so no link is missed.
WHOLE_BLOCKS = 4
# Approximate sample size for a centroid. Only components with more distinct vectors get one.
CENTRE_SAMPLE = 64

_MEMBER_COLUMNS = ["component", "component_id", "node", "copies", "tie", "embedding"]
_COMPONENT_SUMMARY_SCHEMA = "component bigint, centre array<double>, bits bigint"
_LINK_COUNTS_SCHEMA = "node bigint, component_id bigint, links bigint"


def count_links(members: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return ``node, component_id, links``, counting linked rows other than exact duplicates."""
    bucketed = materialize(_assign_buckets(members, settings))
    block_aggs = named(
        core_blocks=f"ceil(count_if(core) / {BLOCK_VECTORS})",
        rim_blocks=f"ceil(count_if(NOT core) / {BLOCK_VECTORS})",
    )
    block_counts = broadcast_if_small(
        materialize(bucketed.groupBy("bucket").agg(*block_aggs))
    )
    core_nodes = bucketed.filter("core AND pass = 0")
    core_totals = materialize(
        core_nodes.groupBy("component").agg(*named(total="sum(copies)"))
    )
    core_nodes = core_nodes.join(broadcast_if_small(core_totals), "component")
    return (
        block_pairs(
            bucketed.join(block_counts, "bucket"),
            "bucket",
            [*_MEMBER_COLUMNS[1:], "bits", "pass"],
        )
        .applyInArrow(lambda tile: _count_tile(tile, settings), _LINK_COUNTS_SCHEMA)
        .union(core_nodes.selectExpr("node", "component_id", "total - copies"))
        .groupBy("node", "component_id")
        .agg(F.sum("links").alias("links"))
    )


def _assign_buckets(members: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return one row per member and ``pass``, with its ``bucket`` and prefix length (``bits``)."""
    sample_filter = (
        f"size > {CENTRE_SAMPLE} AND pmod(tie, ceil(size / {CENTRE_SAMPLE})) = 0"
    )
    max_exhaustive_size = WHOLE_BLOCKS * BLOCK_VECTORS

    def summarize_component(sample: pa.Table) -> pa.Table:
        unit_vecs = unit_vectors(sample["embedding"])
        size = sample["size"][0].as_py()
        vector_sum = unit_vecs.sum(axis=0, keepdims=True)
        centroid = matrix_to_lists(vector_sum / max(np.linalg.norm(vector_sum), 1e-9))
        # In a dense component, projection passes would compare the same pairs repeatedly.
        is_sparse = (
            np.triu(unit_vecs @ unit_vecs.T >= settings.threshold, 1).mean() < 0.01
        )
        bits = (
            settings.cheapest_bits(unit_vecs, size)
            if size > max_exhaustive_size and is_sparse
            else 0
        )
        return pa.table(
            {"component": sample["component"][:1], "centre": centroid, "bits": [bits]}
        )

    samples = members.filter(sample_filter).groupBy("component")
    summaries = materialize(
        samples.applyInArrow(summarize_component, _COMPONENT_SUMMARY_SCHEMA)
    )
    members = members.select(_MEMBER_COLUMNS)
    enriched = join_lookup(
        members, summaries, ["component"], hash_salt(members.sparkSession, "node")
    )
    added_columns = named(bits="0L", core="true", bucket="0L", **{"pass": "0L"})
    schema = members.select("*", *added_columns).schema.toNullable()
    bucketed = enriched.fillna(0, "bits").mapInArrow(
        partial(_bucketize_batches, settings), schema
    )
    return bucketed.withColumn("bucket", F.struct("component", "pass", "bucket"))


def _bucketize_batches(
    settings: ProjectionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each node a bucket per pass and flag the ``core`` nodes.

    Core nodes lie within half the threshold angle of their component's centroid, so any two of them
    link by the triangle inequality. This holds for any centre, so a small sample's mean is enough.
    """
    core_threshold = math.cos(math.acos(settings.threshold) / 2) + 1e-9
    for batch, unit_vecs in group_by_dimension(batches):
        is_core = np.array(batch["centre"].is_valid())
        bits = batch["bits"].to_numpy()
        if is_core.any():
            is_core[is_core] = (
                unit_vecs[is_core] * lists_to_matrix(batch["centre"].drop_null())
            ).sum(axis=1) > core_threshold
        flagged = batch.select([*_MEMBER_COLUMNS, "bits"]).append_column(
            "core", is_core
        )
        for prefix_length in np.unique(bits).tolist():
            mask = bits == prefix_length
            for pass_idx in range(settings.passes(prefix_length)):
                buckets = (
                    settings.keys(unit_vecs[mask], 0, pass_idx) >> 63 - prefix_length
                )
                rows = flagged.filter(mask).append_column("bucket", buckets)
                yield rows.append_column("pass", np.full(len(rows), pass_idx))


def _count_tile(tile: pa.Table, settings: ProjectionSettings) -> pa.Table:
    unit_vecs = unit_vectors(tile["embedding"])
    block_ids = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low_block, high_block, bits, pass_idx = (
        tile[name][0].as_py() for name in ("low", "high", "bits", "pass")
    )
    left_rows = np.flatnonzero(block_ids == low_block)
    right_rows = np.flatnonzero(block_ids == high_block)
    adjacency = unit_vecs[left_rows] @ unit_vecs[right_rows].T >= settings.threshold
    adjacency = np.triu(adjacency, 1) if low_block == high_block else adjacency
    for earlier_pass in range(pass_idx):
        buckets = settings.keys(unit_vecs, 0, earlier_pass) >> 63 - bits
        adjacency &= buckets[left_rows, None] != buckets[right_rows]
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left_rows] += adjacency @ copies[right_rows]
    link_counts[right_rows] += copies[left_rows] @ adjacency
    return tile.select(["node", "component_id"]).append_column("links", [link_counts])
