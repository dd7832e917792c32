"""Near-duplicate vector detection using random-projection LSH and a sorted-neighbourhood search.

Each pass builds a sort key from the signs of a vector's random projections. Vectors separated by a
small angle tend to share a long key prefix and sort close together, so each is compared with its
neighbours in a sliding window. Verified links from all passes are merged into connected components.

The miss rate assumes that all pairs in a bucket (vectors sharing a prefix) are compared. Density is
estimated from a sample, and denser data gets a longer prefix and more passes. Buckets that still
exceed the window or cross a range boundary are compared in tiles, so the miss rate always holds.

Finally, links are counted within each component. Large, sparse components, such as long chains, use
projection passes again, and each pair is counted in the first pass where it shares a bucket.

The passes shuffle int8-quantized vectors along with their angular quantization error. The error
bound resolves nearly all pairs, and the rest are verified against the full-precision vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import is_finite, named
from lmfeed.llm.arrays import lists_to_matrix, matrix_to_lists
from lmfeed.llm.columns import broadcast_if_small, uniform
from lmfeed.llm.components import connected_components, spanning_forest, with_component
from lmfeed.llm.link_counts import count_links
from lmfeed.llm.projections import (
    ProjectionSettings,
    block_pairs,
    group_by_dimension,
    unit_vectors,
)
from lmfeed.llm.tasks import materialize_with_shuffle_cleanup, prepare_tasks
from lmfeed.session import materialize

# Number of passes that share one shuffle (a wave). Each wave is materialized before the next
# starts, which bounds both disk usage and recomputation after an executor is lost.
PASSES_PER_WAVE = 8
# Maximum number of vectors sampled to compute range partition boundaries.
MAX_SPLITTER_SAMPLE = 1 << 14
# Number of vectors collected to estimate density.
DENSITY_SAMPLE = 512
# Average number of vectors per side of a bucket's tile, and the chunk size for comparing them.
BUCKET_BLOCK_VECTORS, _STEP_VECTORS = 8192, 1024

_WINDOWS_PER_RANGE = 16
_SAMPLES_PER_RANGE = 8
_ROWS_PER_STEP = 256
_ANGLE_UNIT = 1e-3  # in radians
_LINK_SCHEMA = "node bigint, anchor bigint, range bigint, sure boolean"


def near_duplicate_vectors(
    vectors: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``.

    ``n_links`` counts the other rows whose double-precision cosine similarity meets the threshold.
    ``component_id`` is the smallest ``vec_id`` in the connected component; that vector is ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions never link. Duplicate rows link to each other, and a row with a
    null ``vec_id`` can link but never supplies the component ID. Other columns are ignored, and
    empty input produces empty output.
    """
    prepare_tasks(vectors.sparkSession)
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    digest = "named_struct('tie', xxhash64(embedding), 'more', xxhash64(1, embedding))"
    hashed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({is_valid}, {digest}, NULL) AS digest",
    )
    nodes = materialize_with_shuffle_cleanup(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *named(
                embedding="first(embedding)", copies="count(*)", first_id="min(vec_id)"
            )
        )
        .selectExpr("*", "digest.tie", "monotonically_increasing_id() AS node")
    )
    members = with_component(nodes, _find_components(nodes, settings))
    groups = members.groupBy("component").agg(
        *named(size="count(*)", component_id="min(first_id)")
    )
    groups = broadcast_if_small(materialize(groups.filter("size > 1")))
    link_counts = count_links(members.join(groups, "component"), settings)
    digest_stats = nodes.join(link_counts, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    return (
        hashed_vectors.join(
            materialize(digest_stats.filter("n_links > 0")), "digest", "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _prefix_bits(nodes: DataFrame, count: int, settings: ProjectionSettings) -> float:
    """Choose the bucket prefix length. Two extra bits let most non-dense buckets fit the window."""
    min_bits = math.log2(max(count / settings.window, 1)) + 2
    sample = nodes.filter(uniform("digest") < DENSITY_SAMPLE / max(count, 1)).select(
        "embedding"
    )
    groups = group_by_dimension(sample.toArrow().combine_chunks().to_batches())
    return max(
        (settings.cheapest_bits(unit_vecs, count, min_bits) for _, unit_vecs in groups),
        default=min_bits,
    )


def _compute_range_bounds(
    nodes: DataFrame, count: int, num_passes: int, settings: ProjectionSettings
) -> np.ndarray:
    """Return the range partition boundaries for each pass. They depend only on the vectors."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vecs in group_by_dimension(batches):
            keys = [
                settings.keys(unit_vecs, batch["tie"].to_numpy(), n)
                for n in range(num_passes)
            ]
            yield pa.record_batch({"keys": matrix_to_lists(np.column_stack(keys))})

    fraction = _SAMPLES_PER_RANGE / (_WINDOWS_PER_RANGE * settings.window)
    sample = nodes.filter(
        uniform("digest") < min(fraction, MAX_SPLITTER_SAMPLE / max(count, 1))
    )
    keys = sample.mapInArrow(compute_keys, "keys array<bigint>").toArrow()["keys"]
    keys = lists_to_matrix(keys) if len(keys) else np.empty((0, num_passes), np.int64)
    return np.sort(keys, axis=0)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].T.copy()


def _encode(unit_vecs: np.ndarray) -> dict[str, pa.Array]:
    """Quantize unit vectors to int8, returning ``code`` and its angular error, ``turned``."""
    codes = np.rint(unit_vecs * (127 / np.abs(unit_vecs).max(axis=1, keepdims=True)))
    chords = np.linalg.norm(
        codes / np.linalg.norm(codes, axis=1, keepdims=True) - unit_vecs, axis=1
    )
    return {
        "code": pa.array(
            [code.tobytes() for code in codes.astype(np.int8)], pa.binary()
        ),
        "turned": pa.array(
            np.ceil(2 * np.arcsin(chords / 2) / _ANGLE_UNIT).astype(np.int16)
        ),
    }


def _decode(codes: pa.Array) -> np.ndarray:
    vectors = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(
        len(codes), -1
    )
    vectors = vectors.astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_components(nodes: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return ``node, component`` using the links among all pairs that share a window or bucket."""
    count = nodes.count()
    bits = _prefix_bits(nodes, count, settings)
    range_bounds = _compute_range_bounds(nodes, count, settings.passes(bits), settings)
    waves = list(batched(enumerate(range_bounds), PASSES_PER_WAVE))
    nodes = nodes.select("node", "tie", "embedding")
    components = connected_components(_window_links(nodes, waves, settings))
    extra_links = materialize(
        _bucket_links(nodes, components, waves, int(bits), settings)
    )
    return (
        components
        if extra_links.isEmpty()
        else connected_components(components.union(extra_links))
    )


def _build_postings(
    nodes: DataFrame, wave: tuple, settings: ProjectionSettings
) -> DataFrame:
    """Emit a row per node and pass, replacing ``tie, embedding`` with ``code, turned, range, key``."""
    id_columns = nodes.drop("tie", "embedding").columns

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vecs in group_by_dimension(batches):
            encoded = {name: batch[name] for name in id_columns} | _encode(unit_vecs)
            for pass_idx, bounds in wave:
                keys = settings.keys(unit_vecs, batch["tie"].to_numpy(), pass_idx)
                range_ids = (
                    unit_vecs.shape[1] << 40
                    | pass_idx << 20
                    | np.searchsorted(bounds, keys)
                )
                yield pa.record_batch({**encoded, "range": range_ids, "key": keys})

    added_fields = "code binary, turned smallint, range bigint, key bigint"
    return nodes.mapInArrow(
        emit_postings, "".join(f"{name} bigint, " for name in id_columns) + added_fields
    )


def _verify_links(found: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the ``sure`` links plus links among uncertain nodes verified at full precision."""

    def verify_group(candidates: pa.Table) -> pa.Table:
        unit_vecs = unit_vectors(candidates["embedding"])
        node_ids = candidates["node"].to_numpy()
        src, dst = spanning_forest(
            len(node_ids), *np.nonzero(unit_vecs @ unit_vecs.T >= threshold)
        )
        return pa.table({"node": node_ids[src], "anchor": node_ids[dst]})

    verified_links = (
        broadcast_if_small(found.filter("NOT sure").drop("sure"))
        .join(nodes.select("node", "embedding"), "node")
        .groupBy("range", "anchor")
        .applyInArrow(verify_group, "node bigint, anchor bigint")
    )
    return found.filter("sure").select("node", "anchor").union(verified_links)


def _window_links(
    nodes: DataFrame, waves: list[tuple], settings: ProjectionSettings
) -> DataFrame:
    """Return links connecting all pairs that share a window and meet the similarity threshold."""

    def search_wave(wave: tuple) -> DataFrame:
        return materialize_with_shuffle_cleanup(
            _build_postings(nodes, wave, settings)
            .repartition("range")
            .sortWithinPartitions("range", "key", "code")
            .mapInArrow(
                lambda batches: _scan_sliding_window(batches, settings), _LINK_SCHEMA
            )
        )

    return _verify_links(
        reduce(DataFrame.union, map(search_wave, waves)), nodes, settings.threshold
    )


def _build_link_batch(
    node_ids: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    sure: np.ndarray,
    range_id: int,
) -> pa.RecordBatch:
    """Build the output batch for one chunk's candidate pairs, given as indices into ``node_ids``.

    The batch holds a spanning forest of the ``sure`` links. Nodes in uncertain pairs that the
    forest does not connect are emitted once each, with the chunk's last node as their anchor.
    """
    src, dst = spanning_forest(len(node_ids), left_idx[sure], right_idx[sure])
    root = np.arange(len(node_ids))
    root[src] = dst
    disconnected = root[left_idx] != root[right_idx]
    uncertain_idx = np.union1d(left_idx[disconnected], right_idx[disconnected])
    num_rows = len(src) + len(uncertain_idx)
    return pa.record_batch(
        {
            "node": node_ids[np.append(src, uncertain_idx)],
            "anchor": node_ids[np.append(dst, np.full(len(uncertain_idx), -1))],
            "range": np.full(num_rows, range_id),
            "sure": np.arange(num_rows) < len(src),
        }
    )


def _scan_sliding_window(
    batches: Iterator[pa.RecordBatch], settings: ProjectionSettings
) -> Iterator[pa.RecordBatch]:
    """Scan sorted ranges for links, buffering one window of quantized vectors in memory."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_starts = np.flatnonzero(np.diff(batch["range"].to_numpy())) + 1
            offsets = sorted(
                {
                    *range_starts.tolist(),
                    *range(0, len(batch), _ROWS_PER_STEP),
                    len(batch),
                }
            )
            yield from (batch[start:end] for start, end in pairwise(offsets))

    for range_id, chunks in groupby(
        split_batches(), lambda chunk: chunk["range"][0].as_py()
    ):
        window_buffer = []
        for chunk in chunks:
            chunk_columns = (
                chunk["node"].to_numpy(),
                _decode(chunk["code"]),
                chunk["turned"].to_numpy(),
            )
            node_ids, unit_vecs, angle_errors = map(
                np.concatenate, zip(*window_buffer, chunk_columns)
            )
            low, high = settings.doubt(
                2 * _ANGLE_UNIT * int(angle_errors.max()), unit_vecs.shape[1]
            )
            cosines = (unit_vecs[-len(chunk) :] @ unit_vecs.T).ravel()
            candidates = np.flatnonzero(cosines >= low)
            later_idx, earlier_idx = np.divmod(candidates, len(node_ids))
            later_idx += len(node_ids) - len(chunk)
            in_window = (earlier_idx < later_idx) & (
                later_idx - earlier_idx <= settings.window
            )
            is_certain = cosines[candidates[in_window]] >= high
            yield _build_link_batch(
                node_ids,
                later_idx[in_window],
                earlier_idx[in_window],
                is_certain,
                range_id,
            )
            window_buffer = [
                [
                    column[-settings.window :]
                    for column in (node_ids, unit_vecs, angle_errors)
                ]
            ]


def _bucket_links(
    nodes: DataFrame,
    components: DataFrame,
    waves: list[tuple],
    bits: int,
    settings: ProjectionSettings,
) -> DataFrame:
    """Find links between ``components`` in buckets not fully covered by a single window.

    ``crowd`` identifies components at least as large as the window. The one with the most nodes in
    a bucket is that bucket's core. It is already connected, so pairs within it are skipped, which
    keeps the cost linear for near-identical vectors.
    """
    large_components = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") >= settings.window)
    )
    large_components = broadcast_if_small(
        large_components.selectExpr("component", "component AS crowd")
    )
    members = with_component(nodes, components).join(
        large_components, "component", "left"
    )
    bucket = F.xxhash64(F.shiftright("range", 20), F.shiftright("key", 63 - bits))
    bucket_aggs = named(
        size="sum(size)",
        cut="min(first) < max(last)",
        core="max(struct(if(crowd IS NULL, 0, size) AS size, crowd))",
    )

    def search_wave(wave: tuple) -> DataFrame:
        postings = _build_postings(members, wave, settings).withColumn("bucket", bucket)
        pending_buckets = materialize(
            postings.groupBy("bucket", "crowd")
            .agg(*named(size="count(*)", first="min(range)", last="max(range)"))
            .groupBy("bucket")
            .agg(*bucket_aggs)
            .filter(f"(size > {settings.window} OR cut) AND size > core.size")
            .selectExpr(
                "bucket",
                "core.crowd AS core_crowd",
                f"ceil(core.size / {BUCKET_BLOCK_VECTORS}) AS core_blocks",
                f"ceil((size - core.size) / {BUCKET_BLOCK_VECTORS}) AS rim_blocks",
            )
        )
        pending_postings = postings.join(
            broadcast_if_small(pending_buckets), "bucket"
        ).selectExpr("*", "key AS tie", "(crowd = core_crowd) IS TRUE AS core")
        tiles = block_pairs(
            pending_postings, "bucket", ["node", "component", "code", "turned"]
        )
        candidates = tiles.applyInArrow(
            lambda tile: _search_tile(tile, settings), _LINK_SCHEMA
        )
        # Skip the join if a side is empty: only then could it finish while a stage is still running.
        return (
            candidates.limit(0)
            if pending_buckets.isEmpty()
            else materialize_with_shuffle_cleanup(candidates)
        )

    return _verify_links(
        reduce(DataFrame.union, map(search_wave, waves)), nodes, settings.threshold
    )


def _search_tile(tile: pa.Table, settings: ProjectionSettings) -> pa.Table:
    """Compare the quantized vectors of a tile's two blocks in chunks for cross-component links."""
    node_ids, components, block_ids = (
        tile[name].to_numpy() for name in ("node", "component", "block")
    )
    bucket, *block_pair = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    unit_vecs = _decode(tile["code"])
    angle_errors = tile["turned"].to_numpy()
    block_rows = (np.flatnonzero(block_ids == block_id) for block_id in block_pair)
    chunks = (
        np.split(rows, range(_STEP_VECTORS, len(rows), _STEP_VECTORS))
        for rows in block_rows
    )
    link_batches = []
    for (i, left_rows), (j, right_rows) in product(*map(enumerate, chunks)):
        if block_pair[0] == block_pair[1] and i > j:
            continue
        chunk_rows = np.append(left_rows, right_rows)
        error_bound = 2 * _ANGLE_UNIT * int(angle_errors[chunk_rows].max(initial=0))
        low, high = settings.doubt(error_bound, unit_vecs.shape[1])
        cosines = unit_vecs[left_rows] @ unit_vecs[right_rows].T
        left_idx, right_idx = np.divmod(np.flatnonzero(cosines >= low), len(right_rows))
        disconnected = (
            components[left_rows[left_idx]] != components[right_rows[right_idx]]
        )
        left_idx = left_idx[disconnected]
        right_idx = right_idx[disconnected]
        is_certain = cosines[left_idx, right_idx] >= high
        chunk_id = hash((bucket, *block_pair, i, j))
        link_batches.append(
            _build_link_batch(
                node_ids[chunk_rows],
                left_idx,
                len(left_rows) + right_idx,
                is_certain,
                chunk_id,
            )
        )
    return pa.Table.from_batches(link_batches)
