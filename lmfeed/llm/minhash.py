"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

Each distinct shingle set is added to one posting list per (coordinate, value) of its signature. Two
sets are a candidate pair if they collide in at least ``min_collisions`` lists, and form an edge if
the Jaccard similarity of the full sets meets the threshold.

Prefix filtering: with lists ordered globally by length, a candidate pair must collide outside each
side's ``min_collisions - 1`` longest lists. Only the remaining lists, a set's prefix, are joined;
collisions in the long lists are counted from the signatures once a pair has been generated.

Only connected components are needed, so pairs that are already connected are skipped. Each set is
first compared with one pivot per list, which connects a large near-duplicate cluster in linear
work. Lists that still span several components are then searched exhaustively, in tiles of bounded
size. Pages generated from one template inflate these lists without matching. In such lists, pairs
in which both sets have too many exclusive shingles to match are pruned, which loses no edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.arrays import lists_to_matrix
from lmfeed.llm.columns import broadcast_if_small
from lmfeed.llm.components import connected_components, with_component
from lmfeed.llm.shingles import fold_parities, jaccard, shingle_hashes, sketch
from lmfeed.llm.tasks import materialize_coalesced, prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import materialize

# Average number of sets on one side of a tile, or compared with one replica of a pivot.
BLOCK_SETS = 1024
# Maximum candidates per set in the first exhaustive search. Each later round multiplies the limit
# by this factor, until no set has unchecked candidates.
FANOUT = 16

_ROWS_PER_STEP, _NUMBERS_PER_STEP = 64, 1 << 20


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and recall settings for near-duplicate text detection."""

    threshold: float = 0.75  # minimum Jaccard similarity of a match
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = (
        1e-5  # false negative rate at the threshold; falls steeply above it
    )

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold whose false negative rate is within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept, text_hash``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. Texts are split on ASCII whitespace, ASCII-lowercased and never truncated.

    A null or wordless text matches nothing. Neither does a row with a null ``doc_id``, which is
    kept and has a null ``component_id``. Rows that share a ``doc_id`` are matched on their own
    texts and distinguished by ``text_hash``. Other columns are ignored, and empty input gives
    empty output.
    """
    prepare_tasks(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketch_col = sketch("text", settings.shingle_words, settings.coordinates).alias(
        "sketch"
    )
    sketches = materialize(
        repartition_if_needed(docs)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), sketch_col)
        .selectExpr(
            "doc_id",
            "text_hash",
            "sketch.n_shingles",
            "sketch.signature",
            "if(sketch.n_shingles > 0 AND doc_id IS NOT NULL, sketch.digest, NULL) AS digest",
        )
    )
    valid_sketches = sketches.filter("digest IS NOT NULL")
    candidates = broadcast_if_small(
        materialize(_select_candidate_docs(valid_sketches, settings))
    )
    nodes = materialize(
        docs.join(candidates, "doc_id")
        .select("*", sketch_col)
        .selectExpr(
            "doc_id",
            "text",
            "lonely",
            "sketch.*",
            "monotonically_increasing_id() AS node",
        )
    ).filter("n_shingles > 0")

    members = with_component(
        nodes.select("node", "doc_id", "digest"), _find_components(nodes, settings)
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    )
    clusters = materialize(
        members.join(broadcast_if_small(min_ids), "component")
        .select("digest", "first_id")
        .union(valid_sketches.select("digest", "doc_id"))
        .groupBy("digest")
        .agg(F.min("first_id").alias("first_id"))
    )
    return sketches.join(clusters, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(first_id = doc_id, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, with all their columns.

    Rows with the same ``doc_id`` and text are deduplicated to one row.
    """
    kept_counts = (
        near_duplicate_classes(docs, settings)
        .groupBy("doc_id", "text_hash")
        .agg(F.count_if("kept").alias("kept_rows"))
    )
    duplicates = materialize(kept_counts.filter("kept_rows != 1"))

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        on = [
            docs["doc_id"] == keys["doc_id"],
            F.xxhash64(docs["text"]) == keys["text_hash"],
        ]
        return docs.join(broadcast_if_small(keys), on, how)

    unique_docs = join_docs(duplicates, "left_anti")
    repeated = duplicates.filter("kept_rows > 1")
    if repeated.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_docs(repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _select_candidate_docs(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the smallest ``doc_id`` of each set that shares enough lists to be a candidate.

    ``lonely`` counts the posting lists that contain only that set.
    """
    set_key = ["doc_id", "variant"]
    shingle_sets = (
        sketches.groupBy("digest")
        .agg(*named(doc_id="min(doc_id)", signature="first(signature)"))
        .withColumn("variant", F.hash("digest"))
    )
    singleton_lists = (
        shingle_sets.select(*set_key, F.explode("signature").alias("list"))
        .groupBy("list")
        .agg(*named(doc_id="min(doc_id)", variant="min(variant)", lonely="count(*)"))
        .filter("lonely = 1")
    )
    return (
        singleton_lists.drop("list")
        .union(shingle_sets.select(*set_key, F.lit(0)))
        .groupBy(*set_key)
        .agg(F.sum("lonely").alias("lonely"))
        .filter(F.col("lonely") <= settings.coordinates - settings.min_collisions)
        .groupBy("doc_id")
        .agg(F.min("lonely").alias("lonely"))
    )


def _find_components(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute the connected components of ``nodes`` over verified near-duplicate edges."""
    prefixes = materialize(_build_prefix_postings(nodes, settings))
    pivot_pairs = materialize(
        prefixes.filter("node != pivot").select("node", "pivot").distinct()
    )
    components = connected_components(_confirmed(pivot_pairs, nodes, settings))
    fanout = FANOUT
    seen = pivot_pairs.selectExpr(*_canonical_pair_exprs("pivot"))
    members = _find_multi_component_lists(prefixes, components)
    while not members.isEmpty():
        pairs = _generate_candidate_pairs(members, nodes, settings, fanout)
        pairs = materialize(
            pairs.join(seen.selectExpr("*", "true AS old"), seen.columns, "left")
        )
        new_pairs = pairs.filter("old IS NULL")
        if not new_pairs.isEmpty():
            seen = seen.union(new_pairs.select(seen.columns))
            edges = materialize(
                _confirmed(new_pairs.select("node", "partner"), nodes, settings)
            )
            if not edges.isEmpty():
                components = connected_components(components.union(edges))
        # Every unchecked pair includes a node whose candidates were truncated by the fanout limit.
        pending = pairs.filter("has_more").selectExpr("node", "true AS stray")
        if pending.isEmpty():
            break
        members = _find_multi_component_lists(members, components).drop("stray")
        members = members.join(broadcast_if_small(pending), "node", "left").fillna(
            False, "stray"
        )
        fanout *= FANOUT
    return components


def _canonical_pair_exprs(other_col: str) -> tuple[str, str]:
    return f"least(node, {other_col}) AS low", f"greatest(node, {other_col}) AS high"


def _build_prefix_postings(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``node, list, pivot`` for the shared posting lists in each node's prefix.

    A list's pivot is the member with the fewest singleton lists, most likely the original document.
    """
    postings = nodes.select("node", "lonely", F.explode("signature").alias("list"))
    pivot_expr = "min_by(node, shiftleft(lonely, 32) + hash(node))"
    list_stats = postings.groupBy("list").agg(
        *named(length="count(*)", pivot=pivot_expr)
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("length"), "list")
    return (
        postings.join(materialize(list_stats.filter("length > 1")), "list")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") >= settings.min_collisions)
        .select("node", "list", "pivot")
    )


def _confirmed(
    pairs: DataFrame, nodes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Filter materialized ``pairs`` to those that meet the collision and Jaccard thresholds.

    A pivot is the second node of every pair in its group, which skews the join. Each second node's
    pairs are salted into blocks using only ids, and that node's text is replicated once per block.
    """
    pairs = pairs.toDF("a", "b")
    texts = nodes.select("node", "signature", "text")
    block_counts = pairs.groupBy("b").agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")
    )
    block_counts = broadcast_if_small(materialize_coalesced(pairs, block_counts))
    salted = pairs.join(block_counts, "b").selectExpr(
        "a", "b", "pmod(xxhash64(a), blocks) AS block"
    )
    replicated = (
        texts.toDF("b", "b_lists", "b_text")
        .join(block_counts, "b")
        .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    )
    return (
        texts.toDF("a", "a_lists", "a_text")
        .join(broadcast_if_small(materialize(salted)), "a")
        .join(replicated, ["b", "block"])
        .filter(
            F.size(F.array_intersect("a_lists", "b_lists")) >= settings.min_collisions
        )
        .filter(
            jaccard("a_text", "b_text", settings.shingle_words) >= settings.threshold
        )
        .select("a", "b")
    )


def _find_multi_component_lists(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``list, node, component, stray`` for members of lists that span several components.

    A list's ``leader`` is the component of a random member, preferably one that has an edge.
    Members outside that component are the probe nodes, flagged by ``stray``.
    """
    members = with_component(postings.select("node", "list"), components)
    mixed_lists = materialize(
        members.groupBy("list")
        .agg(
            *named(
                mixed="min(component) != max(component)",
                leader="max_by(component, if(component = node, -1, xxhash64(node) >>> 1))",
                roster="bit_xor(xxhash64(node))",
            )
        )
        .filter("mixed")
        .dropDuplicates(
            ["roster"]
        )  # lists with the same members produce the same pairs
        .select("list", "leader")
    )
    return materialize(
        members.join(broadcast_if_small(mixed_lists), "list").selectExpr(
            "list", "node", "component", "component != leader AS stray"
        )
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Count the blocks of probe nodes and of other members in each list that has probe nodes."""
    block_counts = members.groupBy("list").agg(
        F.ceil(F.count_if("stray") / BLOCK_SETS).alias("stray_blocks"),
        F.ceil(F.count_if(~F.col("stray")) / BLOCK_SETS).alias("other_blocks"),
    )
    return materialize_coalesced(members, block_counts.filter("stray_blocks > 0"))


def _reduce_probe_nodes(
    members: DataFrame,
    hot_lists: DataFrame,
    nodes: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """In ``hot_lists``, use the non-outlier sets as the probe nodes if there are fewer of them.

    A shingle is exclusive (``private``) if no other component in these lists has it. At threshold
    t, two matching sets differ in at most (1 - t) / t times the number of shingles they share. A
    set is an outlier (``aloof``) if its exclusive shingles alone exceed half of that bound, so two
    outliers never need to be compared.
    """
    hot_members = members.join(broadcast_if_small(hot_lists.select("list")), "list")
    hot_nodes = broadcast_if_small(
        materialize(hot_members.select("node", "component").distinct())
    )
    shingle = F.explode(shingle_hashes("text", settings.shingle_words)).alias("shingle")
    postings = nodes.join(hot_nodes, "node").select(
        "node", "component", "n_shingles", shingle
    )
    exclusivity = postings.groupBy("shingle").agg(
        *named(private="min(component) = max(component)")
    )
    max_exclusive_ratio = (1 - settings.threshold) / settings.threshold / 2
    outliers = materialize(
        postings.join(exclusivity.filter("private"), "shingle", "left_semi")
        .groupBy("node", "n_shingles")
        .count()
        .filter(f"count > 1 + (n_shingles - count) * {max_exclusive_ratio}")
        .selectExpr("node", "true AS aloof")
    )
    outliers = broadcast_if_small(outliers)
    fewer_probes = named(fewer="count_if(aloof IS NULL) < count_if(stray)")
    flags = materialize(
        hot_members.join(outliers, "node", "left").groupBy("list").agg(*fewer_probes)
    )
    flagged = members.join(outliers, "node", "left").join(
        broadcast_if_small(flags), "list", "left"
    )
    is_probe = F.expr("if(fewer, aloof IS NULL, stray)")
    return flagged.withColumn("stray", is_probe).select(members.columns)


def _generate_candidate_pairs(
    members: DataFrame, nodes: DataFrame, settings: MinHashSettings, fanout: int
) -> DataFrame:
    """Return up to ``fanout`` cross-component candidates per node as ``node, partner, has_more``.

    Tiles pair probe nodes with each other and with the remaining members, so a list with a huge
    component and few probe nodes is cheap. A list is hot if its probe nodes fill several blocks,
    all of which must be compared with each other.
    """
    block_counts = _blocks(members)
    if not (hot_lists := block_counts.filter("stray_blocks > 1")).isEmpty():
        members = _reduce_probe_nodes(members, hot_lists, nodes, settings)
        block_counts = _blocks(members)
    # One byte per coordinate is enough here; a false positive only costs an extra verification.
    fingerprints = nodes.selectExpr(
        "node",
        "n_shingles",
        "parity",
        "transform(signature, v -> tinyint(v >> 56)) AS probe",
    )
    block = "if(stray, 0, stray_blocks) + pmod(hash(node), if(stray, stray_blocks, other_blocks))"
    paired_block = "explode(sequence(0, stray_blocks + if(stray, other_blocks, 0) - 1))"
    entry = F.struct("node", "component", "block", "n_shingles", "parity", "probe")
    pairs = (
        members.join(broadcast_if_small(block_counts), "list")
        .selectExpr(
            "list",
            "node",
            "component",
            f"{block} AS block",
            f"{paired_block} AS facing",
        )
        .join(fingerprints, "node")
        .groupBy("list", F.least("block", "facing"), F.greatest("block", "facing"))
        .agg(F.collect_list(entry).alias("tile"))
        .select("tile")
        .mapInArrow(
            lambda batches: (
                _search_tiles(batch["tile"], settings, fanout) for batch in batches
            ),
            "node bigint, partner bigint, collisions bigint",
        )
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("collisions"), "partner")
    return (
        pairs.distinct()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= fanout)
        .selectExpr(
            "node",
            "partner",
            f"place = {fanout} AS has_more",
            *_canonical_pair_exprs("partner"),
        )
    )


def _hamming_distances(
    parities: pa.ListArray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance of each pair of sketches, folded to the shorter one's length."""
    lengths = parities.value_lengths().to_numpy()
    distances = np.zeros(len(a), np.int64)
    min_lengths = np.minimum(lengths[a], lengths[b])
    for length in np.unique(min_lengths).tolist():
        pairs = np.flatnonzero(min_lengths == length)
        indices, inverse = np.unique(
            np.stack([a[pairs], b[pairs]]), return_inverse=True
        )
        folded = fold_parities(parities.take(indices), length)
        step = _NUMBERS_PER_STEP // length
        for start in range(0, len(pairs), step):
            left, right = folded[inverse[:, start : start + step]]
            distances[pairs[start : start + step]] = np.bitwise_count(left ^ right).sum(
                axis=1
            )
    return distances


def _search_tiles(
    tiles: pa.ListArray, settings: MinHashSettings, fanout: int
) -> pa.RecordBatch:
    """For each node in a tile's lower block, find its top candidates in the higher block."""
    entries = tiles.flatten()
    node, component, size, block = (
        entries.field(name).to_numpy()
        for name in ("node", "component", "n_shingles", "block")
    )
    fingerprints = lists_to_matrix(entries.field("probe"))

    def find_top_pairs(lower: np.ndarray, higher: np.ndarray) -> np.ndarray:
        unconnected = component[lower, None] != component[higher]
        canonical = (block[lower, None] != block[higher]) | (
            node[lower, None] > node[higher]
        )
        collisions = (fingerprints[lower, None] == fingerprints[higher]).sum(axis=2)
        rows, cols = np.nonzero(
            (collisions >= settings.min_collisions) & unconnected & canonical
        )
        a = lower[rows]
        b = higher[cols]
        collisions = collisions[rows, cols]
        min_diff = _hamming_distances(entries.field("parity"), a, b)
        min_diff = np.maximum(min_diff, abs(size[a] - size[b]))
        total = size[a] + size[b]
        candidates = np.flatnonzero(
            (total - min_diff) / (total + min_diff) >= settings.threshold
        )
        ranked = candidates[np.lexsort([-collisions[candidates], a[candidates]])]
        top_k = ranked[
            np.arange(len(ranked)) - np.searchsorted(a[ranked], a[ranked]) < fanout
        ]
        return np.array([node[a[top_k]], node[b[top_k]], collisions[top_k]])

    results = [np.empty((3, 0), np.int64)]
    for start, end in pairwise(
        accumulate(tiles.value_lengths().to_pylist(), initial=0)
    ):
        blocks = block[start:end]
        lower, higher = (
            start + np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max())
        )
        for offset in range(0, len(lower), _ROWS_PER_STEP):
            results.append(
                find_top_pairs(lower[offset : offset + _ROWS_PER_STEP], higher)
            )
    return pa.record_batch(list(np.hstack(results)), ["node", "partner", "collisions"])
