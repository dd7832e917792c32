"""Align two tokenizations of the same text and count the aligned token id pairs.

Transferring a model or token labels to another vocabulary requires knowing which tokens cover the
same bytes. Within each batch, ``merge_asof`` matches each token's start offset to the token that
covers it on the other side. Joining in both directions finds every overlap (a link), and shared end
offsets split the text into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.encoding import broadcast_encoder
from lmfeed.functions.sql import named, quoted
from lmfeed.llm.spelling import ByteTokenizer, encode_with_both
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import materialize
from lmfeed.vocabulary import Vocabulary

ALIGNMENT_FIELDS = ("a_ids", "b_ids", "link_a", "link_b", "group_a", "group_b")
SUMMARY_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)
# Broadcast at most this many of the most frequent id pairs. The rest use a shuffle join.
MAX_BROADCAST_PAIRS = 1 << 20
TOKENS_PER_SLICE = 1 << 16


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Add an ``alignment`` struct column, computed on the full text with a space prepended.

    - ``a_ids``, ``b_ids``: both encodings. Special token strings are treated as ordinary text.
    - ``link_a``, ``link_b``: the indices of all token pairs with overlapping bytes, in text order.
    - ``group_a``, ``group_b``: cumulative token counts at each token boundary both sides share.

    Each vocabulary must be byte-level BPE or a SentencePiece model. All lists are empty if the text
    is null or empty, or if either tokenizer cannot reproduce it byte for byte. All rows are kept,
    including duplicates. Other columns pass through, but an existing ``alignment`` is replaced.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    loaders = [
        broadcast_encoder(spark, vocab.read(spark), ByteTokenizer) for vocab in (a, b)
    ]

    @F.arrow_udf(", ".join(f"{name} array<int>" for name in ALIGNMENT_FIELDS))
    def align(texts: pa.Array) -> pa.Array:
        tokenizers = tuple(load() for load in loaders)
        return _map_slices(
            encode_with_both(texts, tokenizers), partial(_align, sides=tokenizers)
        )

    return repartition_if_needed(docs).withColumn("alignment", align("text"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count ``links`` per ``(a_id, b_id)`` pair, giving a translation table between vocabularies.

    ``is_best`` marks the most frequent A ids for each B id. Duplicate rows are counted each time.
    """
    pairs = aligned.select(_make_summary_udf()("alignment")["pairs"].alias("pairs"))
    id_cols = named(a_id="int(shiftright(pair, 32))", b_id=f"int(pair % {1 << 32})")
    return _count_pairs(pairs).select(*id_cols, "links", "is_best")


def summarize_alignments(aligned: DataFrame) -> DataFrame:
    """Replace ``alignment`` with its sizes, a digest and dataset-wide link frequency statistics.

    ``count_sum`` is the sum of ``link_counts`` over a row's links, and ``n_best`` counts the links
    that are the most frequent for their B id, including ties. ``groups_sha256`` hashes the ids
    serialized as ``a1,a2|b1;a3|b2,b3``. A row without tokens gets zeros and an empty digest. All
    rows are kept, and existing columns with the same names as the outputs are replaced.
    """
    replaced_cols = ("alignment", *SUMMARY_COLUMNS)
    other_cols = [
        quoted(name) for name in aligned.columns if name.lower() not in replaced_cols
    ]
    temp_names = [f"_{i}" for i in range(len(other_cols))]
    # Links are read twice (to count them, then to look up the counts). Materialize to align once.
    summaries = materialize(
        aligned.select(*other_cols, _make_summary_udf()("alignment"))
        .toDF(*temp_names, "outline")
        .select(*temp_names, "outline.*", F.monotonically_increasing_id().alias("row"))
    )
    scores = _score_links(summaries, materialize(_count_pairs(summaries)))
    scored = summaries.join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])
    rename_exprs = (
        f"{temp_name} AS {name}" for temp_name, name in zip(temp_names, other_cols)
    )
    return scored.selectExpr(*rename_exprs, *SUMMARY_COLUMNS)


def _count_pairs(rows: DataFrame) -> DataFrame:
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    max_count_expr = f"max(count) OVER (PARTITION BY pair % {1 << 32})"
    return counts.select(
        "pair", *named(links="count", is_best=f"count = {max_count_expr}")
    )


def _score_links(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per row. Only rare pairs need a shuffle join."""
    histogram = counts.groupBy(F.expr("length(bin(links)) AS bits")).count().collect()
    broadcast_budget = MAX_BROADCAST_PAIRS
    rare_bits = 0
    for bits, num_pairs in sorted(histogram, reverse=True):
        broadcast_budget -= num_pairs
        if broadcast_budget < 0:
            rare_bits = max(rare_bits, bits)
    is_rare = F.col("links") < 1 << rare_bits
    links = summaries.select("row", F.explode("pairs").alias("pair"))
    frequent = F.broadcast(counts.where(~is_rare))
    joined = links.join(frequent, "pair")
    if rare_bits:
        rare_links = links.join(frequent, "pair", "left_anti").join(
            counts.where(is_rare), "pair"
        )
        joined = joined.union(rare_links)
    return joined.groupBy("row").agg(
        *named(n_best="count_if(is_best)", count_sum="sum(links)")
    )


def _align(encodings: pa.StructArray, sides: Sequence[ByteTokenizer]) -> pa.StructArray:
    """Compute the alignment of each text from its token ids in both vocabularies."""
    id_lists = dict(zip("ab", encodings.flatten()))
    doc_starts = {}
    byte_ends = {}
    tokens = {}
    for (side, ids), tokenizer in zip(id_lists.items(), sides):
        # Offsets accumulate over the batch because merge_asof needs them sorted across documents.
        lengths = tokenizer.lengths[ids.flatten().to_numpy()]
        counts = ids.value_lengths().to_numpy()
        doc_starts[side], byte_ends[side] = np.cumsum(counts) - counts, np.cumsum(
            lengths
        )
        doc = np.repeat(np.arange(len(ids)), counts)
        pos = np.arange(len(lengths), dtype=np.int32)
        columns = {"doc": doc, "start": byte_ends[side] - lengths, side: pos}
        tokens[side] = pd.DataFrame(columns, copy=False)

    asof_joins = [
        pd.merge_asof(tokens["a"], tokens["b"], on="start", by="doc"),
        pd.merge_asof(tokens["b"], tokens["a"], on="start", by="doc"),
    ]
    # Use the sum of a link's two indices to sort links and deduplicate those found by both joins.
    matches = {
        side: np.concatenate([joined[side] for joined in asof_joins]) for side in "ab"
    }
    match_by_sum = np.full(len(matches["a"]), -1)
    match_by_sum[matches["a"] + matches["b"]] = np.arange(len(match_by_sum))
    links = {
        side: indices[match_by_sum[match_by_sum >= 0]]
        for side, indices in matches.items()
    }
    is_group_end = byte_ends["a"][links["a"]] == byte_ends["b"][links["b"]]
    groups = {side: indices[is_group_end] for side, indices in links.items()}

    def split_by_doc(indices: dict[str, np.ndarray], shift: int) -> list[pa.ListArray]:
        offsets = np.append(
            np.searchsorted(indices["a"], doc_starts["a"]), len(indices["a"])
        )
        starts = {
            side: np.repeat(doc_starts[side] - shift, np.diff(offsets)) for side in "ab"
        }
        return [_int_lists(offsets, indices[side] - starts[side]) for side in "ab"]

    fields = [*id_lists.values(), *split_by_doc(links, 0), *split_by_doc(groups, 1)]
    return pa.StructArray.from_arrays(fields, ALIGNMENT_FIELDS)


def _map_slices(
    rows: pa.StructArray, func: Callable[[pa.StructArray], pa.Array]
) -> pa.Array:
    """Apply ``func`` to slices of whole rows, sized by the list lengths in the first field."""
    sizes = rows.field(0).value_lengths().to_numpy()
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // TOKENS_PER_SLICE)) + 1
    return pa.concat_arrays(
        [func(rows[i:j]) for i, j in pairwise([0, *splits.tolist(), len(rows)])]
    )


def _int_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _make_summary_udf():
    size_fields = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"

    @F.arrow_udf(f"{size_fields}, groups_sha256 string, pairs array<bigint>")
    def summarize(alignments: pa.Array) -> pa.Array:
        return _map_slices(alignments, _summarize_batch)

    return summarize


def _summarize_batch(alignments: pa.Array) -> pa.Array:
    """Return each alignment's sizes, group digest and linked id pairs, each packed as an int64."""
    lists = dict(zip(ALIGNMENT_FIELDS, alignments.flatten()))
    sizes = {
        name: arr.value_lengths().to_numpy().astype(np.int64)
        for name, arr in lists.items()
    }
    ids = {side: lists[f"{side}_ids"].flatten().to_numpy() for side in "ab"}
    doc_offsets = {side: np.cumsum(np.append(0, sizes[f"{side}_ids"])) for side in "ab"}

    def batch_indices(kind: str, side: str) -> np.ndarray:
        name = f"{kind}_{side}"
        return lists[name].flatten().to_numpy() + np.repeat(
            doc_offsets[side][:-1], sizes[name]
        )

    pairs = (
        ids["a"][batch_indices("link", "a")].astype(np.int64) << 32
        | ids["b"][batch_indices("link", "b")]
    )
    link_offsets = np.cumsum(np.append(0, sizes["link_a"])).astype(np.int32)
    group_ends = [batch_indices("group", side) for side in "ab"]
    fields = [pa.array(sizes[name]) for name in ("a_ids", "b_ids", "group_a", "link_a")]
    serialized = _serialize_groups(
        *ids.values(), *group_ends, doc_offsets["a"] + doc_offsets["b"]
    )
    digests = [sha256(text).hexdigest() if text else "" for text in serialized]
    fields += [
        pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(link_offsets, pairs),
    ]
    return pa.StructArray.from_arrays(
        fields, [*SUMMARY_COLUMNS[:4], "groups_sha256", "pairs"]
    )


def _serialize_groups(
    a: np.ndarray,
    b: np.ndarray,
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    row_offsets: np.ndarray,
) -> list[bytes]:
    """Interleave the A and B ids by group and serialize each row as ``a1,a2|b1;a3|b2,b3``."""
    sizes = np.column_stack(
        [np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)]
    ).ravel()
    from_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    last_indices = np.cumsum(sizes) - 1
    ids = np.empty(len(from_b), np.int32)
    ids[~from_b], ids[from_b] = a, b
    chars = (
        _build_decimal_lookup(int(ids.max(initial=0)).bit_length())[ids]
        .view(np.uint8)
        .reshape(-1, 8)
    )
    chars[last_indices[0::2], -1], chars[last_indices[1::2], -1] = b"|;"
    rows = (chars[start:end].tobytes() for start, end in pairwise(row_offsets))
    return [row.translate(None, b" ")[:-1] for row in rows]


@cache
def _build_decimal_lookup(bits: int) -> np.ndarray:
    """Map each id below ``2**bits`` to eight ASCII bytes: its space-padded digits and a comma."""
    return np.frombuffer(
        b"".join(b"%7d," % token_id for token_id in range(1 << bits)), np.uint64
    )
