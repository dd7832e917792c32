"""Exact substring deduplication using a distributed sparse suffix array.

A window is a ``length``-byte substring of one document. Its anchor (minimizer) is the start of its
``PREFIX_BYTES``-byte substring with the lowest hash. Equal windows have the same anchor offset, and
about 77 adjacent windows share an anchor, so only the suffixes at anchors need sorting:

1. Suffixes with a unique prefix are filtered out before any text is shuffled.
2. The rest are range-partitioned by prefix using sampled boundaries. Equal prefixes may be split.
3. Each bucket's suffixes and their reversed left contexts are sorted with multikey quicksort.
   A window is a duplicate if two anchors match on enough bytes in both directions.
4. Suffixes with a bucket's first or last prefix also have their windows compared across buckets.

Task output depends on which rows share a batch, so the input is sorted into a total order first.
A task retried after executor loss then sends every row to the same partition as the first attempt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmfeed.llm.arrays import flatten_bytes, mix_bits
from lmfeed.llm.columns import let
from lmfeed.llm.suffix_sort import sort_strings
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed

PREFIX_BYTES = 48
# Target number of suffixes sorted at once. Bounds the memory used per task.
BUCKET_SUFFIXES = 50_000

# Anchors are selected per segment so that positions fit in 16 bits.
_SEGMENT_BYTES = 1 << 16
# Rows are keyed by id and text hash. _NO_ID is the sentinel variant for rows with a null id.
_KEY, _NO_ID = ["doc", "variant"], 1 << 32
_PREFIX_EXPR = f"substring(suffix, 1, {PREFIX_BYTES})"
_ANCHOR_COLUMNS = ["at", "before", "after", "run"]


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a duplicated substring of ``length`` UTF-8 bytes.

    Returns one row per input row: ``doc_id, n_bytes, removed, kept_bytes``. ``removed`` lists the
    merged byte spans as ``start, end``. ``kept_bytes`` is binary, as a span may split a character.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Null text is treated as empty, and text is never truncated.
    Each row is a separate document, even with a null or shared ``doc_id``, so identical rows count
    as duplicates of each other. Other columns are ignored, and empty input gives empty output.
    """
    if not PREFIX_BYTES <= length <= 4096:
        raise ValueError(f"length must be from {PREFIX_BYTES} to 4096 bytes")
    prepare_tasks(docs.sparkSession)
    texts = docs.selectExpr(
        "coalesce(bigint(doc_id), xxhash64(text)) AS doc",
        f"if(doc_id IS NULL, {_NO_ID}, hash(text)) AS variant",
        "binary(coalesce(text, '')) AS bytes",
    )
    anchors = (
        repartition_if_needed(texts)
        .sortWithinPartitions(*_KEY)
        .mapInArrow(
            lambda batches: (_find_anchors(batch, length) for batch in batches),
            "doc bigint, variant bigint, lead bigint, at int, before int, after int, run int, "
            "repeats boolean",
        )
        .transform(_filter_duplicates, "lead")
        .groupBy(*_KEY)
        .agg(F.collect_set(F.struct(*_ANCHOR_COLUMNS)).alias("anchors"))
    )
    # Both joins read the same columns, so the exchange is reused and the text is shuffled once.
    texts = texts.repartition(*_KEY)
    spans = (
        texts.join(anchors, _KEY)
        .select(*_KEY, F.inline(let(F.col("bytes"), _extract_suffixes)))
        .repartitionByRange(F.expr(_PREFIX_EXPR), "doc", "at")
        .transform(_search_buckets, length)
        # Confirmed duplicates have a null digest, so salt them by position to avoid skew.
        .transform(
            _filter_duplicates,
            "digest",
            F.when(F.col("repeats"), F.hash("doc", "start")),
        )
        .groupBy(*_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    return (
        texts.join(spans, _KEY, "left")
        .selectExpr(f"if(variant = {_NO_ID}, NULL, doc) AS doc_id", "bytes", "spans")
        .mapInArrow(
            lambda batches: map(_remove_spans, batches),
            "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
            "kept_bytes binary",
        )
    )


def _search_buckets(suffixes: DataFrame, length: int) -> DataFrame:
    """Sort each partition of suffixes and apply ``_find_repeated_windows`` to its buckets."""
    return suffixes.sortWithinPartitions(
        F.expr(_PREFIX_EXPR), *suffixes.columns
    ).mapInArrow(
        lambda batches: (
            _find_repeated_windows(bucket, length)
            for bucket in _split_into_buckets(batches)
        ),
        "doc bigint, variant bigint, start bigint, end bigint, digest binary, repeats boolean",
    )


def _filter_duplicates(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Keep rows that are flagged as ``repeats`` or whose ``key`` occurs more than once."""
    has_duplicate_key = F.count("*").over(Window.partitionBy(*key)) > 1
    return rows.withColumn("repeats", F.col("repeats") | has_duplicate_key).filter(
        "repeats"
    )


def _extract_suffixes(text: Column) -> Column:
    """Extract each anchor's suffix and left context, limited to the bytes its windows cover."""
    return F.transform(
        "anchors",
        lambda a: F.struct(
            a["at"].alias("at"),
            a["run"].alias("run"),
            F.substring(text, a["at"] - a["before"] + 1, a["before"]).alias("context"),
            F.substring(text, a["at"] + 1, a["after"]).alias("suffix"),
        ),
    )


def _group_equal_values(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group equal values, returning first indices, inverse indices and group sizes."""
    return np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )[1:]


def _find_anchors(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return one row per anchor, with how many bytes its windows cover ``before`` and ``after`` it.

    ``lead`` is the prefix hash. When a prefix repeats within the batch, only the first anchor
    keeps that hash. The rest are salted so that a very common passage does not create a hot key.
    """
    data, offsets = flatten_bytes(batch["bytes"])
    anchors = [
        _find_segment_anchors(
            data[start : start + _SEGMENT_BYTES], offsets - start, length
        )
        for start in range(0, len(data) - length + 1, _SEGMENT_BYTES - length + 1)
    ]
    row, hashes, *fields = np.concatenate(
        [np.empty((6, 0), np.int64), *anchors], axis=1
    )
    first_idx, inverse, counts = _group_equal_values(hashes)
    columns = {name: batch[name].take(row) for name in _KEY}
    columns["lead"] = hashes + (np.arange(len(hashes)) - first_idx[inverse])
    columns |= {
        name: values.astype(np.int32) for name, values in zip(_ANCHOR_COLUMNS, fields)
    }
    return pa.record_batch(
        columns | {"repeats": (counts[inverse] > 1) | (columns["run"] > 0)}
    )


def _find_segment_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the anchors of the windows in ``data`` as ``row, lead, at, before, after, run``."""
    minimizers = _minimizer_positions(data, length)
    first = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    last, pos = np.append(first[1:], len(minimizers)) - 1, minimizers[first].astype(
        np.int64
    )
    row = np.searchsorted(offsets, pos, side="right") - 1
    first, last = np.maximum(first, offsets[row]), np.minimum(
        last, offsets[row + 1] - length
    )
    row, pos, first, last = (
        values[first <= last] for values in (row, pos, first, last)
    )

    hashes = np.zeros(len(pos), np.uint64)
    for word in sliding_window_view(data, PREFIX_BYTES)[pos].view(np.uint64).T:
        hashes = mix_bits(hashes + word)

    # Periodic text has one anchor per period. An anchor that repeats its predecessor is merged into
    # it, and ``run`` records the repeat length in bytes from the merged anchor's first window.
    period = last - first + 1
    is_repeat = np.zeros(len(pos) + 1, bool)
    candidates = (
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (first[1:] - first[:-1] == period[1:])
        )
        + 1
    )
    candidates = candidates[row[candidates] == row[candidates - 1]]
    for shift in set(period[candidates].tolist()):
        idx = candidates[period[candidates] == shift]
        mismatches = np.append(0, np.cumsum(data[shift:] != data[:-shift]))
        is_repeat[idx] = (
            mismatches[first[idx] - shift] == mismatches[last[idx] + length - shift]
        )
    run_starts = np.flatnonzero(~is_repeat)
    run_starts, run_ends = run_starts[:-1], run_starts[1:] - 1
    run_lengths = np.where(
        run_ends > run_starts, last[run_ends] + length - first[run_starts], 0
    )
    fields = (
        row,
        hashes.view(np.int64),
        pos - offsets[row],
        pos - first,
        last + length - pos,
    )
    return np.stack([*(values[run_starts] for values in fields), run_lengths])


def _minimizer_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return the position of each window's leftmost minimum-hash ``PREFIX_BYTES`` substring."""
    hashes = np.ndarray(len(data) - 3, "<u4", data, strides=1) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    for step, factor in (
        (4, 0x85EBCA6B),
        (8, 0xC2B2AE35),
        (16, 0x27D4EB2F),
        (16, 0x165667B1),
    ):
        hashes = hashes[:-step] * factor + hashes[step:]
    minima = hashes & 0xFFFF0000 | np.arange(len(hashes), dtype=np.uint32)
    covered = 1
    num_candidates = length - PREFIX_BYTES + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint16)


def _split_into_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition of suffixes into contiguous buckets."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= BUCKET_SUFFIXES:
            yield pa.concat_batches(buffered)
            buffered = []
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _find_repeated_windows(bucket: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return a bucket's duplicate spans, plus digests of windows that may match across buckets."""
    suffixes, suffix_starts = flatten_bytes(bucket["suffix"])
    contexts, context_starts = flatten_bytes(bucket["context"])
    order, suffix_lcp = sort_strings(suffixes, np.diff(suffix_starts))
    reversed_order, context_lcp = sort_strings(
        contexts[::-1], np.diff(context_starts)[::-1]
    )
    context_rank = np.argsort(reversed_order)[::-1][order]
    after = np.diff(suffix_starts)[order]
    before = np.diff(context_starts)[order]
    pos, run = (
        bucket[name].to_numpy()[order].astype(np.int64) for name in ("at", "run")
    )
    prefix_group = np.cumsum(suffix_lcp < PREFIX_BYTES)
    on_boundary = (prefix_group == prefix_group[0]) | (prefix_group == prefix_group[-1])

    # All windows of an anchor overlap, so its duplicate windows merge into a single span.
    start = np.where(run > 0, pos - before, pos)
    end = np.where(run > 0, pos - before + run, pos)
    candidates, candidate_starts, digests = [], [], []
    for offset in range(before.max() + 1):
        active = np.flatnonzero((before >= offset) & (after >= length - offset))
        suffix_group = np.cumsum(suffix_lcp < length - offset)[active]
        context_group = np.cumsum(context_lcp < offset)[context_rank[active]]
        first_idx, inverse, counts = _group_equal_values(
            suffix_group << 32 | context_group
        )
        duplicates = active[counts[inverse] > 1]
        start[duplicates] = np.minimum(start[duplicates], pos[duplicates] - offset)
        end[duplicates] = np.maximum(end[duplicates], pos[duplicates] - offset + length)

        distinct = active[first_idx][on_boundary[active[first_idx]]]
        candidates.append(distinct)
        candidate_starts.append(pos[distinct] - offset)
        left_bytes = contexts[
            context_starts[order[distinct] + 1, None] + np.arange(-offset, 0)
        ]
        right_bytes = suffixes[
            suffix_starts[order[distinct], None] + np.arange(length - offset)
        ]
        window_digests = map(
            xxhash.xxh3_128_digest, np.hstack([left_bytes, right_bytes])
        )
        digests.append(pa.array(window_digests, pa.binary()))

    confirmed = np.flatnonzero(start < end)
    candidate_starts = np.concatenate(candidate_starts)
    rows = order[np.concatenate([confirmed, *candidates])]
    return pa.record_batch(
        {name: bucket[name].take(rows) for name in _KEY}
        | {
            "start": np.append(start[confirmed], candidate_starts),
            "end": np.append(end[confirmed], candidate_starts + length),
            "digest": pa.concat_arrays(
                [pa.nulls(len(confirmed), pa.binary()), *digests]
            ),
            "repeats": np.arange(len(rows)) < len(confirmed),
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's sorted spans where they overlap or touch, and remove their bytes."""
    data, offsets = flatten_bytes(batch["bytes"])
    spans, row = (
        batch["spans"].flatten(),
        batch["spans"].value_parent_indices().to_numpy(),
    )
    start, end = (
        spans.field(name).to_numpy() + offsets[row] for name in ("start", "end")
    )
    end = np.maximum.accumulate(end)
    is_run_start = np.ones(len(row), bool)
    is_run_start[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    row, start, end = (
        row[is_run_start],
        start[is_run_start],
        end[np.roll(is_run_start, -1)],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(data)]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    first_run = np.searchsorted(row, np.arange(len(offsets))).astype(np.int32)
    kept_offsets = (offsets - np.append(0, np.cumsum(end - start))[first_run]).astype(
        np.int32
    )
    runs = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(first_run, runs),
            "kept_bytes": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
        }
    )
