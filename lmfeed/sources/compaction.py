"""Compact the accumulated changes in a merged table into one record per key.

A compacted table is hash-partitioned by key into segments. Only rows not yet in a segment are
shuffled: all rows on the first run, and only new changes after that. Affected segments are then
rewritten one at a time, each committed as its own version, so an interruption loses at most one
segment's work. Tombstones are retained so that a late-arriving older change cannot restore a
deleted key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.operators.ordering import latest_per_key
from lmfeed.operators.partitioning import keys_fit_broadcast
from lmfeed.sources import files
from lmfeed.sources.store import Table, Version, apply_changes

SEGMENT_BYTES = 64 << 30
TARGET_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class StorageStats:
    """Storage usage of a table's current version."""

    records: int
    files: int
    bytes: int


@dataclass(frozen=True)
class CompactionResult:
    path: str
    before: StorageStats
    after: StorageStats
    records: DataFrame  # stored records after compaction, one per key


def compact(table: Table) -> CompactionResult:
    """Compact a table written by merges. No configuration is needed beyond the table's path.

    Query results are unaffected, both now and after later merges, and merges can run
    concurrently. This is a no-op if the table is already compacted.
    """
    version = table.current()
    if version is None or version.merge_rule is None:
        raise ValueError(f"{table.path} is no table of merged changes")
    before = get_storage_stats(table, version)
    compacted = version
    num_segments = max(
        len(version.segments), 1 << (before.bytes // SEGMENT_BYTES).bit_length()
    )
    if version.parts or num_segments != len(version.segments):
        compacted = _partition_into_segments(table, version, num_segments, before.bytes)
    for segment_id, folders in enumerate(compacted.segments):
        if len(folders) > 1:
            compacted = _rewrite_segment(table, compacted, segment_id)
    after = before if compacted is version else get_storage_stats(table, compacted)
    return CompactionResult(table.path, before, after, table.records(compacted))


def needs_compaction(table: Table) -> bool:
    """Return whether too many keys changed to broadcast, forcing a full shuffle on every read."""
    version = table.current()
    _, change_dirs = table.layers(version)
    changed_keys_df = table.scan(version.schema, change_dirs).select(
        *version.merge_rule.key
    )
    return bool(change_dirs) and not keys_fit_broadcast(changed_keys_df)


def get_storage_stats(table: Table, version: Version) -> StorageStats:
    base = table.base_of(version)
    folders = [*(base[1].folders if base else []), *version.folders]
    files_df = table.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    num_files, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    return StorageStats(table.records(version).count(), num_files, total_bytes)


def _partition_into_segments(
    table: Table, version: Version, count: int, size: int
) -> Version:
    """Hash-partition unsegmented rows, adding one directory to each segment that receives rows."""
    rule = version.merge_rule
    cores = table.spark.sparkContext.defaultParallelism
    if count == len(version.segments):
        pending_df, segments = (
            table.scan(version.schema, version.parts),
            version.segments,
        )
        size = sum(files.size(table.spark, part) for part in version.parts)
    else:
        pending_df, segments = table.records(version), [[]] * count
    segment_col = F.pmod(F.hash(*rule.key), F.lit(count)).alias("_segment")
    affected_ids = {n for (n,) in pending_df.select(segment_col).distinct().collect()}
    draft = table.rewrite_of(version)
    segments = [
        (
            [*folders, files.join(draft.own_rows, f"_segment={n}")]
            if n in affected_ids
            else folders
        )
        for n, folders in enumerate(segments)
    ]
    # Spark uses the same hash, so with a multiple of the segment count each task writes one segment.
    num_tasks = (
        max(size // TARGET_FILE_BYTES, min(cores, size >> 20)) // count * count + count
    )
    latest_df = latest_per_key(
        pending_df.repartition(num_tasks, *rule.key), rule.key, rule.precedence
    )
    draft = replace(draft, schema=pending_df.schema, parts=[], segments=segments)
    return table.commit(
        draft, latest_df.select("*", segment_col), partition_by=["_segment"]
    )


def _rewrite_segment(table: Table, version: Version, number: int) -> Version:
    base_dir, *change_dirs = version.segments[number]
    base_df = table.scan(version.schema, [base_dir])
    changes_df = table.scan(version.schema, change_dirs)
    draft = table.rewrite_of(version)
    segments = list(version.segments)
    segments[number] = [draft.own_rows]
    merged_df = apply_changes(base_df, changes_df, version.merge_rule)
    return table.commit(replace(draft, segments=segments), merged_df)
