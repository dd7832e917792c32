"""Cache tokenized examples, keyed by a fingerprint of their input and settings.

Changing the input, vocabulary or maximum length changes the key, so stale tokens are never served.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lmfeed.functions.sql import named, quoted
from lmfeed.operators.changes import CHANGE_PRECEDENCE
from lmfeed.operators.partitioning import join_lookup, hash_salt
from lmfeed.sources import files
from lmfeed.sources.compaction import CompactionResult, compact, needs_compaction
from lmfeed.sources.store import KeyedTable, Table
from lmfeed.vocabulary import Vocabulary

log = logging.getLogger(__name__)

# The subfolder of a cache entry that stores its incremental changes.
LIVE = "live"


@dataclass(frozen=True)
class PreparedExamples:
    """Prepared examples and their provenance."""

    examples: DataFrame
    recipe: str  # fingerprint of the input and settings that determine the examples
    cache_hit: bool = False
    entry: Table | None = None  # None for a pre-tokenized corpus
    files: DataFrame | None = None  # path and status: reused, encoded or dropped

    def examples_with_files(self) -> DataFrame:
        """Add each example's source file ``path`` and ``status`` (null unless cached per file)."""
        records_df = self.entry.records(self.entry.current())
        path_expr = "_file" if "_file" in records_df.columns else "string(NULL)"
        df = records_df.select(*self.examples.columns, *named(path=path_expr))
        return join_lookup(
            df, self.files, ["path"], hash_salt(self.entry.spark, "example_id")
        )


def content_signature(df: DataFrame) -> str:
    """Return a checksum of ``df`` that is independent of row order. Requires a full scan."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    checksum_expr = f"sum(cast(xxhash64({hash_args}) AS decimal(38, 0)))"
    count, checksum = df.selectExpr("count(*)", checksum_expr).first()
    return f"{df.schema.simpleString()}:{count}:{checksum}"


def fingerprint(params: Mapping) -> str:
    """Return a short hash of JSON-serializable ``params`` that is stable across sessions."""
    return hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()[:32]


def cache_entry(
    spark: SparkSession,
    cache_dir: str,
    source: Mapping,
    vocabulary: Vocabulary,
    max_length: int,
) -> Table:
    """Return the entry for these settings. ``source`` is JSON metadata identifying the input."""
    params = {
        "source": source,
        "vocabulary": vocabulary.identity(spark),
        "max_length": max_length,
    }
    return Table(spark, cache_dir, fingerprint(params))


def write_token_cache(examples_df: DataFrame, entry: Table) -> PreparedExamples:
    """Write ``examples_df`` to ``entry`` and return the stored examples."""
    return PreparedExamples(
        entry.replace(examples_df), entry.name, cache_hit=False, entry=entry
    )


def read_token_cache(entry: Table) -> PreparedExamples | None:
    """Return the examples cached in ``entry``, or None if it is missing or incomplete."""
    return (
        PreparedExamples(entry.read(), entry.name, True, entry)
        if entry.exists()
        else None
    )


def get_or_create_token_cache(
    entry: Table, prepare: Callable[[], DataFrame]
) -> PreparedExamples:
    """Read ``entry``, calling ``prepare`` to populate it only if it is missing or incomplete."""
    return read_token_cache(entry) or write_token_cache(prepare(), entry)


def live_cache(entry: Table) -> KeyedTable:
    """Return a cache that applies corpus changes on top of the rows of ``entry``, if any.

    ``entry`` itself is not modified, so it still matches the input it was built from.
    """
    table_args = entry.spark, entry.path, LIVE
    return KeyedTable(
        *table_args, key=["example_id"], precedence=CHANGE_PRECEDENCE, base=entry
    )


def merge_examples(
    cache: KeyedTable, examples_df: DataFrame, batch_id: int | None = None
) -> None:
    """Merge changed examples, compacting the cache before reads would need a full shuffle."""
    cache.merge(examples_df, batch_id)
    if needs_compaction(cache):
        compact(cache)


def compact_token_cache(spark: SparkSession, cache_dir: str) -> list[CompactionResult]:
    """Compact every live cache in ``cache_dir`` to one record per source file.

    This does not read or tokenize the corpus. A deleted file keeps a tombstone without token
    arrays, so a late-arriving change cannot restore it. Merges and streams can continue during and
    after compaction.
    """
    entry_paths = (
        files.join(cache_dir, name) for name in ("", *files.names(spark, cache_dir))
    )
    caches = (Table(spark, entry_path, LIVE) for entry_path in entry_paths)
    compactions = [compact(cache) for cache in caches if cache.exists()]
    for result in compactions:
        log.info("compacted %s from %s to %s", result.path, result.before, result.after)
    return compactions
