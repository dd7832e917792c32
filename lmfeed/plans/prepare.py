"""Jobs that tokenize and cache a corpus, refresh the token cache, and validate tokenized rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.encoding import limit_batch_size
from lmfeed.operators.changes import changed_examples
from lmfeed.operators.examples import (
    TRAINING_COLUMNS,
    encode_examples,
    ensure_tokenized,
    is_tokenized,
)
from lmfeed.operators.json_lines import parse_json_lines
from lmfeed.operators.partitioning import plan_repartitioning
from lmfeed.operators.token_checks import with_validation_errors
from lmfeed.settings import DEFAULTS, require_positive
from lmfeed.sources.file_order import find_text_files, read_lines
from lmfeed.sources.readings import merge_read_specs
from lmfeed.sources.shard_cache import ShardCache
from lmfeed.sources.source import CorpusSource, OpenCorpus
from lmfeed.sources.store import Table
from lmfeed.sources.token_cache import (
    PreparedExamples,
    cache_entry,
    get_or_create_token_cache,
    content_signature,
    live_cache,
    merge_examples,
    read_token_cache,
    write_token_cache,
)
from lmfeed.vocabulary import Vocabulary

log = logging.getLogger(__name__)

# Files are encoded in chunks sized to keep all cores busy for a few minutes. An interrupted job
# loses at most one chunk of work.
CHUNK_BYTES_PER_CORE = 2 << 30
FILES_PER_PIECE = 100_000


def prepare_corpus(
    spark: SparkSession,
    source: CorpusSource | str,
    vocabulary: Vocabulary,
    cache_dir: str,
    max_length: int = DEFAULTS.max_length,
    batch_size: int = DEFAULTS.encode_batch_size,
) -> PreparedExamples:
    """Encode ``source``, or a folder's train split, as fixed-length examples in ``cache_dir``.

    The same call handles initial and incremental runs. Tokens are cached per file, so only new or
    modified files are encoded, and an interrupted job resumes with the uncached files. Changing the
    vocabulary or length re-encodes everything. A pre-tokenized corpus is passed through without
    caching. ``batch_size`` is the number of texts a task holds at once and does not affect results.
    """
    require_positive(max_length=max_length)
    corpus = OpenCorpus(
        spark, CorpusSource(source) if isinstance(source, str) else source
    )
    source = corpus.source
    source_files = corpus.whole_files()
    entry, shard_entry = (
        cache_entry(spark, cache_dir, source_key, vocabulary, max_length)
        for source_key in (corpus.identity(), corpus.way_of_reading())
    )
    shard_cache = ShardCache(spark, shard_entry.path)
    cached = read_token_cache(entry)
    # An empty entry may mean the split is unknown, which can only be detected by loading the corpus.
    if cached and (source.allow_empty or not cached.examples.isEmpty()):
        log.info("serving %s from %s", source.location, entry.path)
        return replace(cached, files=source_files and shard_cache.report(source_files))

    def encode(texts: DataFrame) -> DataFrame:
        return encode_examples(texts, "text", vocabulary, max_length, batch_size)

    with limit_batch_size(spark, batch_size):
        if corpus.gains_from_shards() and (
            synced := _sync_shards(corpus, shard_cache, entry, encode)
        ):
            return synced
        input_df = corpus.training_input()
        examples = ensure_tokenized(
            input_df, vocabulary, max_length, "example_id", "text", batch_size
        )
        if is_tokenized(input_df):
            log.info("%s is already tokenized", source.location)
            return PreparedExamples(examples, entry.name)
        log.info("encoding %s into %s", source.location, entry.path)
        file_report = source_files and source_files.files.select(
            "path", F.lit("encoded").alias("status")
        )
        return replace(write_token_cache(examples, entry), files=file_report)


def _sync_shards(
    corpus: OpenCorpus,
    shard_cache: ShardCache,
    entry: Table,
    encode: Callable[[DataFrame], DataFrame],
) -> PreparedExamples | None:
    """Encode files missing from ``shard_cache``. Return None for a pre-tokenized or empty corpus."""
    source_files = corpus.whole_files()
    missing = shard_cache.missing(source_files)
    read_specs = [part.reading for part in shard_cache.parts(source_files)]
    chunk_bytes = CHUNK_BYTES_PER_CORE * entry.spark.sparkContext.defaultParallelism
    for chunk in missing.pieces(chunk_bytes, FILES_PER_PIECE):
        inputs = corpus.inputs_of(chunk, corpus.source.split, allow_empty=True)
        if all(chunk_input.rows.isEmpty() for chunk_input in inputs):
            continue
        read_spec = merge_read_specs(
            [*read_specs, *(chunk_input.reading for chunk_input in inputs)]
        )
        if read_spec.is_tokenized:
            return None
        log.info(
            "encoding %d of the %d files of %s",
            chunk.count,
            source_files.count,
            source_files.folder.root,
        )
        texts = reduce(
            DataFrame.unionByName,
            (_repartition_texts(chunk_input.rows) for chunk_input in inputs),
        )
        shard_cache.store(chunk, encode(texts), read_spec)
        read_specs = [read_spec]
    if not (parts := shard_cache.parts(source_files)):
        return None
    merge_read_specs([part.reading for part in parts])
    source_files.require_rows(sum(part.examples for part in parts))
    file_report = shard_cache.report(source_files, missing)
    examples = shard_cache.assemble(entry, source_files, parts)
    return PreparedExamples(
        examples, entry.name, cache_hit=False, entry=entry, files=file_report
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition like ``repartition_if_needed``, first assigning ids in read order if absent."""
    parts = []
    for part, num_partitions in plan_repartitioning(texts):
        if "example_id" not in part.columns:
            part = part.select(F.monotonically_increasing_id().alias("example_id"), "*")
        part = part.select("example_id", "text", "_file", "_offset")
        parts.append(
            part.repartition(num_partitions, "example_id") if num_partitions else part
        )
    return reduce(DataFrame.union, parts)


def prepare_json_lines(
    spark: SparkSession,
    lines: DataFrame | str,
    vocabulary: Vocabulary,
    cache_dir: str,
    max_length: int = DEFAULTS.max_length,
    split: str = "train",
) -> PreparedExamples:
    """Prepare a split of JSON Lines shards that have no ids and may contain malformed lines.

    ``lines`` is a ``shard_lines`` table or a folder of ``<split>/<file>`` shards. Examples keep
    their ``shard`` and ``line_no``. Rejected lines are written to ``quarantine_table(entry)``.
    """
    if isinstance(lines, str):
        source_files = find_text_files(spark, lines, split)
        signature = source_files.signature
    else:
        lines = lines.filter(F.col("shard").startswith(f"{split}/"))
        signature = content_signature(lines)
    source_key = {"json_lines": signature, "split": split}
    entry = cache_entry(spark, cache_dir, source_key, vocabulary, max_length)

    def build_examples() -> DataFrame:
        raw_lines = lines
        if isinstance(lines, str):
            raw_lines = read_lines(spark, source_files, keep_byte_order_mark=False)
        parsed = parse_json_lines(raw_lines.withColumnRenamed("text", "raw_line"))
        log.info(
            "taking the text of split %s from member %r", split, parsed.text_member
        )
        quarantine_table(entry).replace(parsed.rejected)
        return encode_examples(parsed.texts, "text", vocabulary, max_length)

    return get_or_create_token_cache(entry, build_examples)


def quarantine_table(entry: Table) -> Table:
    """Return the quarantine table of a cache entry created by ``prepare_json_lines``."""
    return Table(entry.spark, entry.path, "quarantine")


def refresh_token_cache(
    spark: SparkSession,
    source: CorpusSource,
    changes: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    max_length: int = DEFAULTS.max_length,
) -> DataFrame:
    """Merge a ``code_changes`` table into the cache of ``source`` and return the updated cache.

    Only changed files are encoded and written. The merge is idempotent, and changes may arrive out
    of order across multiple calls. ``change_id`` identifies the change behind an example, if any.
    """
    if not source.is_one_split:
        raise ValueError(f"changes apply to one whole split, not to {source.split!r}")
    entry = prepare_corpus(spark, source, vocabulary, cache_dir, max_length).entry
    if entry is None:
        raise ValueError(
            f"{source.location} is already tokenized, so it has no cache to refresh"
        )
    cache = live_cache(entry)
    merge_examples(
        cache, changed_examples(changes, vocabulary, max_length, source.split)
    )
    return cache.read().select("example_id", *TRAINING_COLUMNS, "change_id")


def validate_token_rows(
    rows: DataFrame, output_dir: str, vocabulary_size: int, context_length: int
) -> tuple[DataFrame, DataFrame]:
    """Split tokenized rows into valid rows and quarantined rows with a ``problems`` column.

    Both outputs are partitions of a single write, so each row appears in exactly one of them.
    """
    validated_df = with_validation_errors(
        rows, vocabulary_size, context_length
    ).selectExpr("*", "if(size(problems) = 0, 'clean', 'quarantine') AS verdict")
    stored_df = Table(rows.sparkSession, output_dir).replace(
        validated_df, partition_by=["verdict"]
    )
    clean_df = stored_df.filter("verdict = 'clean'").drop("verdict", "problems")
    return clean_df, stored_df.filter("verdict = 'quarantine'").drop("verdict")
