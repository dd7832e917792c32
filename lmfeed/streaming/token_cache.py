"""Maintain a token cache from a change feed of added, edited and deleted source files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lmfeed.operators.changes import changed_examples
from lmfeed.operators.examples import TRAINING_COLUMNS
from lmfeed.settings import DEFAULTS
from lmfeed.sources.token_cache import cache_entry, live_cache, merge_examples
from lmfeed.streaming.jobs import StreamJob, start
from lmfeed.vocabulary import Vocabulary

_SCHEMA = """
    example_id bigint, change_id bigint, input_ids array<int>, attention_mask array<int>,
    labels array<int>"""


def stream_token_cache(
    changes: DataFrame,
    feed_name: str,
    vocabulary: Vocabulary,
    cache_dir: str,
    max_length: int = DEFAULTS.max_length,
    split: str = "train",
    interval: str | None = None,
) -> StreamJob:
    """Merge a stream of ``code_changes`` into an initially empty cache for ``split``.

    Each micro-batch encodes and writes only its own files. The stream is stateless: the cache keeps
    each file's latest change, including deletes, so an older change arriving late has no effect. A
    different ``feed_name``, vocabulary or length builds a new cache from the start of the feed.
    """
    source = {"changes": feed_name, "split": split}
    entry = cache_entry(changes.sparkSession, cache_dir, source, vocabulary, max_length)
    cache = live_cache(entry)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_examples(
            cache, changed_examples(batch_df, vocabulary, max_length, split), batch_id
        )

    def read_cache() -> DataFrame:
        return cache.read(if_absent=_SCHEMA).select(
            "example_id", "change_id", *TRAINING_COLUMNS
        )

    return StreamJob(
        start(changes.writeStream.foreachBatch(upsert_batch), entry.path, interval),
        read_cache,
    )
