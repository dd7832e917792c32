"""Find periodic runs (tandem repeats) of words in texts, and collapse each to a single period.

Scraped and generated texts can repeat a word, a line or whole pages many times. Every document is
split into overlapping tiles, once per octave (power-of-two range) of periods. Tiles are processed
independently, and their fragments are shuffled by document and period and merged into whole runs.
The cost is O(n log n) for a document of n words, with no limit on the period length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.arrays import iter_utf8_bytes
from lmfeed.llm.periodic_tiles import LOCKSTEP_WORDS, WORD_ID_DTYPE, find_run_fragments
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import fits_broadcast, repartition_if_needed
from lmfeed.session import materialize

# Tiles of longer texts are rebalanced across tasks. Other tiles stay in the task that creates them.
LONG_TEXT_BYTES = 1 << 16


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, tile_words: int = 4096
) -> DataFrame:
    """Add ``runs``: the zero-based ``start``, ``length`` and ``period`` of each run, in words.

    A run is a maximal span of words with smallest period q, at least ``min_repeats`` times q and
    at least ``min_words`` words long. Words are compared exactly. Runs may overlap or nest, and
    are sorted by start and then period. ``tile_words`` does not affect the result.

    All rows are preserved. A null or wordless text has no runs. Rows with a null or duplicate
    ``doc_id`` each get the runs of their own text. Other columns pass through, but an existing
    ``runs`` column is replaced.
    """
    if min_repeats < 3:
        raise ValueError(f"min_repeats must be at least 3, not {min_repeats}")
    if tile_words < 1 or tile_words.bit_count() > 1:
        raise ValueError(f"tile_words must be a power of two, not {tile_words}")
    prepare_tasks(docs.sparkSession)

    def find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (find_run_fragments(batch, min_repeats, min_words) for batch in batches)

    texts = docs.select("doc_id", "text")
    n_bytes = F.octet_length("text")
    short_doc_tiles = _split_into_tiles(
        repartition_if_needed(texts.filter(n_bytes <= LONG_TEXT_BYTES)),
        min_repeats,
        tile_words,
    )
    long_doc_tiles = _split_into_tiles(
        texts.filter(n_bytes > LONG_TEXT_BYTES), min_repeats, tile_words
    )
    fragments = short_doc_tiles.union(long_doc_tiles.hint("rebalance")).mapInArrow(
        find_fragments, "doc binary, period bigint, start bigint, end bigint"
    )
    doc_runs = materialize(_merge_fragments(fragments, min_repeats, min_words))
    doc_runs = doc_runs.hint(
        "broadcast" if fits_broadcast(doc_runs) else "shuffle_hash"
    )
    docs = docs.drop("runs")
    joined = docs.join(doc_runs, _document_key(docs) == doc_runs["doc"], "left")
    return joined.select(
        docs["*"], F.coalesce(doc_runs["runs"], F.array()).alias("runs")
    )


def collapse_periodic_runs(docs: DataFrame, **options: int) -> DataFrame:
    """Apply ``find_periodic_runs`` and add ``collapsed``: the text with one period of each run.

    A word and its preceding whitespace are removed if the word lies in any run past that run's
    first period. The rest of the text is unchanged, and a null text stays null. An existing
    ``collapsed`` column is replaced.
    """
    with_runs = find_periodic_runs(docs, **options)

    @F.arrow_udf("binary")
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_repeats, iter_utf8_bytes(texts), runs.to_pylist()), pa.binary()
        )

    has_runs = F.size("runs") > 0
    collapsed = collapse(F.when(has_runs, F.col("text")), "runs").cast("string")
    return with_runs.withColumn(
        "collapsed", F.when(has_runs, collapsed).otherwise(F.col("text"))
    )


def _document_key(docs: DataFrame) -> Column:
    """Hash the id and text into a join key, so duplicate texts with different ids cause no skew."""
    return F.unhex(
        F.md5(F.concat(F.xxhash64(docs["doc_id"]), F.lit(":"), docs["text"]))
    )


def _split_into_tiles(texts: DataFrame, min_repeats: int, tile_words: int) -> DataFrame:
    """Split texts into tiles that overlap enough for adjacent tiles to find any truncated run."""
    width = WORD_ID_DTYPE.itemsize
    n_words = f"(length(words) div {width})"
    octaves = f"sequence(0, length(bin({n_words} div {min_repeats})) - 1)"
    start = "greatest(first - scale, 0)"
    end = f"first + stride + 4 * scale + {LOCKSTEP_WORDS}"
    tile = f"substr(words, {width} * {start} + 1, {width} * (least({end}, {n_words}) - {start}))"
    word_ids = F.arrow_udf(_encode_word_ids, "binary")("text")
    return (
        texts.select(_document_key(texts).alias("doc"), word_ids.alias("words"))
        .selectExpr("*", f"explode({octaves}) AS octave")
        .selectExpr("*", "shiftleft(1L, octave) AS scale")
        .selectExpr("*", f"greatest({tile_words}, 8 * scale) AS stride")
        .selectExpr(
            "*", f"explode(sequence(0L, greatest({n_words} - 1, 0), stride)) AS first"
        )
        .selectExpr("doc", "scale", "first", "stride", f"{tile} AS words")
    )


def _encode_word_ids(texts: pa.Array) -> pa.Array:
    """Dictionary-encode the words of each text as packed integer ids."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_ids = (
        tokens.dictionary_encode().indices.to_numpy()[is_word].astype(WORD_ID_DTYPE)
    )
    offsets = (
        np.cumsum(np.append(0, is_word))[token_lists.offsets.to_numpy()]
        * WORD_ID_DTYPE.itemsize
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(word_ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
        pa.binary()
    )


def _merge_fragments(
    fragments: DataFrame, min_repeats: int, min_words: int
) -> DataFrame:
    """Merge overlapping or adjacent fragments of equal period, and collect the runs by document."""
    window_spec = "PARTITION BY doc, period ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sorted_runs = "array_sort(collect_list(struct(start, period, length)))"
    return (
        fragments.distinct()
        .selectExpr("*", f"if(start <= {prev_max_end}, 0, 1) AS opens")
        .selectExpr(
            "*", f"sum(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run"
        )
        .groupBy("doc", "period", "run")
        .agg(*named(start="min(start)", length="max(end) + period - min(start)"))
        .filter(f"length >= greatest({min_words}, {min_repeats} * period)")
        .groupBy("doc")
        .agg(
            *named(
                runs=f"transform({sorted_runs}, r -> struct(r.start, r.length, r.period))"
            )
        )
    )


def _remove_repeats(text: bytes, runs: list[dict]) -> bytes:
    word_ends = np.fromiter(
        (word.end() for word in re.finditer(rb"\S+", text)), np.int64
    )
    repeats = sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    )
    segments, offset = [], 0
    for start, stop in repeats:
        segments.append(text[offset : word_ends[start - 1]])
        offset = max(offset, word_ends[stop - 1])
    return b"".join([*segments, text[offset:]])
