"""Word-based language identification with backoff to character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known n-grams, and a text's score is the sum over its words.
The method follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method" (2016).

The model is a table. Small models are broadcast so that documents are scored map-side. Large models
stay distributed and are joined to the distinct words of the corpus, with the same result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmfeed.functions.sql import named, quoted
from lmfeed.llm.arrays import SpanHasher, iter_chunks, true_runs, expand_ranges
from lmfeed.llm.columns import uniform
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# N-gram lengths in backoff order. Order 0 denotes whole words.
GRAM_ORDERS = (5, 4, 3, 2, 1)
# Log frequency assigned to a feature not seen in a language. For large samples it is lowered to a
# tenth of the frequency of a feature seen once, so that every observed feature has a positive gain.
UNSEEN = math.log(1e-7)
# Maximum model size to broadcast, in cells. Each cell uses about 40 bytes of worker memory.
MAX_BROADCAST_CELLS = 2_000_000

# Round gains so that floating-point summation order does not affect tie-breaking.
_GAIN_DIGITS = 6
_FEATURE_COUNTS_SCHEMA = "owner bigint, order bigint, feature bigint, count bigint"
_MARK, _LETTER = 1, 2
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_ANY_LETTER = regex.compile(r"\p{L}")


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, a combining mark or neither."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    kinds = np.zeros(len(all_chars), np.uint8)
    for kind, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return kinds


class _Words:
    """Text pieces tokenized into lowercase words, defined as runs of letters and combining marks."""

    def __init__(self, pieces: list[bytes]) -> None:
        texts = [f" {piece.decode(errors='replace').lower()} " for piece in pieces]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        kinds = _character_kinds()[code_points]
        piece_starts = np.cumsum([0, *map(len, texts[:-1])])
        self.starts, self.ends = true_runs(kinds > 0)
        self.per_piece = np.diff(
            np.searchsorted(self.starts, [*piece_starts, len(code_points)])
        )
        self.piece = np.repeat(np.arange(len(pieces)), self.per_piece)
        self.piece_has_letter = np.maximum.reduceat(kinds, piece_starts) == _LETTER
        self._hash = SpanHasher(code_points * (kinds > 0))
        self.hashes = self._hash(self.starts, self.ends).view(np.int64)

    def grams(self, words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's index in ``words`` and hash. Orders above 1 include word boundaries."""
        padding = int(order > 1)
        starts = self.starts[words] - padding
        ends = self.ends[words] + padding
        word_idx, offsets = expand_ranges(
            starts, np.maximum(ends - starts - order + 1, 0)
        )
        return word_idx, (self._hash(offsets, offsets + order) + order).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language table of gains: log frequencies minus the unseen baseline."""

    languages: list[str]  # sorted by descending frequency, which also breaks ties
    cells: DataFrame  # columns: feature, language (index into languages), gain
    size: int


@dataclass(frozen=True)
class _Scorer:
    """An in-memory copy of the model for scoring on workers."""

    languages: list[str]
    features: pd.Index
    offsets: (
        np.ndarray
    )  # CSR layout: the cells of feature i span offsets[i] to offsets[i + 1]
    cell_language: np.ndarray
    cell_gain: np.ndarray

    @classmethod
    def of(cls, model: LanguageModel) -> _Scorer:
        cells = model.cells.toArrow().sort_by(
            [("feature", "ascending"), ("language", "ascending")]
        )
        features, starts = np.unique(cells["feature"].to_numpy(), return_index=True)
        columns = (cells[name].to_numpy() for name in ("language", "gain"))
        return cls(
            model.languages, pd.Index(features), np.append(starts, len(cells)), *columns
        )

    def _mean_gains(
        self, word_idx: np.ndarray, hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its known features, and whether it has any."""
        rows = self.features.get_indexer(hashes)
        num_langs = len(self.languages)
        word_idx = word_idx[rows >= 0]
        rows = rows[rows >= 0]
        feature_idx, cell_idx = expand_ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        flat_idx = word_idx[feature_idx] * num_langs + self.cell_language[cell_idx]
        totals = np.bincount(
            flat_idx, self.cell_gain[cell_idx], size * num_langs
        ).reshape(size, num_langs)
        known_counts = np.bincount(word_idx, minlength=size)
        return totals / np.maximum(known_counts, 1)[:, None], known_counts > 0

    def _piece_gains(self, words: _Words) -> np.ndarray:
        """Sum the word gains for each text piece, scoring each distinct word once."""
        codes, vocab = pd.factorize(words.hashes)
        occurrence_idx = np.empty(len(vocab), np.int64)
        occurrence_idx[codes] = np.arange(len(codes))
        gains, is_known = self._mean_gains(np.arange(len(vocab)), vocab, len(vocab))
        for order in GRAM_ORDERS:
            unseen = np.flatnonzero(~is_known)
            ngrams = words.grams(occurrence_idx[unseen], order)
            gains[unseen], is_known[unseen] = self._mean_gains(*ngrams, len(unseen))
        num_pieces = len(words.per_piece)
        return np.column_stack(
            [
                np.bincount(words.piece, lang_gains[codes], num_pieces)
                for lang_gains in gains.T
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        gains = np.zeros((len(texts), len(self.languages)))
        word_counts = np.zeros(len(texts))
        has_letter = np.zeros(len(texts), bool)
        for rows, pieces in iter_chunks(texts):
            words = _Words(pieces)
            np.add.at(gains, rows, self._piece_gains(words))
            np.add.at(word_counts, rows, words.per_piece)
            has_letter[rows[words.piece_has_letter]] = True
        gains = gains.round(_GAIN_DIGITS)
        # Words are far from independent, so divide the gains by the square root of the word count.
        logits = (gains - gains.max(axis=1, keepdims=True)) / np.sqrt(
            word_counts.clip(1)
        )[:, None]
        best_idx = np.where(has_letter, gains.argmax(axis=1), len(self.languages))
        return pa.StructArray.from_arrays(
            [
                pa.array([*self.languages, UNDETERMINED]).take(best_idx),
                pa.array(has_letter / np.exp(logits).sum(axis=1)),
            ],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 5000, max_cells: int | None = None
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``docs_per_language`` distinct texts are downsampled to about that many
    by hashing the text. Duplicates count once. All features in the sample are kept unless
    ``max_cells`` caps the model size at some cost in accuracy. In that case, only the most frequent
    features per language and n-gram order are kept, and the rest are treated as unseen.
    """
    spark = labelled.sparkSession
    prepare_tasks(spark)
    labelled = labelled.select("lang", "text").dropna()
    distinct_docs = labelled.select("lang", F.xxhash64("text")).distinct()
    ranked_langs = (
        distinct_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    doc_counts = ranked_langs.take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_fractions = pa.table(
        {
            "lang": pa.array([lang for lang, _ in doc_counts], pa.string()),
            "owner": np.arange(len(doc_counts)),
            "share": docs_per_language / np.array([count for _, count in doc_counts]),
        }
    )
    word = F.explode(F.regexp_extract_all("text", F.lit(_WORD.pattern), 0))
    counts = materialize(
        labelled.join(F.broadcast(spark.createDataFrame(sample_fractions)), "lang")
        .where(uniform("text") < F.col("share"))
        .select("owner", "text")
        .distinct()
        .select("owner", word.alias("word"))
        .groupBy("owner", "word")
        .count()
        .mapInArrow(_count_features, _FEATURE_COUNTS_SCHEMA)
        .groupBy("owner", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )
    group_stats = counts.groupBy("owner", "order").agg(
        *named(total="sum(count)", cells="count(*)")
    )
    group_stats = group_stats.toArrow()
    fitted_lang_ids, lang_idx = np.unique(
        group_stats["owner"].to_numpy(), return_inverse=True
    )
    baseline = min(
        UNSEEN, math.log(0.1 / group_stats["total"].to_numpy().max(initial=1))
    )
    group_sizes = group_stats["cells"].to_numpy()
    if max_cells is not None:
        top_k = max_cells // (max(len(doc_counts), 1) * (len(GRAM_ORDERS) + 1))
        rank_window = Window.partitionBy("owner", "order").orderBy(
            F.desc("count"), "feature"
        )
        counts = counts.withColumn("place", F.row_number().over(rank_window))
        counts = counts.where(F.col("place") <= top_k)
        group_sizes = group_sizes.clip(max=top_k)
    totals = spark.createDataFrame(
        group_stats.append_column("language", [lang_idx.astype(np.int16)])
    )
    gain = (
        (F.log(F.col("count") / F.col("total")) - baseline).cast("float").alias("gain")
    )
    cells = counts.join(F.broadcast(totals), ["owner", "order"]).select(
        "feature", "language", gain
    )
    return LanguageModel(
        [doc_counts[lang_id].lang for lang_id in fitted_lang_ids],
        cells,
        int(group_sizes.sum()),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert word counts per ``owner`` into counts of hashed word and n-gram features."""
    for batch in batches:
        for rows, pieces in iter_chunks(batch["word"]):
            words = _Words(pieces)
            all_idx = np.arange(len(words.hashes))
            for order in (0, *GRAM_ORDERS):
                word_idx, hashes = (
                    words.grams(all_idx, order) if order else (all_idx, words.hashes)
                )
                source_rows = batch.select(["owner", "count"]).take(
                    rows[words.piece[word_idx]]
                )
                table = pa.table(source_rows).append_column("feature", [hashes])
                table = table.append_column("order", [np.full(len(hashes), order)])
                grouped = table.group_by(
                    ["owner", "order", "feature"], use_threads=False
                )
                totals = grouped.aggregate([("count", "sum")])
                yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability normalized over the model's languages.

    Only ``text`` is read, without truncation. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties go to the language with more
    training documents. Duplicate rows are preserved, and empty input produces empty output. Other
    columns pass through, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    prepare_tasks(docs.sparkSession)
    if model.size > MAX_BROADCAST_CELLS:
        return _identify_by_joins(docs, model)
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(_Scorer.of(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_scorer.value.predict(texts)

    # Mark the UDF nondeterministic so a downstream filter on the prediction does not re-evaluate it.
    predictions = repartition_if_needed(docs).withColumn(
        "score", predict.asNondeterministic()("text")
    )
    return predictions.withColumns(
        {name: F.col("score")[name] for name in ("lang_pred", "score")}
    )


def _identify_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each distinct word once by joining to the model, then aggregate per distinct text."""
    join_key = F.unhex(F.md5(docs["text"]))
    texts = docs.select(join_key.alias("key"), "text").dropDuplicates(["key"])
    schema = "key binary, word string, count bigint, has_letter boolean"
    words = materialize(texts.mapInArrow(_count_words, schema))
    words = words.withColumn("owner", F.xxhash64("word"))
    gains = (
        words.join(_word_gains(words, model), "owner")
        .groupBy("key", "language")
        .agg(*named(gain=f"round(sum(count * gain), {_GAIN_DIGITS})"))
        .groupBy("key")
        .agg(
            *named(
                gains="collect_list(gain)",
                best="min_by(language, struct(-gain, language))",
            )
        )
    )
    # Languages that match none of a text's words have no row, so pad their gains with zeros.
    padded_gains = f"gains || array_repeat(0D, {len(model.languages)} - size(gains))"
    normalizer = (
        "aggregate(gains, 0D, (sum, gain) -> sum + exp((gain - highest) / sqrt(words)))"
    )
    predictions = materialize(
        words.groupBy("key")
        .agg(*named(words="sum(count)", has_letter="bool_or(has_letter)"))
        .where("has_letter")
        .join(gains, "key", "left")
        .withColumn("gains", F.expr("coalesce(gains, array())"))
        .withColumn("gains", F.expr(padded_gains))
        .withColumn("highest", F.array_max("gains"))
        .select("key", *named(best="coalesce(best, 0)", score=f"1 / {normalizer}"))
    )
    best_lang = F.get(F.lit(model.languages), predictions["best"])
    added_columns = {
        "lang_pred": F.coalesce(best_lang, F.lit(UNDETERMINED)),
        "score": F.coalesce(predictions["score"], F.lit(0.0)),
    }
    columns = {name: docs[quoted(name)] for name in docs.columns} | added_columns
    joined = docs.join(predictions, join_key == predictions["key"], "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, pieces in iter_chunks(batch["text"]):
            texts = (piece.decode(errors="replace").lower() for piece in pieces)
            counters = [Counter(_WORD.findall(text)) for text in texts]
            words = [word for counter in counters for word in counter]
            columns = {
                "key": batch["key"].take(np.repeat(rows, list(map(len, counters)))),
                "word": pa.array(words, pa.string()),
                "count": pa.array(
                    [count for counter in counters for count in counter.values()],
                    pa.int64(),
                ),
                "has_letter": pa.array(
                    [bool(_ANY_LETTER.search(w)) for w in words], pa.bool_()
                ),
            }
            yield pa.record_batch(columns)


def _word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``owner, language, gain`` for each distinct word.

    The gain is the mean over the word's known features at the first backoff order that has any.
    """
    vocab = words.select("owner", "word").distinct().withColumn("count", F.lit(1))
    gains_by_feature = model.cells.groupBy("feature").agg(
        *named(own="collect_list((language, gain))")
    )
    backoff_rank = (
        "rank() OVER (PARTITION BY owner ORDER BY `order` != 0, `order` DESC)"
    )
    return (
        vocab.mapInArrow(_count_features, _FEATURE_COUNTS_SCHEMA)
        .join(gains_by_feature, "feature")
        .select("*", *named(step=backoff_rank))
        .where("step = 1")
        .select("*", *named(share="count / sum(count) OVER (PARTITION BY owner)"))
        .select("owner", "share", F.inline("own"))
        .groupBy("owner", "language")
        .agg(*named(gain="sum(share * double(gain))"))
    )
