"""Learn document quality from pairwise preferences with a Bradley-Terry model.

A text's strength is a weighted sum of its features. The probability that one text is preferred to
another is the sigmoid of their difference in strength, so the weights are fitted by logistic
regression on feature differences. Documents are then classified by a quantile of all strengths.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    mix_bits,
    iter_utf8_bytes,
)
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import materialize

# Byte classes whose relative frequencies are features. All other bytes form one extra class.
BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    *map(
        str.encode,
        [string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation],
    ),
]
# Number of hash buckets for byte bigrams, whose frequencies distinguish prose from gibberish.
PAIR_BUCKETS = 128
FEATURES = len(BYTE_CLASSES) + 9 + PAIR_BUCKETS
# Strengths are clipped to this magnitude and binned to keep their histogram small.
MAX_STRENGTH, STEPS_PER_UNIT = 50, 1000


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of length, layout, repetition, byte-class and bigram features per text."""
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_id, members in enumerate(BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    compress = zstandard.ZstdCompressor(level=1).compress
    counts = np.zeros((len(texts), 7))
    class_counts = np.zeros((len(texts), len(BYTE_CLASSES) + 1))
    buckets = (mix_bits(np.arange(1 << 16, dtype=np.uint64)) % PAIR_BUCKETS).astype(
        np.uint8
    )
    bigram_counts = np.zeros((len(texts), PAIR_BUCKETS))
    for row, text in enumerate(iter_utf8_bytes(texts)):
        words, lines = text.split(), list(filter(None, text.splitlines()))
        counts[row] = (
            len(words),
            len(set(words)),
            sum(map(bytes.__eq__, words, words[1:])),
            len(lines),
            len(set(lines)),
            sum(line.endswith((b".", b"!", b"?")) for line in lines),
            len(compress(text)),
        )
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        class_counts[row] = np.bincount(byte_to_class, weights=byte_counts)
        bigrams = np.ndarray(max(len(text) - 1, 0), "<u2", text.lower(), strides=1)
        bigram_counts[row] = np.bincount(buckets[bigrams], minlength=PAIR_BUCKETS)
    (
        words,
        distinct_words,
        adjacent_dups,
        lines,
        distinct_lines,
        punct_lines,
        zstd_bytes,
    ) = counts.T
    n_bytes = class_counts.sum(axis=1).clip(1)
    ratios = [
        (words - distinct_words) / words.clip(1),
        adjacent_dups / words.clip(1),
        (lines - distinct_lines) / lines.clip(1),
        punct_lines / lines.clip(1),
        (zstd_bytes / n_bytes).clip(0, 1),
        *(class_counts.T / n_bytes),
        *(bigram_counts.T / n_bytes),
    ]
    lengths = [words, n_bytes / words.clip(1), words / lines.clip(1)]
    return np.vstack([np.log1p(lengths), np.sqrt(ratios)]).T


@dataclass(frozen=True)
class Ranker:
    """Linear model over ``text_features``. ``centre`` is the feature vector with strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column | str) -> Column:
        @F.arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            strengths = ((text_features(texts) - self.centre) * self.weights).sum(
                axis=1
            )
            return pa.array(strengths.clip(-MAX_STRENGTH, MAX_STRENGTH).round(9))

        return compute_strength(text)


def preference_pairs(
    labels: DataFrame, docs_per_class: int = 10_000, n_pairs: int = 50_000
) -> DataFrame:
    """Sample ``winner, loser`` pairs of a good and a bad document from ``doc_id, quality`` labels.

    Pairs are drawn from at most ``docs_per_class`` documents of each class, selected by hash.
    """
    majority_labels = _majority_labels(labels)
    rng = np.random.default_rng(0)
    class_ids = {}
    for name, is_good in (("winner", True), ("loser", False)):
        candidates = majority_labels.filter(F.col("good") == is_good).orderBy(
            F.xxhash64("doc_id")
        )
        class_ids[name] = (
            candidates.limit(docs_per_class).toArrow()["doc_id"].to_numpy()
        )
    n_pairs = n_pairs if all(map(len, class_ids.values())) else 0
    sampled_ids = {
        name: rng.choice(np.sort(ids), n_pairs) for name, ids in class_ids.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(sampled_ids))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-3,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` ``winner, loser`` pairs of ``doc_id``, sampled by hash.

    Pairs with a null or unknown document are ignored. If no pairs remain, all strengths are 0.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    sample = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
    )
    pairs = np.column_stack(sample.limit(max_pairs).toArrow().columns)
    sampled_ids = spark.createDataFrame(pa.table({"doc_id": np.unique(pairs)}))

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(text_features(texts).astype(np.float32))

    feature_table = (
        docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(extract_features("text")).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    pairs = pairs[np.isin(pairs, ids).all(axis=1)]
    if not len(pairs):
        return Ranker(np.zeros(FEATURES), np.zeros(FEATURES))
    features = lists_to_matrix(feature_table["features"]).astype(np.float64)
    winners, losers = np.searchsorted(ids, pairs.T)
    scale = (
        features.std(axis=0) + 0.05
    )  # The offset keeps rare features from dominating.
    differences = (features[winners] - features[losers]) / scale
    wins = np.ones(len(pairs))
    weights = _fit_logistic(differences, wins, 1 - wins, penalty * len(pairs))
    return Ranker(weights / scale, features.mean(axis=0))


def classify_quality(
    docs: DataFrame, ranker: Ranker, keep: float | DataFrame
) -> DataFrame:
    """Return ``doc_id, strength, score, predicted`` for each input row.

    The top ``keep`` fraction of documents by strength is predicted 1. ``score`` is the probability
    that a document is preferred to one at that threshold. If ``keep`` is a DataFrame of
    ``doc_id, quality`` labels, the fraction is the corpus's positive rate estimated from them.

    Texts are scored in full, and null text is treated as empty. Identical texts get equal scores,
    so ties at the threshold are kept or dropped together. Null labels are ignored, and multiple
    labels for a document are resolved by majority vote. Duplicate rows and null ``doc_id`` values
    are preserved, other columns are ignored, and empty input gives empty output.
    """
    prepare_tasks(docs.sparkSession)
    texts = repartition_if_needed(docs.select("doc_id", "text"))
    scored = materialize(
        texts.select("doc_id", ranker.strength("text").alias("strength"))
    )
    histogram = _histogram(scored, documents="count(*)")
    if isinstance(keep, DataFrame):
        keep = _estimate_positive_rate(
            histogram, scored.join(_majority_labels(keep), "doc_id")
        )
    # Threshold midway between two non-empty bins, where the fraction below is closest to 1 - keep.
    bounds = np.concatenate(
        [[-MAX_STRENGTH - 1], histogram["strength"], [MAX_STRENGTH + 1]]
    )
    cumulative_counts = np.append(0, np.cumsum(histogram["documents"]))
    cutoff_idx = np.abs(cumulative_counts - (1 - keep) * cumulative_counts[-1]).argmin()
    score = 1 / (
        1 + F.exp(float(bounds[cutoff_idx : cutoff_idx + 2].mean()) - F.col("strength"))
    )
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _majority_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id, good`` by majority vote, dropping documents with tied labels."""
    votes = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    return votes.filter("vote != 0.5").selectExpr("doc_id", "vote > 0.5 AS good")


def _histogram(scored: DataFrame, **agg_exprs: str) -> dict[str, np.ndarray]:
    """Compute the SQL aggregates for each non-empty ``strength`` bin, in ascending order."""
    bin_col = (F.round(F.col("strength") * STEPS_PER_UNIT) / STEPS_PER_UNIT).alias(
        "strength"
    )
    table = (
        scored.groupBy(bin_col).agg(*named(**agg_exprs)).toArrow().sort_by("strength")
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _estimate_positive_rate(
    corpus_hist: dict[str, np.ndarray], labelled: DataFrame
) -> float:
    """Fit the probability of a good label given strength, and average it over the corpus."""
    counts = _histogram(labelled, good="count_if(good)", bad="count_if(NOT good)")
    if not counts["bad"].any():
        return 1.0
    weights = _fit_logistic(
        np.vander(counts["strength"], 2), counts["good"], counts["bad"], 1e-2
    )
    probs = _sigmoid(np.vander(corpus_hist["strength"], 2) @ weights)
    return float(np.average(probs, weights=corpus_hist["documents"]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = positives @ np.logaddexp(0, -logits) + negatives @ np.logaddexp(
            0, logits
        )
        return log_loss + penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (probs * (positives + negatives) - positives)
            + penalty * weights
        )
        hessian = (
            features.T * (probs * (1 - probs) * (positives + negatives)) @ features
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights
