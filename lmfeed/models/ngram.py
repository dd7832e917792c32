"""A trigram model with interpolated Kneser-Ney smoothing (Kneser and Ney, 1995).

Training takes one counting pass over the corpus and a few passes over the counts. The model is
stored as a table with one row per observed n-gram:

``n``                       n-gram order: 1, 2 or 3 tokens, including the target
``back_1``, ``input_id``    the context; -1 for lower-order n-grams or at the start of an example
``target_id``               the next token
``probability``             its smoothed probability in this context
``backoff``                 the lower-order weight, for tokens unseen in this context
``best_id``                 the context's most likely token, with probability ``best_probability``

A context has at most one row per vocabulary id, which bounds the rows per window and join key.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.operators.examples import next_token_targets
from lmfeed.operators.partitioning import join_lookup, hash_salt, task_count
from lmfeed.plans.prepare import CorpusSource, prepare_corpus
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS
from lmfeed.sources.exports import save_with_vocabulary, tagged_table
from lmfeed.sources.token_cache import cache_entry
from lmfeed.vocabulary import Vocabulary

log = logging.getLogger(__name__)

# Absolute discount subtracted from each count and redistributed to the lower-order model.
DISCOUNT = 0.75
# Context columns for each n-gram order.
_CONTEXTS = {1: [], 2: ["input_id"], 3: ["back_1", "input_id"]}


def train_next_token_model(
    spark: SparkSession,
    source: CorpusSource,
    vocabulary: Vocabulary,
    cache_dir: str,
    output_dir: str,
    max_length: int = DEFAULTS.max_length,
) -> DataFrame:
    """Train on every target of ``source``, and save model and vocabulary under ``manual-final``.

    Tokens, counts and model are each stored under a fingerprint of the input, so after a stop
    the job goes on from the last of them that is complete.
    """
    cache_key = {"trigram_counts": source.identity(spark)}
    counts = cache_entry(spark, cache_dir, cache_key, vocabulary, max_length)
    properties = {"counts": posixpath.basename(counts.path), "discount": DISCOUNT}
    saved = tagged_table(spark, output_dir, "final").current()
    if saved and saved.properties == properties:
        log.info("the model in %s is already trained on this input", saved.folder)
        return load_model(spark, output_dir)
    if not counts.exists():
        examples = prepare_corpus(
            spark, source, vocabulary, cache_dir, max_length
        ).examples
        counts.replace(count_trigrams(examples, vocabulary.fill_id))
    model = smooth(counts.read(), vocabulary.size)
    return save_with_vocabulary(model, vocabulary, output_dir, properties=properties)


def load_model(spark: SparkSession, output_dir: str) -> DataFrame:
    return tagged_table(spark, output_dir, "final").read()


def count_trigrams(examples: DataFrame, pad_id: int) -> DataFrame:
    targets = next_token_targets(examples, pad_id, history=1)
    return targets.groupBy(*_CONTEXTS[3], "target_id").count()


def smooth(trigrams: DataFrame, vocabulary_size: int) -> DataFrame:
    """Build the smoothed model table from trigram counts.

    Lower-order n-grams use continuation counts (the number of distinct preceding tokens). Unigrams
    use add-one smoothing, so every vocabulary id has a nonzero probability.
    """
    bigrams = materialize(trigrams.groupBy(*_CONTEXTS[2], "target_id").count())
    counts = bigrams.groupBy("target_id").count()
    total, top = counts.selectExpr(
        "sum(count)", "max(struct(count, -target_id AS id))"
    ).first()
    denominator = (total or 0) + vocabulary_size
    unigram_model = (
        trigrams.sparkSession.range(0, vocabulary_size, 1, 1)
        .selectExpr("int(id) AS target_id")
        .join(counts, "target_id", "left")
        .selectExpr(
            "1 AS n",
            "target_id",
            f"(coalesce(count, 0) + 1) / {denominator} AS probability",
            "0D AS backoff",
            f"{-top['id'] if top else 0} AS best_id",
            f"{(top['count'] if top else 0) + 1} / {denominator} AS best_probability",
        )
    )
    bigram_model = materialize(_interpolate(bigrams, 2, F.broadcast(unigram_model)))
    model = _interpolate(trigrams, 3, bigram_model)
    for lower_order in (bigram_model, unigram_model):
        model = model.unionByName(lower_order, allowMissingColumns=True)
    return model.fillna(-1, _CONTEXTS[3])


def _interpolate(counts: DataFrame, n: int, lower_order: DataFrame) -> DataFrame:
    """Build the model rows of order ``n`` by interpolating ``counts`` with the lower-order model.

    No token unseen in a context can outscore the lower-order model's top prediction, so the most
    likely token is either that prediction or the best observed token.
    """
    context = _CONTEXTS[n]
    join_keys = [*_CONTEXTS[n - 1], "target_id"]
    over_context = f"OVER (PARTITION BY {', '.join(context)})"
    lower = lower_order.select(
        *join_keys, *named(lower="struct(probability, best_id, best_probability)")
    )
    seen_best = f"max(struct(probability AS p, -target_id AS id)) {over_context}"
    unseen_best = "struct(backoff * lower.best_probability AS p, -lower.best_id AS id)"
    return (
        counts.join(lower, join_keys)
        .repartition(task_count(counts.sparkSession), *context)
        .selectExpr(
            "*",
            f"sum(count) {over_context} AS total",
            f"count(*) {over_context} AS kinds",
        )
        .selectExpr("*", f"{DISCOUNT}D * kinds / total AS backoff")
        .selectExpr(
            "*",
            f"(count - {DISCOUNT}D) / total + backoff * lower.probability AS probability",
        )
        .selectExpr("*", f"greatest({seen_best}, {unseen_best}) AS best")
        .selectExpr(
            f"{n} AS n",
            *context,
            "target_id",
            "probability",
            "backoff",
            "-best.id AS best_id",
            "best.p AS best_probability",
        )
    )


def score(model: DataFrame, examples: DataFrame, pad_id: int) -> DataFrame:
    """Return each target in ``examples`` with its ``probability`` and the model's ``predicted_id``.

    Each distinct trigram is scored once, from the lowest order up, and then joined back.
    Only tables with at most one row per vocabulary id are broadcast.
    """
    spark = examples.sparkSession
    trigram = [*_CONTEXTS[3], "target_id"]
    targets = next_token_targets(examples, pad_id, history=1)
    unigrams = model.filter("n = 1").selectExpr(
        "target_id", "probability", "best_id AS predicted_id"
    )
    scored = (
        targets.select(*trigram)
        .distinct()
        .join(F.broadcast(unigrams), "target_id", "left")
    )
    for n in (2, 3):
        context = _CONTEXTS[n]
        ngrams = model.filter(f"n = {n}")
        observed = ngrams.selectExpr(*context, "target_id", "probability AS known")
        contexts = ngrams.select(*context, "backoff", "best_id").dropDuplicates(context)
        scored = (
            scored.join(F.broadcast(contexts) if n == 2 else contexts, context, "left")
            .join(observed, [*context, "target_id"], "left")
            .selectExpr(
                *trigram,
                "coalesce(known, backoff * probability, probability) AS probability",
                "coalesce(best_id, predicted_id) AS predicted_id",
            )
        )
    return join_lookup(targets, scored, trigram, hash_salt(spark, "example_id")).select(
        "example_id", "position", "target_id", "predicted_id", "probability"
    )
