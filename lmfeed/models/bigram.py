"""Bigram language model: the causal LM baseline that a fine-tuned model must outperform."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lmfeed.functions.sql import named
from lmfeed.sources.exports import save_with_vocabulary
from lmfeed.sources.store import Table
from lmfeed.vocabulary import Vocabulary

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BigramModel:
    pairs: DataFrame  # saved table of input_id, target_id, pair_count and probability
    training_loss: float | None  # mean of -ln(probability) over the training targets


def fit_bigram_model(
    targets: DataFrame, vocabulary: Vocabulary, output_dir: str
) -> BigramModel:
    """Count ``next_token_targets`` into unsmoothed probabilities, saved under ``manual-final``.

    The mean training loss is returned, and stored in ``<output_dir>/training_loss``.

    Pairs are counted before the shuffle. A token has at most one row per id of the vocabulary,
    so even the commonest one is a small group.
    """
    probability_expr = "pair_count / sum(pair_count) OVER (PARTITION BY input_id)"
    pairs = (
        targets.groupBy("input_id", "target_id")
        .agg(*named(pair_count="count(*)"))
        .selectExpr("*", f"{probability_expr} AS probability")
    )
    saved = save_with_vocabulary(pairs, vocabulary, output_dir)
    report = saved.agg(
        *named(
            targets="sum(pair_count)",
            mean_loss="sum(pair_count * -ln(probability)) / sum(pair_count)",
        )
    )
    loss = (
        Table(saved.sparkSession, output_dir, "training_loss")
        .replace(report)
        .first()
        .mean_loss
    )
    log.info("mean training loss of the bigram model: %s", loss)
    return BigramModel(saved, loss)
