"""Queries that fit, save and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.models import bigram, ngram, out_of_memory
from lmfeed.operators.examples import text_targets
from lmfeed.plans.prepare import prepare_corpus
from lmfeed.queries import code_source, read_code_split
from lmfeed.session import new_folder
from lmfeed.sources.tables import read_tables
from lmfeed.vocabulary import Vocabulary

# The out-of-memory model is trained on launches before this cutoff and scores the rest.
SCORING_START_TIME = "TIMESTAMP_NTZ '2025-05-01 00:00:00'"


def fit_bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bigram model on the train split and return its conditional next-token probabilities."""
    vocabulary = Vocabulary.named()
    targets = text_targets(read_code_split(spark, data_dir), vocabulary)
    return bigram.fit_bigram_model(
        targets, vocabulary, new_folder(spark, "bigram-model")
    ).pairs


def train_next_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on the train split and score every target in the test split."""
    vocabulary = Vocabulary.named()
    cache_dir = new_folder(spark, "tokens")
    output_dir = new_folder(spark, "trigram-model")
    train_source, test_source = (
        code_source(data_dir, split, allow_empty=True) for split in ("train", "test")
    )
    model = ngram.train_next_token_model(
        spark, train_source, vocabulary, cache_dir, output_dir
    )
    test_examples = prepare_corpus(spark, test_source, vocabulary, cache_dir).examples
    return ngram.score(model, test_examples, vocabulary.fill_id)


def predict_out_of_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent launch's out-of-memory risk with a model trained on earlier launches."""
    launches, *feature_tables = read_tables(
        spark, data_dir, "run_launches", "resource_samples", "train_runs"
    )
    train_filter = f"started_at < {SCORING_START_TIME}"
    model_dir = new_folder(spark, "memory-model")
    out_of_memory.fit_memory_model(
        launches.filter(train_filter), *feature_tables, model_dir
    )
    return out_of_memory.predict_out_of_memory(
        launches.filter(f"NOT {train_filter}"), *feature_tables, model_dir
    )
