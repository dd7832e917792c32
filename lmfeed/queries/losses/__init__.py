"""Queries that analyze training loss across runs and attribute the main run's loss to its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.operators import alerts, attribution, losses
from lmfeed.queries import MAIN_RUN, read_code_split
from lmfeed.sources.tables import read_table, read_tables
from lmfeed.vocabulary import Vocabulary


def interval_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss curve as the mean loss per complete logging interval."""
    return losses.interval_loss(*read_tables(spark, data_dir, "step_log", "train_runs"))


def logged_loss_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's loss log entries, including the extra entries triggered by alerts."""
    steps, samples, runs = read_tables(
        spark, data_dir, "step_log", "resource_samples", "train_runs"
    )
    actions = alerts.step_actions(steps, alerts.resource_alerts(samples, runs), runs)
    return alerts.logged_loss_with_alerts(actions)


def loss_as_of_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loss logged before each step."""
    return losses.loss_as_of_step(read_table(spark, data_dir, "step_log"))


def rank_runs_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by the loss they reached, within each dataset and base model."""
    return losses.rank_runs_by_loss(
        *read_tables(spark, data_dir, "step_log", "train_runs")
    )


def forecast_final_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each run's loss at its final planned step by fitting a power law to its curve."""
    return losses.forecast_final_loss(
        *read_tables(spark, data_dir, "step_log", "train_runs")
    )


def loss_spike_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source files that the main run was training on when its loss spiked."""
    step_log = read_table(spark, data_dir, "step_log")
    return attribution.loss_spike_examples(
        read_code_split(spark, data_dir), step_log, MAIN_RUN
    )


def loss_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the main run's loss to the languages in its training data, per epoch."""
    corpus = read_code_split(spark, data_dir)
    step_log = read_table(spark, data_dir, "step_log")
    return attribution.loss_by_language(corpus, step_log, MAIN_RUN, Vocabulary.named())
