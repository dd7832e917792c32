"""Queries that plan a training run and build its micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.operators import schedule
from lmfeed.operators.examples import measure_examples, select_text
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.plans import feed
from lmfeed.plans.prepare import CorpusSource
from lmfeed.queries import MAIN_RUN, code_source, read_code_split
from lmfeed.session import new_folder
from lmfeed.settings import RunSettings
from lmfeed.sources.tables import read_table, table_path
from lmfeed.vocabulary import Vocabulary

# A larger run configuration to compare with the default.
LARGER_RUN_SETTINGS = RunSettings(batch_size=2, epochs=3)


def _new_scratch_folders(spark: SparkSession) -> tuple[str, str]:
    return new_folder(spark, "tokens"), new_folder(spark, "feed")


def _build_batches(spark: SparkSession, source: CorpusSource, **options) -> DataFrame:
    training_feed = feed.build_training_feed(
        spark, source, Vocabulary.named(), *_new_scratch_folders(spark), **options
    )
    return training_feed.batches


def training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples and training steps per split under the default and larger run settings."""
    corpus = read_table(spark, data_dir, "code_files")
    return schedule.training_plan(
        corpus, [RunSettings(), LARGER_RUN_SETTINGS], by=["split"]
    )


def epoch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example a position, micro-batch and step per epoch of the larger run."""
    return schedule.epoch_schedule(
        read_code_split(spark, data_dir).select("example_id"), LARGER_RUN_SETTINGS
    )


def build_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered micro-batches for a full run on the train split."""
    return _build_batches(spark, code_source(data_dir))


def resume_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the micro-batches remaining after the main run's latest checkpoint."""
    listing = read_table(spark, data_dir, "output_listing")
    return _build_batches(
        spark, code_source(data_dir), run_id=MAIN_RUN, listing=listing
    )


def resume_from_saved_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main run's full feed, then filter it to the batches after its latest checkpoint."""
    feed_args = (
        spark,
        code_source(data_dir),
        Vocabulary.named(),
        *_new_scratch_folders(spark),
    )
    feed.build_training_feed(*feed_args)
    listing = read_table(spark, data_dir, "output_listing")
    return feed.build_training_feed(
        *feed_args, run_id=MAIN_RUN, listing=listing
    ).batches


def collate_ragged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate variable-length tokenized examples into padded batches of two and rebuild labels."""
    source = CorpusSource(table_path(data_dir, "token_rows"))
    return _build_batches(spark, source, settings=RunSettings(batch_size=2))


def export_feed_at_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the batches that the main run consumed before stopping and return their manifest."""
    step_log = read_table(spark, data_dir, "step_log")
    return feed.export_feed_at_stop(
        spark,
        code_source(data_dir),
        Vocabulary.named(),
        *_new_scratch_folders(spark),
        step_log,
        MAIN_RUN,
    )


def step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data accumulated per optimizer step, with cumulative non-padding tokens."""
    texts = repartition_if_needed(
        select_text(read_code_split(spark, data_dir)), "example_id"
    )
    return schedule.step_summary(measure_examples(texts, "text", Vocabulary.named()))


def batch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report steps, padding and the largest micro-batch of the tokenized corpus per batch size."""
    return schedule.batch_size_sweep(read_table(spark, data_dir, "token_rows"))
