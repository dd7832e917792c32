"""Attribute a run's training steps to the source files they consumed.

The schedule depends only on the example ids and the settings, so it is recomputed here and no
saved feed is needed. ``corpus`` must contain exactly the rows that the run trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import is_finite, named
from lmfeed.operators.checkpoints import resume_step
from lmfeed.operators.examples import measure_examples
from lmfeed.operators.losses import loss_spikes
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.operators.schedule import epoch_schedule
from lmfeed.operators.step_log import get_latest_attempts
from lmfeed.settings import DEFAULTS, RunSettings
from lmfeed.vocabulary import Vocabulary


def loss_spike_examples(
    corpus: DataFrame,
    step_log: DataFrame,
    run_id: str,
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Return one row for each file consumed at each of the run's loss spikes."""
    spikes = loss_spikes(step_log.filter(F.col("run_id") == run_id))
    schedule = epoch_schedule(
        corpus.select("example_id", "repo_name", "file_path"), settings
    )
    return schedule.join(spikes, "global_step").select(
        "global_step",
        "example_id",
        "epoch",
        "loss",
        "baseline",
        "repo_name",
        "file_path",
    )


def loss_by_language(
    corpus: DataFrame,
    step_log: DataFrame,
    run_id: str,
    vocabulary: Vocabulary,
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Average the run's finite step losses by epoch and language, weighted by targets per file."""
    losses = get_latest_attempts(step_log.filter(F.col("run_id") == run_id)).filter(
        is_finite("loss")
    )
    texts = repartition_if_needed(
        corpus.select("example_id", "lang", "content"), "example_id"
    )
    example_stats = measure_examples(texts, "content", vocabulary, settings.max_length)
    return (
        epoch_schedule(example_stats.select("example_id", "lang", "targets"), settings)
        .join(losses.select("global_step", "loss"), "global_step")
        .groupBy("epoch", "lang")
        .agg(
            *named(
                visits="count(*)",
                targets="sum(targets)",
                mean_loss="try_divide(sum(loss * targets), sum(targets))",
            )
        )
    )


def data_seen_by_repo(
    corpus: DataFrame, listing: DataFrame, run_id: str, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Report how much of each repository the run had consumed as of its latest checkpoint."""
    seen_step = f"if(global_step <= {resume_step(listing, run_id)}, global_step, NULL)"
    return (
        epoch_schedule(corpus.select("example_id", "repo_name"), settings)
        .select(
            "repo_name",
            *named(seen_step=seen_step, is_last=f"epoch = {settings.epochs - 1}"),
        )
        .groupBy("repo_name")
        .agg(
            *named(
                files="count_if(is_last)",
                consumed_visits="count(seen_step)",
                pending_files="count_if(is_last AND seen_step IS NULL)",
                first_seen_step="min(seen_step)",
                last_seen_step="max(seen_step)",
            )
        )
    )
