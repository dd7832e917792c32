"""Jobs that export a training run's micro-batches: all, remaining or already consumed."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.operators.batches import collate_batches, feed_manifest
from lmfeed.operators.checkpoints import checkpoint_retention, resume_step
from lmfeed.operators.examples import pad_examples, strip_padding
from lmfeed.operators.schedule import build_sharded_schedule, training_plan
from lmfeed.operators.step_log import stop_step
from lmfeed.operators.token_checks import with_collation_error
from lmfeed.plans.prepare import CorpusSource, prepare_corpus
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS, RunSettings
from lmfeed.sources.exports import save_with_vocabulary, tagged_table
from lmfeed.sources.model_folder import read_model_folder
from lmfeed.sources.saved_feed import StepIndex, find_complete_feed
from lmfeed.sources.store import Table
from lmfeed.sources.token_cache import fingerprint
from lmfeed.vocabulary import Vocabulary

log = logging.getLogger(__name__)

# Minimum token slots per shard, to avoid writing small files.
MIN_SHARD_SLOTS = 1 << 17
# Each shard is sorted by a single task, so it ends with the step that exceeds this size.
MAX_SHARD_BYTES = 64 << 20
# Per-row sort overhead for an example's id, hash and position.
KEY_BYTES = 128
# The settings that determine which examples are assigned to each step.
ORDER_SETTINGS = ("epochs", "batch_size", "gradient_accumulation", "seed")


@dataclass(frozen=True)
class Feed:
    """Saved micro-batches, with the training plan for the full run."""

    batches: DataFrame
    examples: DataFrame  # one row per example in the run
    total_examples: int
    steps_per_epoch: int
    max_steps: int
    steps: range  # the steps covered by ``batches``
    cache_hit: bool = False
    from_saved_feed: bool = False


def build_training_feed(
    spark: SparkSession,
    source: CorpusSource | str,
    vocabulary: Vocabulary | str,
    cache_dir: str,
    output_dir: str,
    settings: RunSettings = DEFAULTS,
    *,
    run_id: str | None = None,
    listing: DataFrame | None = None,
    after_step: int = 0,
    through_step: int | None = None,
    tag: str | None = "final",
) -> Feed:
    """Build a run's micro-batches from a corpus and save them in step order under ``manual-<tag>``.

    ``vocabulary`` may be a saved model's folder, which then supplies the tokens and padding side.
    The same call handles new and resumed runs. Given ``run_id`` and a ``listing`` of output
    folders, the feed starts after that run's latest checkpoint, if it has one, and its expired
    checkpoints are listed in ``<output_dir>/expired_checkpoints``. ``after_step`` and
    ``through_step`` restrict the steps further. If a complete feed for the same corpus and settings
    is saved under ``tag``, the remaining steps are sliced from it instead of being rescheduled.
    Pre-tokenized rows that cannot be collated are listed in ``<output_dir>/left_out``.
    """
    if (run_id is None) != (listing is None):
        raise ValueError("run_id and listing must be given together")
    if isinstance(vocabulary, str):
        vocabulary = read_model_folder(spark, vocabulary)
    if listing is not None:
        after_step = max(
            after_step, _initialize_run(listing, run_id, output_dir, settings)
        )
    prepared = prepare_corpus(
        spark,
        source,
        vocabulary,
        cache_dir,
        settings.max_length,
        settings.encode_batch_size,
    )
    feed = export_feed(
        prepared.examples,
        vocabulary,
        output_dir,
        settings,
        check_rows=prepared.entry is None,
        from_cache=prepared.entry is not None,
        after_step=after_step,
        through_step=through_step,
        tag=tag,
        recipe=prepared.recipe,
    )
    return replace(feed, cache_hit=prepared.cache_hit)


def export_feed(
    examples: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    settings: RunSettings = DEFAULTS,
    *,
    check_rows: bool = False,
    from_cache: bool = False,
    after_step: int = 0,
    through_step: int | None = None,
    tag: str | None = "final",
    recipe: str | None = None,
) -> Feed:
    """Schedule, collate and save any table of examples, such as a refreshed token cache.

    Set ``check_rows`` for externally tokenized examples: those that cannot be collated are dropped
    and listed in ``<output_dir>/left_out``. Set ``from_cache`` for examples cached with this
    vocabulary and length: they are then shuffled without their padding and mask.

    A resumed feed is saved under its own tag, ``<tag>-after-step<N>``, so the complete feed remains
    available for resuming from an earlier step. ``recipe`` is a fingerprint of the examples and the
    vocabulary. If a complete feed was saved with the same fingerprint, the remaining steps are
    sliced from it without a shuffle.
    """
    spark = examples.sparkSession
    full_feed_table = tagged_table(spark, output_dir, tag)
    if after_step:
        tag = f"{tag}-after-step{after_step}" if tag else f"after-step{after_step}"
    order_settings = {name: getattr(settings, name) for name in ORDER_SETTINGS}
    recipe = recipe and fingerprint({"examples": recipe, **order_settings})

    if (
        recipe
        and after_step
        and through_step is None
        and (saved_feed := find_complete_feed(full_feed_table, recipe))
    ):
        batches, add_files = saved_feed.remainder(after_step)
        metadata = saved_feed.facts | {"first_step": after_step + 1}
        examples = (
            _filter_valid_rows(with_collation_error(examples))
            if check_rows
            else examples
        )
    else:
        lengths_df = examples.selectExpr("example_id", "size(input_ids) AS length")
        if check_rows:
            examples, lengths_df = _quarantine_invalid_rows(examples, output_dir)
        ids_df = lengths_df.select("example_id")
        add_files = None
        plan = training_plan(ids_df, [settings]).first()
        last_step = (
            plan.max_steps
            if through_step is None
            else min(through_step, plan.max_steps)
        )
        steps = range(after_step + 1, last_step + 1)
        step_bytes = _estimate_step_bytes(lengths_df, settings, from_cache)
        index = StepIndex(
            steps.start, _steps_per_shard(spark, len(steps), step_bytes, settings)
        )
        batches = _build_batches(
            examples, ids_df, vocabulary, settings, steps, index, from_cache
        )
        metadata = plan.asDict() | {"first_step": steps.start, "last_step": last_step}
        metadata |= {"recipe": recipe, "index": asdict(index)}
    log.info(
        "%(total_examples)d examples, %(steps_per_epoch)d steps per epoch, %(max_steps)d in all; "
        "saving steps %(first_step)d to %(last_step)d",
        metadata,
    )
    metadata |= asdict(settings)
    return Feed(
        batches=save_with_vocabulary(
            batches, vocabulary, output_dir, tag, metadata, add_files
        ),
        examples=examples,
        total_examples=metadata["total_examples"],
        steps_per_epoch=metadata["steps_per_epoch"],
        max_steps=metadata["max_steps"],
        steps=range(metadata["first_step"], metadata["last_step"] + 1),
        from_saved_feed=add_files is not None,
    )


def export_feed_at_stop(
    spark: SparkSession,
    source: CorpusSource,
    vocabulary: Vocabulary,
    cache_dir: str,
    output_dir: str,
    step_log: DataFrame,
    run_id: str,
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Save an interrupted run's consumed batches under ``manual-step<N>``; return the manifest."""
    step = stop_step(step_log, run_id)
    tag = f"step{step}"
    feed = build_training_feed(
        spark,
        source,
        vocabulary,
        cache_dir,
        output_dir,
        settings,
        through_step=step,
        tag=tag,
    )
    manifest_df = feed_manifest(feed.batches, settings.save_steps)
    interval_col, *other_cols = manifest_df.columns
    return manifest_df.select(
        interval_col, F.lit(f"manual-{tag}").alias("folder"), *other_cols
    )


def _build_batches(
    examples: DataFrame,
    ids_df: DataFrame,
    vocabulary: Vocabulary,
    settings: RunSettings,
    steps: range,
    index: StepIndex,
    from_cache: bool,
) -> DataFrame:
    """Build the micro-batches for ``steps`` in order, with one partition per file of ``index``."""
    tokens_df = examples.select("example_id", "input_ids", "attention_mask")
    if from_cache:
        tokens_df = strip_padding(tokens_df, vocabulary)
    schedule_df = build_sharded_schedule(
        tokens_df, ids_df, settings, steps, index.steps_per_file
    )
    pad_length = None
    if from_cache and settings.batch_size == 1:
        schedule_df = pad_examples(schedule_df, vocabulary, settings.max_length)
    elif from_cache:
        pad_length = settings.max_length  # defer padding until after grouping
    return collate_batches(
        schedule_df,
        vocabulary.fill_id,
        settings.batch_size,
        vocabulary.padding_side,
        pad_length,
    )


def _initialize_run(
    listing: DataFrame, run_id: str, output_dir: str, settings: RunSettings
) -> int:
    """Write a report of the run's expired checkpoints, and return the step to resume from."""
    retention_df = checkpoint_retention(
        listing.filter(F.col("run_id") == run_id), defaults=settings
    )
    expired_df = retention_df.filter("NOT keep").select("run_id", "path", "step")
    Table(listing.sparkSession, output_dir, "expired_checkpoints").replace(expired_df)
    return resume_step(listing, run_id)


def _quarantine_invalid_rows(
    df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write a report of rows that cannot be collated; return the valid rows and their lengths.

    Ids and lengths are materialized, so counting, sizing and ordering the rows reads no tokens.
    """
    validated_df = with_collation_error(df)
    lengths_df = materialize(
        validated_df.selectExpr("example_id", "size(input_ids) AS length", "reason")
    )
    report_table = Table(df.sparkSession, output_dir, "left_out")
    invalid_df = report_table.replace(
        lengths_df.filter("reason IS NOT NULL").drop("length")
    )
    log.info(
        "%d rows cannot be stacked; they are listed in %s",
        invalid_df.count(),
        report_table.path,
    )
    return _filter_valid_rows(validated_df), _filter_valid_rows(lengths_df)


def _filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason")


def _estimate_step_bytes(
    lengths_df: DataFrame, settings: RunSettings, from_cache: bool
) -> int:
    """Estimate the size in bytes of one step's examples during the sort.

    Cached examples are shuffled as at most ``max_length`` ids. Others keep their mask and may have
    any length. Examples are assigned to shards by hash, so a shard's mean length is close to the
    overall mean.
    """
    if from_cache:
        ints_per_example = settings.max_length
    else:
        ints_per_example = 2 * (lengths_df.agg(F.ceil(F.avg("length"))).first()[0] or 0)
    return settings.effective_batch * (KEY_BYTES + 4 * ints_per_example)


def _steps_per_shard(
    spark: SparkSession, num_steps: int, step_bytes: int, settings: RunSettings
) -> int:
    """Return the steps per shard, targeting one shard per core within the shard size limits."""
    step_slots = settings.effective_batch * settings.max_length
    target_steps = max(
        num_steps // spark.sparkContext.defaultParallelism,
        MIN_SHARD_SLOTS // step_slots,
    )
    return min(target_steps, MAX_SHARD_BYTES // step_bytes) + 1
