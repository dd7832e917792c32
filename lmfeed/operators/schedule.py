"""Training schedules: step counts per run and the assignment of examples to steps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import ceil_div, named
from lmfeed.operators.partitioning import task_count
from lmfeed.operators.sweeps import aggregate_by_candidate, with_candidates
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS, RunSettings, require_positive

# Row limit for broadcasting an offset table: one row per (epoch, bucket), plus one per shard.
MAX_BROADCAST_OFFSETS = 1 << 20


def training_plan(
    corpus: DataFrame,
    candidates: Sequence[RunSettings] = (DEFAULTS,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute step counts per ``by`` group and candidate, including any partial final step."""
    candidates_sql = ", ".join(
        f"({candidate.batch_size}, {candidate.epochs}, {candidate.effective_batch}L)"
        for candidate in candidates
    )
    steps_per_epoch = ceil_div("total_examples", "effective_batch")
    return (
        corpus.groupBy(*by)
        .agg(*named(total_examples="count(*)"))
        .selectExpr(
            "*",
            f"inline(array({candidates_sql})) AS (batch_size, epochs, effective_batch)",
        )
        .select(
            *by,
            "batch_size",
            "epochs",
            "total_examples",
            "effective_batch",
            *named(
                steps_per_epoch=steps_per_epoch, max_steps=f"{steps_per_epoch} * epochs"
            ),
        )
    )


def _bucket_digits(spark: SparkSession) -> int:
    """Return the hex prefix length that gives a few buckets per task, up to 65,536 buckets."""
    return min(math.ceil(math.log(4 * task_count(spark), 16)), 4)


def _explode_epochs(examples: DataFrame, epochs: int) -> DataFrame:
    return examples.selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch")


def _with_hash_bucket(df: DataFrame, seed: int, digits: int) -> DataFrame:
    hashed = df.selectExpr(
        "*", f"md5(concat_ws(':', '{seed}', epoch, example_id)) AS _hash"
    )
    return hashed.selectExpr("*", f"left(_hash, {digits}) AS _bucket")


def shuffle_epochs(
    examples: DataFrame,
    epochs: int = DEFAULTS.epochs,
    seed: int = DEFAULTS.seed,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per example and ``epoch``, with its position ``pos`` and ``total_examples``.

    Each epoch is ordered by the MD5 of ``<seed>:<epoch>:<example_id>``, so the order is
    pseudorandom but deterministic across clusters and restarts. Hashes are uniform, so their
    prefixes split an epoch into evenly sized buckets. Each bucket is sorted independently, and
    offsets are derived from the bucket sizes.

    ``running_sums`` maps output column names to input columns. Each is a cumulative sum across
    epochs, up to and including the current row.
    """
    require_positive(epochs=epochs)
    sum_columns = running_sums or {}
    digits = _bucket_digits(examples.sparkSession)
    bucketed = _with_hash_bucket(_explode_epochs(examples, epochs), seed, digits)

    epoch_window = "OVER (PARTITION BY epoch)"
    offset_window = "OVER (PARTITION BY epoch ORDER BY _bucket)"
    bucket_spec = "PARTITION BY epoch, _bucket ORDER BY _hash, example_id"
    row_window = f"OVER ({bucket_spec} ROWS UNBOUNDED PRECEDING)"
    # Duplicate IDs are adjacent after sorting, so detecting them needs no extra pass.
    is_invalid_id = (
        f"example_id IS NULL OR example_id = lag(example_id) OVER ({bucket_spec})"
    )
    error_expr = "raise_error('example ids must be unique and not null')"
    total_exprs = {"_pos": "count(*)"}
    offset_exprs = {"_pos": f"sum(_pos) {offset_window} - _pos"}
    row_exprs = {
        "pos": f"if({is_invalid_id}, {error_expr}, _pos + row_number() {row_window} - 1)"
    }
    for name, column in sum_columns.items():
        total_col = f"_{name}"
        total_exprs[total_col] = f"sum({column})"
        epoch_offset = f"epoch * sum({total_col}) {epoch_window}"
        offset_exprs[total_col] = (
            f"{epoch_offset} + sum({total_col}) {offset_window} - {total_col}"
        )
        row_exprs[name] = f"{total_col} + sum({column}) {row_window}"

    offsets = (
        bucketed.groupBy("epoch", "_bucket")
        .agg(*named(**total_exprs))
        .select(
            "epoch",
            "_bucket",
            *named(total_examples=f"sum(_pos) {epoch_window}", **offset_exprs),
        )
    )
    if epochs * 16**digits <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return bucketed.join(offsets, ["epoch", "_bucket"], "left").select(
        *examples.columns, "epoch", "total_examples", *named(**row_exprs)
    )


def assign_steps(shuffled: DataFrame, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Add ``micro_batch`` (0-based within each epoch) and ``global_step`` (1-based across epochs).

    A partial final micro-batch or step is kept, and steps never cross an epoch boundary.
    """
    batch_size = settings.effective_batch
    return shuffled.select(
        "*",
        *named(
            micro_batch=f"pos div {settings.batch_size}",
            global_step=f"epoch * {ceil_div('total_examples', str(batch_size))} + pos div {batch_size} + 1",
        ),
    ).drop("total_examples")


def epoch_schedule(examples: DataFrame, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Return one row per example and epoch, with ``pos``, ``micro_batch`` and ``global_step``.

    All columns of ``examples`` go through the shuffle, so select only the ones you need.
    """
    return assign_steps(
        shuffle_epochs(examples, settings.epochs, settings.seed), settings
    )


def resume_feed(schedule: DataFrame, completed_step: int) -> DataFrame:
    """Filter a schedule or saved batches to the steps after ``completed_step``."""
    return schedule.filter(F.col("global_step") > completed_step)


def build_sharded_schedule(
    examples: DataFrame,
    ids: DataFrame,
    settings: RunSettings,
    steps: range,
    steps_per_shard: int,
) -> DataFrame:
    """Build a sorted ``epoch_schedule`` of wide rows for ``steps``, one partition per ``shard``.

    The narrow ``ids`` table is scheduled first to find each shard's hash ranges. Examples are then
    routed to shards by hash, which avoids a join on ID. Each wide row is shuffled only to its
    output partition, and rows scheduled outside ``steps`` are not shuffled at all.
    """
    digits = _bucket_digits(examples.sparkSession)
    num_shards = max(len(steps[::steps_per_shard]), 1)
    sort_key = "struct(_hash, example_id)"
    remaining = resume_feed(epoch_schedule(ids, settings), steps.start - 1)
    hash_ranges = (
        _with_hash_bucket(
            remaining.filter(f"global_step < {steps.stop}"), settings.seed, digits
        )
        .selectExpr(
            "*", f"int((global_step - {steps.start}) div {steps_per_shard}) AS shard"
        )
        .groupBy("shard", "epoch", "_bucket")
        .agg(
            *named(
                _first=f"min({sort_key})",
                _last=f"max({sort_key})",
                _pos="min(pos)",
                _step=f"min(global_step - pos div {settings.effective_batch})",
            )
        )
    )
    # Without a hint, Spark might broadcast the examples instead, as token arrays compress well.
    can_broadcast = settings.epochs * 16**digits + num_shards <= MAX_BROADCAST_OFFSETS
    hash_ranges = hash_ranges.hint("broadcast" if can_broadcast else "shuffle_hash")
    row_number = "row_number() OVER (PARTITION BY shard, epoch, _bucket ORDER BY _hash, example_id)"
    return (
        _with_hash_bucket(
            _explode_epochs(examples, settings.epochs), settings.seed, digits
        )
        .join(hash_ranges, ["epoch", "_bucket"])
        .filter(f"{sort_key} >= _first AND {sort_key} <= _last")
        .repartitionById(num_shards, "shard")
        .selectExpr("*", f"_pos + {row_number} - 1 AS pos")
        .sortWithinPartitions("shard", "epoch", "_bucket", "_hash", "example_id")
        .selectExpr(
            *examples.columns,
            "shard",
            "epoch",
            "pos",
            f"pos div {settings.batch_size} AS micro_batch",
            f"_step + pos div {settings.effective_batch} AS global_step",
        )
    )


def step_summary(
    token_counts: DataFrame, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Return totals per optimizer step, along with the cumulative count of real tokens.

    ``token_counts`` must have ``example_id``, ``real_tokens`` and ``targets``. ``shuffle_epochs``
    reads its input twice, so these three columns are materialized to avoid re-encoding.
    """
    counts = materialize(token_counts.select("example_id", "real_tokens", "targets"))
    shuffled = shuffle_epochs(
        counts, settings.epochs, settings.seed, {"tokens_seen": "real_tokens"}
    )
    return (
        assign_steps(shuffled, settings)
        .groupBy("global_step", "epoch")
        .agg(
            *named(
                micro_batches="max(micro_batch) - min(micro_batch) + 1",
                examples="count(*)",
                real_tokens="sum(real_tokens)",
                targets="sum(targets)",
                tokens_seen="max(tokens_seen)",
            )
        )
    )


def batch_size_sweep(
    examples: DataFrame,
    batch_sizes: Sequence[int] = (1, 2, 4, 8, 16, 32),
    settings: RunSettings = DEFAULTS,
) -> DataFrame:
    """Compute first-epoch steps, padding and peak micro-batch size per candidate batch size.

    Variable-length examples are padded to the longest sequence in their micro-batch.
    """
    lengths = examples.filter("input_ids IS NOT NULL").selectExpr(
        "example_id", "size(input_ids) AS length"
    )
    shuffled = shuffle_epochs(materialize(lengths), 1, settings.seed)
    micro_batches = (
        with_candidates(shuffled, "batch_size", batch_sizes)
        .groupBy("batch_size", *named(micro_batch="pos div batch_size"))
        .agg(*named(slots="count(*) * max(length)", tokens="sum(length)"))
    )
    return aggregate_by_candidate(
        micro_batches,
        "batch_size",
        batch_sizes,
        micro_batches="count(micro_batch)",
        steps=ceil_div("count(micro_batch)", str(settings.gradient_accumulation)),
        slots="sum(slots)",
        pad_slots="sum(slots - tokens)",
        peak_slots="max(slots)",
    )
