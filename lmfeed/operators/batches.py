"""Collate scheduled examples into micro-batches for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import ceil_div, named
from lmfeed.functions.tokens import (
    IGNORED_LABEL,
    attention_mask,
    masked_labels,
    pad_tokens,
    real_token_count,
)
from lmfeed.operators.examples import TRAINING_COLUMNS, mask_labels
from lmfeed.settings import DEFAULTS

_BATCH_KEY = ("epoch", "global_step", "micro_batch")


def collate_batches(
    schedule: DataFrame,
    pad_id: int,
    batch_size: int,
    side: str = "right",
    length: int | None = None,
) -> DataFrame:
    """Return one row per micro-batch, with its examples stacked in schedule order.

    ``schedule`` must have ``input_ids`` and ``attention_mask``. Variable-length examples are padded
    on ``side`` to the longest in their micro-batch. Labels are rebuilt from the padded ids, so
    input labels are ignored. Rows from ``build_sharded_schedule`` keep their partitioning and
    step order.

    If ``length`` is set, ``schedule`` must have unpadded ``token_ids`` instead, which are padded
    to that length.
    """
    if batch_size == 1 and length is None:
        return _collate_single_examples(mask_labels(schedule, pad_id))
    return _stack_examples(schedule, pad_id, side, length)


def _collate_single_examples(schedule: DataFrame) -> DataFrame:
    """Wrap each example in its own micro-batch, which needs no grouping or padding."""
    return schedule.selectExpr(
        *_BATCH_KEY,
        "array(example_id) AS example_ids",
        *(f"array({name}) AS {name}" for name in TRAINING_COLUMNS),
    )


def _stack_examples(
    schedule: DataFrame, pad_id: int, side: str, length: int | None
) -> DataFrame:
    """Group examples into padded micro-batches.

    Grouping and sorting buffer a task's rows, so derived data is added afterwards to save memory.
    """
    width = F.col("width")

    def pad_sequences(sequences: Column | str, pad_value: int) -> Column:
        return F.transform(
            sequences, lambda seq: pad_tokens(seq, width, pad_value, side)
        )

    def build_labels(ids: Column) -> Column:
        return F.when(
            F.array_contains(ids, pad_id), masked_labels(ids, pad_id)
        ).otherwise(ids)

    if length is None:
        payload_cols, sequences = "input_ids, attention_mask", "members.input_ids"
        masks = pad_sequences("members.attention_mask", 0)
    else:
        payload_cols, sequences = "token_ids", "members.token_ids"
        masks = F.transform(sequences, lambda ids: attention_mask(ids, width, side))
    sorted_examples = (
        f"sort_array(collect_list(struct(pos, example_id, {payload_cols})))"
    )
    max_seq_length = f"array_max(transform({sequences}, ids -> size(ids)))"
    shard_cols = ["shard"] if "shard" in schedule.columns else []
    return (
        schedule.groupBy(*shard_cols, *_BATCH_KEY)
        .agg(*named(members=sorted_examples))
        .sortWithinPartitions("global_step", "micro_batch")
        .selectExpr("*", f"greatest({max_seq_length}, {length or 0}) AS width")
        .select(
            *_BATCH_KEY,
            *named(example_ids="members.example_id"),
            pad_sequences(sequences, pad_id).alias("input_ids"),
            masks.alias("attention_mask"),
            pad_sequences(F.transform(sequences, build_labels), IGNORED_LABEL).alias(
                "labels"
            ),
        )
    )


def feed_manifest(
    batches: DataFrame, save_steps: int = DEFAULTS.save_steps
) -> DataFrame:
    """Summarize the feed per save interval.

    Reports the step range, example and non-padding token counts, and first and last example ids.
    """
    return (
        batches.withColumn("real_tokens", real_token_count(F.flatten("attention_mask")))
        .selectExpr(
            "global_step",
            "real_tokens",
            "struct(epoch, micro_batch, example_ids) AS batch",
        )
        .groupBy(*named(save_interval=ceil_div("global_step", str(save_steps))))
        .agg(
            *named(
                first_step="min(global_step)",
                last_step="max(global_step)",
                examples="sum(size(batch.example_ids))",
                real_tokens="sum(real_tokens)",
                first_example_id="element_at(min(batch).example_ids, 1)",
                last_example_id="element_at(max(batch).example_ids, -1)",
            )
        )
    )
