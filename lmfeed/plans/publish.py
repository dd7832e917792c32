"""Tokenize a corpus once and publish it as a dataset that trainers can load without encoding.

::

    <target>/_NEEDS_CARD                                  marker file, written first
    <target>/data/<attempt>/split=<name>/part-*.parquet   sorted by ascending id in file name order
    <target>/README.md                                    written last; lists files and row counts

Loaders reject the folder until its dataset card exists, then read only the attempt the card lists.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.encoding import limit_batch_size
from lmfeed.functions.sql import named, quoted
from lmfeed.operators.examples import (
    TRAINING_COLUMNS,
    choose_text_column,
    copy_labels,
    tokenize_and_truncate,
    pad_examples,
)
from lmfeed.operators.partitioning import repartition_if_needed, task_count
from lmfeed.operators.split_names import SPLIT_KEYWORDS
from lmfeed.plans.datasets import load_all_columns
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS, require_positive
from lmfeed.sources import files
from lmfeed.sources.cards import CARD_FILE, NEEDS_CARD_FILE, DatasetCard, read_card
from lmfeed.sources.model_folder import read_model_folder
from lmfeed.sources.token_cache import fingerprint
from lmfeed.vocabulary import Vocabulary

ROWS_PER_FILE = 250_000
MAX_ROWS_PER_TASK = 1_000_000
# Spark's part file names sort correctly for up to 100,000 tasks of 1,000 files each. Target far
# fewer files per task, since range partitions are only approximately balanced.
_MAX_TASKS, _FILES_PER_TASK = 100_000, 100


def publish_dataset(
    corpus: DataFrame,
    model: Vocabulary | str,
    output_dir: str,
    max_length: int = DEFAULTS.max_length,
    rows_per_file: int = ROWS_PER_FILE,
    splits: Sequence[str] = tuple(SPLIT_KEYWORDS),
    batch_size: int = DEFAULTS.encode_batch_size,
) -> DataFrame:
    """Publish the examples of ``splits`` to ``output_dir``, then read them back and return them.

    ``corpus`` needs ``example_id``, ``split`` and a text column. ``model`` is a vocabulary or a
    model folder. Empty splits are omitted. A rerun completes an interrupted publish and leaves a
    finished one unchanged. Published datasets are immutable: raises ``FileExistsError`` if
    ``output_dir`` already has a card that does not match this dataset.
    """
    require_positive(max_length=max_length, rows_per_file=rows_per_file)
    if not all(re.fullmatch(r"[\w.-]+", name, re.ASCII) for name in splits):
        raise ValueError(f"splits must have plain names, unlike {list(splits)}")
    spark = corpus.sparkSession
    vocabulary = read_model_folder(spark, model) if isinstance(model, str) else model
    text_col = quoted(
        choose_text_column(corpus.schema, exclude=["example_id", "split"])
    )
    texts = corpus.select("split", "example_id", *named(text=text_col))
    texts = texts.filter(F.col("split").isin(*splits))

    digest_expr = "string(sum(cast(xxhash64(example_id, text) AS decimal(38, 0))))"
    split_stats = sorted(
        texts.groupBy("split")
        .agg(*named(rows="count(*)", digest=digest_expr))
        .collect()
    )
    settings = [vocabulary.identity(spark), max_length, rows_per_file]
    dataset_fingerprint = fingerprint({"corpus": split_stats, "settings": settings})
    if not _is_published(spark, output_dir, dataset_fingerprint):
        attempt_dir = f"data/{uuid.uuid4().hex[:12]}"
        row_counts = {row.split: row.rows for row in split_stats}
        if not files.exists(
            spark, marker_path := files.join(output_dir, NEEDS_CARD_FILE)
        ):
            files.write_bytes(spark, marker_path, b"")
        with limit_batch_size(spark, batch_size):
            partitioned_df = repartition_if_needed(texts, "example_id")
            tokenized_df = tokenize_and_truncate(
                partitioned_df, "text", vocabulary, max_length, batch_size
            )
            # Materialize so the sampling pass of repartitionByRange does not repeat tokenization.
            tokenized_df = materialize(tokenized_df.drop("token_count"))
        num_partitions = _num_tasks(spark, sum(row_counts.values()), rows_per_file)
        sorted_df = tokenized_df.repartitionByRange(
            num_partitions, "split", "example_id"
        )
        sorted_df = sorted_df.sortWithinPartitions("split", "example_id")
        writer = copy_labels(pad_examples(sorted_df, vocabulary, max_length)).write
        writer = writer.option("maxRecordsPerFile", rows_per_file).partitionBy("split")
        writer.parquet(files.join(output_dir, attempt_dir), compression="zstd")
        card = DatasetCard(
            {name: [f"{attempt_dir}/split={name}/*.parquet"] for name in row_counts},
            row_counts,
            dataset_fingerprint,
        )
        description = (
            f"Examples of {max_length} tokens, padded with id {vocabulary.fill_id}."
        )
        files.write_whole(
            spark, files.join(output_dir, CARD_FILE), card.text(description)
        )

    null_array_cols = named(
        **dict.fromkeys(TRAINING_COLUMNS, "cast(NULL AS array<int>)")
    )
    published_df = load_all_columns(spark, [output_dir], numbered=True).rows
    typed_df = published_df.unionByName(
        texts.limit(0).select("example_id", *null_array_cols), True
    )
    return typed_df.select(
        "example_id", "split", "shard", "position", *TRAINING_COLUMNS
    )


def _is_published(
    spark: SparkSession, output_dir: str, dataset_fingerprint: str
) -> bool:
    if not files.exists(spark, files.join(output_dir, CARD_FILE)):
        return False
    card = read_card(spark, output_dir)
    if card is None or card.recipe != dataset_fingerprint:
        raise FileExistsError(
            f"{output_dir} holds another dataset; publish to a new folder"
        )
    return True


def _num_tasks(spark: SparkSession, num_rows: int, rows_per_file: int) -> int:
    target_rows_per_task = max(num_rows // task_count(spark), rows_per_file)
    rows_per_task = min(
        target_rows_per_task, _FILES_PER_TASK * rows_per_file, MAX_ROWS_PER_TASK
    )
    return min(num_rows // rows_per_task + 1, _MAX_TASKS)
