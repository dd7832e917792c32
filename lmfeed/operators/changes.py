"""Propagate source file inserts, updates and deletes to the examples derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.operators.examples import (
    TRAINING_COLUMNS,
    encode_examples,
    tokenize_and_truncate,
)
from lmfeed.operators.ordering import latest_per_key
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.settings import DEFAULTS
from lmfeed.vocabulary import Vocabulary

# Ordering columns that determine a file's latest change, regardless of arrival order.
CHANGE_PRECEDENCE = ("changed_at", "change_id")


def latest_changes(changes: DataFrame, split: str) -> DataFrame:
    """Return the latest change per file, treating a move out of ``split`` as a delete."""
    is_deleted = F.col("is_deleted") | (F.col("split") != split)
    normalized = changes.select(
        "example_id",
        *CHANGE_PRECEDENCE,
        is_deleted.alias("is_deleted"),
        F.when(~is_deleted, F.col("content")).alias("content"),
    )
    return latest_per_key(normalized, ["example_id"], CHANGE_PRECEDENCE)


def changed_examples(
    changes: DataFrame, vocabulary: Vocabulary, max_length: int, split: str
) -> DataFrame:
    """Return an encoded example or a tombstone per changed file, to merge into a token cache."""
    latest = repartition_if_needed(latest_changes(changes, split), "example_id")
    arrays = {
        name: F.when(~F.col("is_deleted"), F.col(name)) for name in TRAINING_COLUMNS
    }
    return encode_examples(latest, "content", vocabulary, max_length).withColumns(
        arrays
    )


def stale_cache_entries(
    corpus: DataFrame,
    changes: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = DEFAULTS.max_length,
    split: str = "train",
) -> DataFrame:
    """Return the status of each changed file in the token cache built from ``corpus``.

    ``status`` is ``missing`` (needed but not cached), ``orphaned`` (cached but no longer needed),
    ``stale`` (tokens differ after truncation) or ``unaffected``. Only modified texts are tokenized.
    """
    cached = (
        corpus.filter(F.col("split") == split)
        .join(changes.select("example_id").distinct(), "example_id", "left_semi")
        .selectExpr("example_id", "coalesce(content, '') AS old")
    )
    is_modified = "NOT is_deleted AND old != coalesce(content, '')"
    comparison = (
        latest_changes(changes, split)
        .join(cached, "example_id", "left")
        .filter("old IS NOT NULL OR NOT is_deleted")
        .selectExpr(
            "example_id",
            "CASE WHEN old IS NULL THEN 'missing' WHEN is_deleted THEN 'orphaned' END AS status",
            f"if({is_modified}, old, NULL) AS old_text",
            f"if({is_modified}, content, NULL) AS new_text",
        )
    )
    for version in ("old", "new"):
        comparison = tokenize_and_truncate(
            comparison, f"{version}_text", vocabulary, max_length
        )
        comparison = comparison.drop("token_count").withColumnRenamed(
            "token_ids", f"{version}_ids"
        )
    return comparison.selectExpr(
        "example_id",
        "coalesce(status, if(old_ids = new_ids, 'unaffected', 'stale')) AS status",
    )
