"""Save an artifact, such as a feed or a model, along with the vocabulary for its token IDs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lmfeed.sources.model_folder import serialize_model_folder
from lmfeed.sources.store import Table
from lmfeed.vocabulary import Vocabulary


def tagged_table(spark: SparkSession, output_dir: str, tag: str | None) -> Table:
    """Return the table at ``output_dir/manual-<tag>``, or at ``output_dir`` if there is no tag.

    The prefix distinguishes manual saves from checkpoints: they are never resumed from or expired.
    """
    return (
        Table(spark, output_dir, f"manual-{tag}") if tag else Table(spark, output_dir)
    )


def save_with_vocabulary(
    df: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    tag: str | None = "final",
    properties: Mapping | None = None,
    add_files: Callable[[str], None] | None = None,
) -> DataFrame:
    """Save ``df`` under ``tag`` with vocabulary sidecar files, and return the saved DataFrame."""
    spark = df.sparkSession
    table = tagged_table(spark, output_dir, tag)
    sidecars = serialize_model_folder(spark, vocabulary)
    return table.replace(
        df, side_files=sidecars, properties=properties, add_files=add_files
    )
