"""Resume a saved feed after a given step without sorting the corpus again.

Feed files hold consecutive step ranges. Only the file containing the resume point is read and
filtered. Later files are copied byte for byte on the executors, and earlier ones are never opened.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.operators.schedule import resume_feed
from lmfeed.sources.storage import open_folder
from lmfeed.sources.store import Table, Version


@dataclass(frozen=True)
class StepIndex:
    """Maps steps to files: ``part-<n>`` ends before step ``origin + (n + 1) * steps_per_file``."""

    origin: int
    steps_per_file: int

    def file_of(self, step: int) -> int:
        return (step - self.origin) // self.steps_per_file


@dataclass(frozen=True)
class SavedFeed:
    table: Table
    version: Version

    @property
    def facts(self) -> dict:
        return self.version.properties

    def remainder(self, after_step: int) -> tuple[DataFrame, Callable[[str], None]]:
        """Return the boundary file's remaining batches and a callback that copies later files."""
        spark = self.table.spark
        boundary_index = StepIndex(**self.facts["index"]).file_of(after_step + 1)
        feed_df = self.table.records(self.version)
        source = open_folder(spark, self.version.own_rows)
        boundary_df = resume_feed(
            feed_df.filter(_file_number() == boundary_index), after_step
        )

        def copy_later_files(folder: str) -> None:
            target = open_folder(spark, folder)

            def copy_file(name: str) -> list[tuple]:
                source.copy(name, target, name)
                return []

            later_files_df = spark.read.load(source.root, "binaryFile").filter(
                _file_number() > boundary_index
            )
            copy_df = source.visit(
                later_files_df.select("_metadata.file_name"), copy_file, "name string"
            )
            copy_df.write.save(format="noop", mode="append")

        sorted_df = boundary_df.coalesce(1).sortWithinPartitions(
            "global_step", "micro_batch"
        )
        return sorted_df, copy_later_files


def find_complete_feed(table: Table, recipe: str) -> SavedFeed | None:
    """Return the saved feed if it has every micro-batch of ``recipe`` and executors can copy it."""
    version = table.current()
    properties = version.properties if version else {}
    if (
        properties.get("recipe") != recipe
        or not open_folder(table.spark, table.path).in_tasks
    ):
        return None
    expected_batches = properties["epochs"] * -(
        -properties["total_examples"] // properties["batch_size"]
    )
    return (
        SavedFeed(table, version)
        if table.records(version).count() == expected_batches
        else None
    )


def _file_number() -> Column:
    return F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast(
        "bigint"
    )
