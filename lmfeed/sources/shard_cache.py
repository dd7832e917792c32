"""Cache tokens per corpus file, so that each file is tokenized once even if others change.

::

    <shards>/parts/<name>/    examples for a batch of files, written in one job
    <shards>/index/           maps each file (path, size, modification time) to its part
    <shards>/files/           the status of each file in the latest run

A file is cached once it appears in the index, which is updated after its part is fully written. A
*range* (``_stretch``) is the rows that one task read from one file. Rows without ids are stored
with row numbers that are sequential only within their range. A cache entry is then just a table of
ranges and their offsets, so positions can shift without rewriting any tokens.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.operators.ordering import with_block_offsets
from lmfeed.sources import files
from lmfeed.sources.layout import FileSet
from lmfeed.sources.readings import ReadSpec
from lmfeed.sources.store import KeyedTable, Table, Version

_FILE_KEY = ["path", "size", "modified"]


@dataclass(frozen=True)
class CachedPart:
    """A cached part, with counts that cover only the source files that are still current."""

    version: Version
    stretches: int
    examples: int
    reading: ReadSpec


class ShardCache:
    """Per-file token cache for one corpus folder and one read and tokenization configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._index = KeyedTable(spark, path, "index", key=[*_FILE_KEY, "offset"])
        self._report = Table(spark, path, "files")

    def missing(self, file_set: FileSet) -> FileSet:
        """Return the uncached files: new, modified, or left unprocessed by an interrupted run."""
        if not self._index.exists():
            return file_set
        return file_set.narrowed(
            file_set.files.join(self._stored(), _FILE_KEY, "left_anti")
        )

    def parts(self, file_set: FileSet) -> list[CachedPart]:
        if not self._index.exists():
            return []
        agg_exprs = named(
            stretches="count(*)", examples="sum(examples)", example="min(path)"
        )
        part_stats_df = self._stretches(file_set).groupBy("part").agg(*agg_exprs)
        cached_parts = []
        for name, *counts, path in sorted(part_stats_df.collect()):
            version = self._part(name).current()
            read_spec = ReadSpec(**version.properties | {"example": path})
            cached_parts.append(CachedPart(version, *counts, read_spec))
        return cached_parts

    def store(
        self, batch: FileSet, examples_df: DataFrame, read_spec: ReadSpec
    ) -> None:
        """Cache the examples of all files in ``batch``. Rows need ``_file`` and ``_offset``."""
        name = uuid.uuid4().hex
        range_key = _range_key(F.lit(name), F.col("_file"), F.col("_offset"))
        part_df = self._part(name).replace(
            examples_df.select("*", range_key), properties=asdict(read_spec)
        )
        self._complete_parts.add(name)
        first_row_expr = "0L" if read_spec.id_type else "min(example_id)"
        ranges_df = part_df.groupBy(*named(path="_file", offset="_offset")).agg(
            *named(first_row=first_row_expr, examples="count(*)")
        )
        index_df = batch.files.withColumn("part", F.lit(name)).join(
            ranges_df, "path", "left"
        )
        self._index.merge(
            index_df.fillna(0, ["offset", "first_row", "examples"]).hint("rebalance")
        )

    def assemble(
        self, entry: Table, file_set: FileSet, parts: list[CachedPart]
    ) -> DataFrame:
        """Assemble ``entry`` from the cached examples of ``file_set``, generating ids if needed."""
        range_key = _range_key(F.col("part"), F.col("path"), F.col("offset"))
        ranges_df = self._stretches(file_set).select(
            range_key, "path", "offset", "first_row", *named(_size="examples")
        )
        if needs_ids := parts[0].reading.id_type is None:
            ranges_df = with_block_offsets(ranges_df, ["path", "offset"])
        return entry.assemble(
            [part.version for part in parts],
            ranges_df.select(
                "*", *named(_shift="_start - first_row" if needs_ids else "0L")
            ),
            sum(part.stretches for part in parts),
            "example_id" if needs_ids else None,
        )

    def report(
        self, file_set: FileSet, encoded_files: FileSet | None = None
    ) -> DataFrame:
        """Report each ``path`` and its ``status``: reused, encoded, or dropped since last run."""
        previous_version = self._report.current()
        status_df = file_set.files.select("path", F.lit("reused").alias("status"))
        if encoded_files is not None:
            encoded_df = encoded_files.files.select(
                "path", F.lit("encoded").alias("status")
            )
            status_df = (
                status_df.drop("status")
                .join(encoded_df, "path", "left")
                .fillna("reused")
            )
        elif (
            previous_version is None
            or previous_version.properties["signature"] == file_set.signature
        ):
            return status_df
        if previous_version:
            previous_df = self._report.read().filter("status != 'dropped'")
            dropped_df = previous_df.join(file_set.files, "path", "left_anti")
            status_df = status_df.union(
                dropped_df.withColumn("status", F.lit("dropped"))
            )
        properties = {"signature": file_set.signature}
        return self._report.replace(status_df.hint("rebalance"), properties=properties)

    @cached_property
    def _complete_parts(self) -> set[str]:
        names = files.names(self.spark, files.join(self.path, "parts"))
        return {name for name in names if self._part(name).exists()}

    def _stored(self) -> DataFrame:
        """Read the index, excluding parts that cache cleanup has deleted."""
        return self._index.read().filter(F.col("part").isin(self._complete_parts))

    def _stretches(self, file_set: FileSet) -> DataFrame:
        return (
            self._stored()
            .filter("examples > 0")
            .join(file_set.files, _FILE_KEY, "left_semi")
        )

    def _part(self, name: str) -> Table:
        return Table(self.spark, self.path, "parts", name)


def _range_key(part: Column, path: Column, offset: Column) -> Column:
    return F.xxhash64(part, path, offset).alias("_stretch")
