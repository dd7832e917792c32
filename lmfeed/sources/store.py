"""Versioned Parquet tables that prevent partial or duplicate output when a job fails or reruns.

Every write goes to a new version folder::

    <table>/v00000007-3fa9c1d2/manifest.json    schema, data folders and merge rule
    <table>/v00000007-3fa9c1d2/rows/            Parquet files, then Spark's _SUCCESS marker

Readers use the latest version that has the marker, so an interrupted write leaves the previous
version current. A table supports one writer at a time. Old versions are retained; ``superseded``
lists them.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmfeed.operators.ordering import latest_per_key
from lmfeed.operators.partitioning import fits_broadcast, keys_fit_broadcast
from lmfeed.sources import files

# A rewrite adds a suffix to the version name, so it sorts after that version and before the next.
_VERSION_NAME_PATTERN = re.compile(r"(v(\d{8})-[0-9a-f]{8})(?:\.(\d{8})-[0-9a-f]{8})?")
# Maximum number of row ranges that an assembled table broadcasts. Each is a pair of integers.
MAX_BROADCAST_STRETCHES = 1 << 21
_RANGE_SCHEMA = "_stretch bigint, _shift bigint"
_INTERNAL_COLUMNS = ("_merge", "_stretch", "_file", "_offset")


@dataclass(frozen=True)
class MergeRule:
    """The rule for deduplicating the stored rows of a ``KeyedTable`` to one row per key."""

    key: list[str]
    precedence: list[str]
    base: (
        str | None
    )  # path of the table that the changes apply to, relative to this one


@dataclass(frozen=True)
class Assembly:
    """Metadata for a version whose own ``_stretch, _shift`` rows select ranges from its parts."""

    stretches: int
    shifted: str | None  # the column to which ``_shift`` is added


@dataclass(frozen=True)
class Version:
    """A complete snapshot of a table."""

    number: int
    folder: str
    schema: StructType
    parts: list[str]  # data folders, oldest first
    properties: dict
    merge_rule: MergeRule | None
    # Compacted data that predates ``parts``: the data folders for each hash bucket of the key.
    segments: list[list[str]] = field(default_factory=list)
    assembly: Assembly | None = None

    @property
    def own_rows(self) -> str:
        return files.join(self.folder, "rows")

    @property
    def folders(self) -> list[str]:
        return [
            *(folder for segment in self.segments for folder in segment),
            *self.parts,
        ]


class Table:
    """A versioned table that is overwritten in full. It can read any table type given its path."""

    merge_rule: MergeRule | None = None

    def __init__(self, spark: SparkSession, *path: str):
        self.spark = spark
        self.path = files.join(*path)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in reversed(self._version_names()):
            folder = files.join(self.path, name)
            if self._is_marked(files.join(folder, "rows")):
                manifest_json = files.read_bytes(
                    self.spark, files.join(folder, "manifest.json")
                )
                version = self._version(name, json.loads(manifest_json))
                if not version.assembly or all(map(self._is_marked, version.parts)):
                    return version
        return None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, if_absent: StructType | str | None = None) -> DataFrame:
        """Read the current version.

        If there is none, return an empty DataFrame with the schema ``if_absent``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        if version := self.current():
            return self._rows(version)
        if if_absent is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self.scan(if_absent, [])

    def records(self, version: Version) -> DataFrame:
        """Return the raw records, including superseded rows, tombstones and internal columns."""
        df, delta_dirs = self.layers(version)
        return (
            df.unionByName(self.scan(version.schema, delta_dirs)) if delta_dirs else df
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        side_files: Mapping[str, bytes] | None = None,
        properties: Mapping | None = None,
        add_files: Callable[[str], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result.

        ``side_files`` and the JSON ``properties`` are committed atomically with the rows, as are
        any complete Parquet files that ``add_files`` writes to the folder passed to it.
        """
        version = self._draft(rows.schema, [], properties)
        if add_files:
            add_files(version.own_rows)
        return self._rows(self.commit(version, rows, partition_by, side_files))

    def assemble(
        self,
        parts: Sequence[Version],
        ranges_df: DataFrame,
        num_ranges: int,
        shift_col: str | None,
    ) -> DataFrame:
        """Commit a version that references rows of other tables without copying them.

        Source rows carry a range ID in ``_stretch``. Only the ``num_ranges`` ranges listed in
        ``ranges_df`` are included, and each range's ``_shift`` is added to ``shift_col``, if set.
        """
        version = replace(
            self._draft(parts[0].schema, []),
            parts=[part.own_rows for part in parts],
            assembly=Assembly(num_ranges, shift_col),
        )
        return self._rows(self.commit(version, ranges_df))

    def superseded(self) -> list[str]:
        """List the older version folders that are no longer referenced and can be cleaned up."""
        version = self.current()
        folders = [files.join(self.path, name) for name in self._version_names()]
        return [
            folder
            for folder in folders
            if version and folder < version.folder
            if not any(
                referenced.startswith(f"{folder}/") for referenced in version.folders
            )
        ]

    def scan(self, schema: StructType | str, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def base_of(self, version: Version) -> tuple[Table, Version] | None:
        """Return the base table and its current version, or None if absent or already compacted."""
        if version.segments or not (version.merge_rule and version.merge_rule.base):
            return None
        base = Table(self.spark, self.path, version.merge_rule.base)
        return (base, base_version) if (base_version := base.current()) else None

    def layers(self, version: Version) -> tuple[DataFrame, list[str]]:
        """Return the base rows, which are unique by key, and the folders of all later deltas."""
        schema, parts = version.schema, version.parts
        if version.assembly:
            return self._assembled(version), []
        if version.merge_rule is None:
            return self.scan(schema, parts), []
        if base := self.base_of(version):
            df = self.scan(schema, []).unionByName(
                Table._rows(*base), allowMissingColumns=True
            )
            return df.select(schema.names), parts
        segments, pending = (
            (version.segments, parts) if version.segments else ([parts], [])
        )
        base_df = self.scan(
            schema, [folder for segment in segments for folder in segment[:1]]
        )
        return base_df, [
            *(folder for segment in segments for folder in segment[1:]),
            *pending,
        ]

    def rewrite_of(self, version: Version) -> Version:
        """Return an uncommitted version for rewriting the same rows into new files.

        It sorts before every later write, so it is safe to commit while the writer is active.
        """
        stem, _, count = _VERSION_NAME_PATTERN.fullmatch(
            posixpath.basename(version.folder)
        ).groups("0")
        name = f"{stem}.{int(count) + 1:08d}-{uuid.uuid4().hex[:8]}"
        return replace(version, folder=files.join(self.path, name))

    def commit(
        self,
        version: Version,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        side_files: Mapping[str, bytes] | None = None,
    ) -> Version:
        """Write the manifest, then ``rows``. The ``_SUCCESS`` marker commits the version."""

        def relativize(folders: list[str]) -> list[str]:
            return [posixpath.relpath(folder, self.path) for folder in folders]

        manifest = {
            "merge": version.merge_rule and asdict(version.merge_rule),
            "assembly": version.assembly and asdict(version.assembly),
            "segments": list(map(relativize, version.segments)),
            "parts": relativize(version.parts),
            "properties": version.properties,
            "schema": version.schema.jsonValue(),
        }
        contents = {
            **(side_files or {}),
            "manifest.json": json.dumps(manifest, indent=2).encode(),
        }
        for file_name, content in contents.items():
            files.write_bytes(
                self.spark, files.join(version.folder, file_name), content
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(version.own_rows, "append", list(partition_by) or None, "zstd")
        return version

    def _draft(
        self,
        schema: StructType,
        existing_parts: Sequence[str],
        properties: Mapping | None = None,
    ) -> Version:
        number = self._next_number()
        folder = files.join(self.path, f"v{number:08d}-{uuid.uuid4().hex[:8]}")
        parts = [*existing_parts, files.join(folder, "rows")]
        return Version(
            number, folder, schema, parts, dict(properties or {}), self.merge_rule
        )

    def _is_marked(self, data_dir: str) -> bool:
        return files.exists(self.spark, files.join(data_dir, "_SUCCESS"))

    def _version_names(self) -> list[str]:
        return list(
            filter(_VERSION_NAME_PATTERN.fullmatch, files.names(self.spark, self.path))
        )

    def _next_number(self) -> int:
        names = self._version_names()
        return int(_VERSION_NAME_PATTERN.fullmatch(names[-1])[2]) + 1 if names else 0

    def _version(self, name: str, manifest: dict) -> Version:
        def resolve_paths(folders: list[str]) -> list[str]:
            return [files.join(self.path, folder) for folder in folders]

        return Version(
            number=int(_VERSION_NAME_PATTERN.fullmatch(name)[2]),
            folder=files.join(self.path, name),
            schema=StructType.fromJson(manifest["schema"]),
            parts=resolve_paths(manifest["parts"]),
            properties=manifest["properties"],
            merge_rule=(
                MergeRule(**rule)
                if (rule := manifest.get("merge"))
                else self.merge_rule
            ),
            segments=list(map(resolve_paths, manifest.get("segments", []))),
            assembly=(
                Assembly(**metadata) if (metadata := manifest.get("assembly")) else None
            ),
        )

    def _assembled(self, version: Version) -> DataFrame:
        assembly = version.assembly
        # Without a hint, Spark might broadcast the data side because token arrays compress so well.
        strategy = (
            "broadcast"
            if assembly.stretches <= MAX_BROADCAST_STRETCHES
            else "shuffle_hash"
        )
        ranges_df = self.scan(_RANGE_SCHEMA, [version.own_rows]).hint(strategy)
        df = self.scan(version.schema, version.parts).join(ranges_df, "_stretch")
        if assembly.shifted:
            df = df.withColumn(
                assembly.shifted, F.col(assembly.shifted) + F.col("_shift")
            )
        return df.select(version.schema.names)

    def _rows(self, version: Version) -> DataFrame:
        df, delta_dirs = self.layers(version)
        if version.merge_rule is None:
            return df.drop(*_INTERNAL_COLUMNS) if version.assembly else df
        if delta_dirs:
            df = apply_changes(
                df, self.scan(version.schema, delta_dirs), version.merge_rule
            )
        if "is_deleted" in df.columns:
            df = df.filter("is_deleted IS NOT TRUE")
        return df.drop("is_deleted", *_INTERNAL_COLUMNS)


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key`` that supports upserts and deletes.

    For each key, the row with the highest ``precedence`` values wins, or the most recently merged
    row if ``precedence`` is empty. If that row has ``is_deleted`` set, the key is hidden from
    reads. The row is retained as a tombstone, so a late-arriving older row cannot restore the key.

    A merge writes only the changes, which are resolved at read time, so its cost does not grow with
    the table. Once there are ``max_parts`` parts, the recent ones are compacted. Changes apply on
    top of the rows of ``base``, which only ``lmfeed.sources.compaction`` copies.
    """

    def __init__(
        self,
        spark: SparkSession,
        *path: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        base: Table | None = None,
        max_parts: int = 16,
    ):
        super().__init__(spark, *path)
        relative_base = base and posixpath.relpath(base.path, self.path)
        self.merge_rule = MergeRule(
            list(key), list(precedence) or ["_merge"], relative_base
        )
        self.max_parts = max_parts

    def merge(self, changes_df: DataFrame, delivery: int | None = None) -> None:
        """Merge ``changes_df``, which must contain at most one row per key.

        ``delivery`` is the micro-batch ID. If it matches that of the previous merge, the batch is
        treated as a replay and skipped.
        """
        version = self.current()
        if (
            version
            and delivery is not None
            and version.properties.get("delivery") == delivery
        ):
            return
        rule = self.merge_rule
        if rule.precedence == ["_merge"]:
            changes_df = changes_df.withColumn("_merge", F.lit(self._next_number()))
        parts = version.parts if version else []
        if len(parts) >= self.max_parts:
            parts, parts_to_compact = self._split_for_folding(parts)
            changes_df = changes_df.unionByName(
                self.scan(changes_df.schema, parts_to_compact)
            )
            changes_df = latest_per_key(changes_df, rule.key, rule.precedence)
        new_version = self._draft(changes_df.schema, parts, {"delivery": delivery})
        self.commit(
            replace(new_version, segments=version.segments if version else []),
            changes_df,
        )

    def _split_for_folding(self, parts: list[str]) -> tuple[list[str], list[str]]:
        """Split ``parts`` into those to retain and those to compact.

        An older part is retained until the parts after it total at least half its size.
        """
        sizes = [files.size(self.spark, part) for part in parts]
        candidates = (
            i for i in range(len(parts)) if 2 * sum(sizes[i + 1 :]) >= sizes[i]
        )
        start = next(candidates, len(parts) - 1)
        return parts[:start], parts[start:]


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the highest-precedence record for each key. ``base_df`` must be unique by key."""
    keys_df = changes_df.select(*rule.key)
    if fits_broadcast(base_df) or not keys_fit_broadcast(keys_df):
        return latest_per_key(
            base_df.unionByName(changes_df), rule.key, rule.precedence
        )
    # Few changes to a large table: broadcast the changed keys to avoid shuffling unchanged rows.
    affected_df = base_df.join(F.broadcast(keys_df), rule.key, "left_semi").unionByName(
        changes_df
    )
    unchanged_df = base_df.join(F.broadcast(keys_df), rule.key, "left_anti")
    merged_df = unchanged_df.unionByName(
        latest_per_key(affected_df, rule.key, rule.precedence)
    )
    return merged_df.select(base_df.columns)
