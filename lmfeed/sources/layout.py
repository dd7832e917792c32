"""Build a corpus manifest: one row per data file, with its size, modification time and split.

Files are listed on the cluster and assigned to splits by path, in this order of precedence:

1. The user's mapping from splits to file patterns, or else the mapping in the dataset card.
2. A ``split=<name>`` partition folder in the file's path.
3. Split keywords at any depth of the path (see ``lmfeed.operators.split_names``).
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.operators.split_names import (
    SPLIT_KEYWORD_PATTERN,
    UNRESOLVED_STATUSES,
    KEYWORD_TO_SPLIT,
    match_declared_splits,
    matches_any_glob,
    infer_splits_from_keywords,
    with_split_status,
)
from lmfeed.operators.splits import UnknownSplitError
from lmfeed.session import materialize
from lmfeed.sources import files
from lmfeed.sources.cards import NEEDS_CARD_FILE, DatasetCard, SplitFiles, read_card
from lmfeed.sources.storage import Folder, list_files, open_folder
from lmfeed.sources.store import Table

# File format for each supported extension.
EXTENSION_TO_FORMAT = {
    "parquet": "parquet",
    "jsonl": "jsonl",
    "json": "jsonl",
    "csv": "csv",
    "txt": "text",
}
MAX_SPLITS = 10_000

_EXTENSION_PATTERN = (
    rf"(?i)\.({'|'.join(EXTENSION_TO_FORMAT)})(?:\.(?:gz|bz2|zst|lz4|snappy|deflate))?$"
)
# Always excluded: metadata files, commit markers, checksums and tool folders.
_METADATA_FILE_PATTERN = (
    r"(readme|licen[cs]e|changelog)(\.(md|txt|rst))?|dataset_(infos?|dict)\.json"
)
_MARKER_FILE_PATTERN = (
    rf"_SUCCESS|{NEEDS_CARD_FILE}|_(common_)?metadata|_(started|committed)_\w+"
)
_TOOL_FILE_PATTERN = (
    r"\.[^/]*\.(crc|part)|\._[^/]*|\.DS_Store|\.git(attributes|ignore|keep)"
)
_TOOL_FOLDER_PATTERN = r"_temporary|__pycache__|\.(git|cache|ipynb_checkpoints)"
_NON_DATA_PATTERN = rf"(?i)(^|/)(({_METADATA_FILE_PATTERN}|{_MARKER_FILE_PATTERN}|{_TOOL_FILE_PATTERN})$|({_TOOL_FOLDER_PATTERN})/)"
# Scripts, images and config files are usually auxiliary, but can be the data in a text corpus.
_AUXILIARY_FILE_PATTERN = r"(?i)\.(md|py|ya?ml|png|jpe?g|svg|pdf)$|(^|/)\.[^./]*$"
_TABLE_MANIFEST_PATTERN = r"^v[0-9]{8}-[0-9a-f]{8}/manifest\.json$"


class LayoutError(ValueError):
    """Raised when the files of a corpus are ambiguous, inconsistent or incomplete."""


@dataclass(frozen=True)
class FileSet:
    """Data files of a single format, with their count and total size."""

    folder: Folder
    format: str
    files: DataFrame  # path (relative to the folder), size, modified
    count: int
    size: int
    split: str | None = None  # split assigned from the file paths
    signature: str = ""  # changes when a file is added, removed or rewritten
    stated_rows: int | None = None  # row count declared in the dataset card

    def narrowed(self, subset_df: DataFrame) -> FileSet:
        """Return a materialized ``FileSet`` for a subset of these files."""
        materialized_df = materialize(subset_df.hint("rebalance"))
        count, size = materialized_df.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        return FileSet(
            self.folder, self.format, materialized_df, count, size, self.split
        )

    def pieces(self, max_bytes: int, max_files: int) -> Iterator[FileSet]:
        """Hash-partition the files into batches. Both limits are approximate."""
        num_buckets = min(
            max(self.size // max_bytes, self.count // max_files) + 1, self.count
        )
        if num_buckets == 1:
            yield self
            return
        bucket = F.pmod(F.xxhash64("path"), F.lit(num_buckets))
        batches = (
            self.narrowed(self.files.filter(bucket == i)) for i in range(num_buckets)
        )
        yield from (batch for batch in batches if batch.count)

    def require_files(self) -> None:
        if not self.count:
            raise LayoutError(
                f"{self.folder.root} has no data files; scripts need a format"
            )

    def require_rows(self, row_count: int) -> None:
        if self.stated_rows not in (None, row_count):
            raise LayoutError(
                f"split {self.split!r} of {self.folder.root} is incomplete: "
                f"it has {row_count} rows, and its card states {self.stated_rows}"
            )


@dataclass(frozen=True)
class Layout:
    """A corpus manifest. ``splits`` is empty if neither a dataset card nor the paths define any."""

    manifest: DataFrame  # path, size, modified, split, status
    everything: FileSet
    splits: dict[str, FileSet]
    is_declared: bool = False

    def files_of(self, split: str | None) -> FileSet:
        """Return a split's files. Inferred splits accept aliases: ``val`` for ``validation``."""
        if split is None or not (self.splits or self.is_declared):
            return self.everything
        for name in (split, KEYWORD_TO_SPLIT.get(split.lower())):
            if name in self.splits and (name == split or not self.is_declared):
                return self.splits[name]
        raise UnknownSplitError(f"no split {split!r} among {sorted(self.splits)}")


def find_layout(
    spark: SparkSession,
    source: str,
    format: str | None = None,
    *,
    by_split: bool = True,
    split_files: SplitFiles | None = None,
    config: str | None = None,
    folder_per_split: bool = False,
) -> Layout:
    """Discover the layout of a folder, glob or single file, inferring ``format`` if omitted.

    ``split_files`` overrides the dataset card's mapping, and ``config`` selects one of its configs.
    With ``folder_per_split``, otherwise unassigned files use their top-level folder as the split.
    See ``build_layout`` for the errors raised; ``by_split=False`` skips split validation.
    """
    if split_files is None and (file_stat := files.stat_file(spark, source)):
        return _single_file_layout(spark, format, *file_stat)
    folder, listing_df = list_data_files(spark, source)
    if format != "text":
        listing_df = listing_df.filter(~F.col("path").rlike(_AUXILIARY_FILE_PATTERN))
    card = find_card(spark, source, split_files, config)
    splits = _infer_splits_from_path()
    if folder_per_split and not listing_df.filter(F.size(splits) > 0).isEmpty():
        top_folder = F.regexp_extract_all("path", F.lit("^([^/]+)/"))
        splits = F.when(F.size(splits) > 0, splits).otherwise(top_folder)
    return build_layout(
        folder, assign_splits(listing_df, card, splits), format, card, by_split
    )


def list_data_files(spark: SparkSession, source: str) -> tuple[Folder, DataFrame]:
    """Return the corpus folder and its file listing, excluding metadata and marker files.

    The listing is recursive and includes names that start with an underscore or a dot. For a table
    written by this library, such as an imported corpus, only the current version is listed.
    """
    root, pattern = source, None
    if not files.is_folder(spark, source):
        if not (
            glob_match := re.fullmatch(r"([^*?\[{]*/)?([^/]*[*?\[{].*?)/?", source)
        ):
            raise FileNotFoundError(f"no corpus at {source}")
        root = glob_match[1] or "."
        pattern = glob_match[2]
    folder = open_folder(spark, root)
    path = F.col("path")
    listing_df = list_files(spark, folder).filter(~path.rlike(_NON_DATA_PATTERN))
    if pattern:
        return folder, listing_df.filter(
            matches_any_glob(path, [pattern, f"{pattern}/**"])
        )
    if listing_df.filter(path.rlike(_TABLE_MANIFEST_PATTERN)).isEmpty():
        return folder, listing_df
    version = Table(spark, source).current()
    if version is None or version.merge_rule or version.assembly:
        raise LayoutError(
            f"{source} is an incomplete table, or one that only Table.read resolves"
        )
    return list_data_files(spark, version.own_rows)


def find_card(
    spark: SparkSession,
    folder: str,
    split_files: SplitFiles | None = None,
    config: str | None = None,
) -> DatasetCard | None:
    """Return the dataset card of ``folder``, if any, or build one from ``split_files`` if given."""
    card = (
        read_card(spark, folder, config)
        if split_files is None
        else DatasetCard.of(split_files)
    )
    if card is None and files.exists(spark, files.join(folder, NEEDS_CARD_FILE)):
        raise LayoutError(f"{folder} is incomplete: its publication was cut short")
    return card


def assign_splits(
    listing_df: DataFrame, card: DatasetCard | None, splits: Column | None = None
) -> DataFrame:
    """Build a dataset's manifest. Without a card, use ``splits`` or else the path keywords."""
    if card is not None:
        declared_splits = match_declared_splits(F.col("path"), card.patterns)
        return with_split_status(listing_df, declared_splits, F.lit("undeclared"))
    splits = infer_splits_from_keywords(F.col("path")) if splits is None else splits
    is_unsplit = listing_df.filter(F.size(splits) > 0).isEmpty()
    return with_split_status(
        listing_df, splits, F.lit("default" if is_unsplit else "unassigned")
    )


def build_layout(
    folder: Folder,
    manifest_df: DataFrame,
    format: str | None = None,
    card: DatasetCard | None = None,
    by_split: bool = True,
) -> Layout:
    """Aggregate a manifest by split. Only the aggregates are collected to the driver.

    Raises ``LayoutError`` for mixed or unknown formats, a declared split without files, or a file
    with a conflicting or missing split, in which case the message includes its path.
    """
    grouped = manifest_df.filter("status != 'undeclared'").groupBy("status", "split")
    extension = F.lower(F.regexp_extract("path", _EXTENSION_PATTERN, 1))
    digest_expr = "sum(cast(xxhash64(path, size, modified) AS decimal(38, 0)))"
    groups = grouped.agg(
        F.collect_set(extension).alias("endings"),
        *named(
            files="count(*)",
            size="coalesce(sum(size), 0)",
            digest=digest_expr,
            first="min(path)",
        ),
    ).take(MAX_SPLITS + 1)
    if len(groups) > MAX_SPLITS:
        raise LayoutError(
            f"the paths in {folder.root} name too many splits; declare the real ones"
        )
    for group in sorted(groups, key=lambda group: group.first) if by_split else []:
        if group.status in UNRESOLVED_STATUSES:
            reason = "several" if group.status == "conflict" else "none"
            raise LayoutError(
                f"{group.first} belongs to {reason} of the splits of {folder.root} "
                f"({group.status} files: {group.files}); declare the files of each split"
            )
    formats = {
        EXTENSION_TO_FORMAT.get(ext, "unknown")
        for group in groups
        for ext in group.endings
    }
    if format is None and (len(formats) > 1 or "unknown" in formats):
        raise LayoutError(
            f"name the format of {folder.root}, whose files are {sorted(formats)}"
        )

    def build_file_set(
        group_rows: list, condition: Column, split: str | None = None
    ) -> FileSet:
        count, size, digest = (
            sum(group[n] for group in group_rows) for n in ("files", "size", "digest")
        )
        return FileSet(
            folder,
            format or min(formats, default="parquet"),
            manifest_df.filter(condition).select("path", "size", "modified"),
            count,
            size,
            split,
            signature=f"{folder.root}:{count}:{digest}",
            stated_rows=card.rows.get(split) if card else None,
        )

    splits = {
        group.split: build_file_set([group], F.col("split") == group.split, group.split)
        for group in groups
        if group.status == "named"
    }
    if missing_splits := sorted(
        card.patterns.keys() - splits.keys() if card and by_split else []
    ):
        raise LayoutError(
            f"{folder.root} has no files of the declared splits {missing_splits}"
        )
    all_files = build_file_set(groups, F.col("status") != "undeclared")
    return Layout(manifest_df, all_files, splits, is_declared=card is not None)


def unescaped(text: Column) -> Column:
    """Percent-decode a path or partition value, preserving plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _single_file_layout(
    spark: SparkSession, format: str | None, path: str, size: int, modified: int
) -> Layout:
    """Build a layout for one file, bypassing name filters. The format falls back to Parquet."""
    (root, name), signature = posixpath.split(path), f"{path}:{size}:{modified}"
    values_clause = "VALUES (?, bigint(?), bigint(?)) AS listing(path, size, modified)"
    listing_df = spark.sql(
        f"SELECT * FROM {values_clause}", args=[name, size, modified]
    )
    ext_match = re.search(_EXTENSION_PATTERN, name)
    format = format or (
        EXTENSION_TO_FORMAT[ext_match[1].lower()] if ext_match else "parquet"
    )
    file_set = FileSet(
        open_folder(spark, f"{root}/"),
        format,
        listing_df,
        1,
        int(size),
        signature=signature,
    )
    return Layout(
        listing_df.selectExpr("*", "'train' AS split", "'default' AS status"),
        file_set,
        {},
    )


def _infer_splits_from_path() -> Column:
    """Infer a file's splits from ``split=`` partition folders, falling back to path keywords."""
    path = F.col("path")
    # Ignore script names such as train.py, which describe the script rather than a split.
    search_path = F.when(path.rlike(_EXTENSION_PATTERN), path).otherwise(
        F.regexp_replace(path, "[^/]*$", "")
    )
    # Strip shard numbers and prefixes: train_2 and go_train both map to train.
    normalized_path = F.regexp_replace(
        search_path, r"(_[0-9]+)+(_of_[0-9]+)?(?!\w)", ""
    )
    prefix_pattern = rf"(?<!\w)(?!{SPLIT_KEYWORD_PATTERN}_)\w*?_(?={SPLIT_KEYWORD_PATTERN}(?![A-Za-z]))"
    partition_values = F.regexp_extract_all(path, F.lit("(?:^|/)split=([^/]*)(?=/)"))
    return F.when(
        F.size(partition_values) > 0,
        F.array_distinct(F.transform(partition_values, unescaped)),
    ).otherwise(
        infer_splits_from_keywords(
            F.regexp_replace(normalized_path, prefix_pattern, "")
        )
    )
