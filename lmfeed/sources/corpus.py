"""Read a named split of a corpus, and write a corpus partitioned by split."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lmfeed.operators.splits import UnknownSplitError
from lmfeed.sources.cards import SplitFiles
from lmfeed.sources.layout import FileSet, Layout, find_layout, build_layout
from lmfeed.sources.scans import (
    ORIGIN_COLUMNS,
    Scan,
    as_struct,
    data_source,
    scan_files,
    union_by_name,
)
from lmfeed.sources.storage import open_folder


def load_corpus(
    spark: SparkSession,
    source: str,
    split: str | None = "train",
    format: str | None = None,
    schema: StructType | str | None = None,
    allow_empty: bool = False,
    *,
    split_files: SplitFiles | None = None,
    config: str | None = None,
) -> DataFrame:
    """Read all columns of one split of ``source``, or of the whole corpus if ``split`` is None.

    A split is defined either by the files ``find_layout`` assigns to it, in which case no other
    files are opened, or by the ``split`` column. If the corpus has neither, all rows belong to
    ``train``. ``format`` is one of ``FILE_FORMATS``, or ``table`` if ``source`` is a catalog table;
    by default it is inferred from the file names. Columns are matched by name, and missing columns
    are filled with nulls. A malformed record fails the job.

    Raises ``UnknownSplitError`` if the split does not exist. With ``allow_empty``, a value not
    found in the ``split`` column returns an empty DataFrame instead.
    """
    if format == "table":
        return filter_tables_by_split([spark.table(source)], split, allow_empty)[0]
    layout = find_layout(
        spark,
        source,
        format,
        by_split=split is not None,
        split_files=split_files,
        config=config,
    )
    return read_split(layout, split, schema, allow_empty).drop(*ORIGIN_COLUMNS)


def load_by_manifest(
    manifest_df: DataFrame,
    folder: str,
    split: str = "train",
    format: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read exactly the files in ``folder`` that a stored or corrected manifest assigns to a split.

    ``manifest_df`` must have ``path``, ``split`` and ``status`` columns; repeated entries are
    deduplicated. Raises ``LayoutError`` naming the file if one is conflicting or unassigned.
    """
    spark = manifest_df.sparkSession
    files_df = manifest_df.select("path", "split", "status").distinct()
    files_df = files_df.selectExpr(
        "*", "bigint(NULL) AS size", "bigint(NULL) AS modified"
    )
    return read_split(
        build_layout(open_folder(spark, folder), files_df, format), split, schema
    ).drop(*ORIGIN_COLUMNS)


def read_split(
    layout: Layout,
    split: str | None,
    schema: StructType | str | None,
    allow_empty: bool = False,
) -> DataFrame:
    """Read a split with all its columns, or only those in ``schema``, plus ``ORIGIN_COLUMNS``."""
    file_set = layout.files_of(split)
    schema = as_struct(schema)
    if schema is None:
        file_set.require_files()
    scans = filter_scans_by_split(
        file_set, scan_files(file_set, schema), split, allow_empty
    )
    df = union_by_name(
        file_set.files.sparkSession, [scan.rows for scan in scans], schema
    )
    return df.drop("split") if split and schema and "split" not in schema.names else df


def filter_scans_by_split(
    file_set: FileSet, scans: list[Scan], split: str | None, allow_empty: bool = False
) -> list[Scan]:
    """Filter each scan to ``split``, unless ``file_set`` was already filtered by path."""
    if file_set.split:
        return scans
    filtered_dfs = filter_tables_by_split(
        [scan.rows for scan in scans], split, allow_empty
    )
    return [replace(scan, rows=df) for scan, df in zip(scans, filtered_dfs)]


def get_split_column(df: DataFrame) -> Column:
    """Return the ``split`` column, or ``train`` if absent, for files with no assigned split."""
    return F.col("split").cast("string") if "split" in df.columns else F.lit("train")


def filter_tables_by_split(
    dfs: list[DataFrame], split: str | None, allow_empty: bool
) -> list[DataFrame]:
    """Filter each DataFrame to ``split``.

    Raises ``UnknownSplitError`` if only other splits have rows, unless ``allow_empty`` is set.
    """
    if split is None:
        return dfs
    filtered_dfs = [df.filter(get_split_column(df) == split) for df in dfs]
    if not allow_empty and not _has_rows(filtered_dfs) and _has_rows(dfs):
        raise UnknownSplitError(f"no split {split!r} in the corpus")
    return filtered_dfs


def write_corpus(
    corpus_df: DataFrame, output_dir: str, format: str = "parquet"
) -> None:
    """Write ``corpus_df`` to a new directory, partitioned by ``split``."""
    source, options = data_source(format)
    corpus_df.write.save(output_dir, source, partitionBy="split", **options)


def _has_rows(dfs: list[DataFrame]) -> bool:
    return not all(df.isEmpty() for df in dfs)
