"""Validate published dataset folders and import them into one corpus table."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType

from lmfeed.functions.sql import quoted
from lmfeed.operators.split_names import build_split_manifest
from lmfeed.operators.splits import SplitSlice, parse_split_expression, slice_splits
from lmfeed.session import materialize
from lmfeed.sources.cards import SplitFiles
from lmfeed.sources.census import missing_columns
from lmfeed.sources.corpus import filter_scans_by_split, get_split_column
from lmfeed.sources.file_order import number_in_file_order
from lmfeed.sources.layout import (
    FileSet,
    Layout,
    assign_splits,
    find_card,
    find_layout,
    list_data_files,
)
from lmfeed.sources.readings import ReadSpec, merge_read_specs, text_column
from lmfeed.sources.scans import (
    ORIGIN_COLUMNS,
    Scan,
    get_file_metadata,
    scan_files,
    union_by_name,
)
from lmfeed.sources.store import Table

log = logging.getLogger(__name__)

FILE_KEY_COL = "file_key"
CORPUS_SCHEMA = f"""
    dataset string, format string, split string, position bigint, {FILE_KEY_COL} string, content string"""


@dataclass(frozen=True)
class ImportResult:
    """Imported rows with all their columns, and reports of undeclared files and missing columns."""

    rows: DataFrame
    undeclared_files: DataFrame  # dataset, path
    missing_columns: DataFrame  # dataset, split, path, missing


def write_split_manifest(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write the ``split`` and ``status`` of every file, and return the saved manifest.

    ``source`` is a listing of many datasets, with ``dataset`` and ``path``, or one dataset folder.
    For a folder, all but metadata and marker files are included, and the dataset card, if any,
    determines the splits. ``load_by_manifest`` reads a dataset using its rows in the manifest.
    """
    if isinstance(source, str):
        _, listing = list_data_files(spark, source)
        assigned_df = assign_splits(listing, find_card(spark, source))
        manifest_df = assigned_df.select(_dataset(source), "path", "split", "status")
    else:
        manifest_df = build_split_manifest(source)
    return Table(spark, output_dir).replace(manifest_df)


def load_dataset(
    spark: SparkSession,
    folder: str,
    split_expr: str | None = None,
    **layout_options: SplitFiles | str,
) -> DataFrame:
    """Load a dataset folder's texts, optionally selected by an expression like ``train[:10%]``.

    ``find_layout`` detects the format and splits, using ``layout_options``. If no file path names
    a split, the ``split`` column is used, defaulting to ``train``. A row's key is its
    ``file_key`` or, if that is missing or null, the SHA-256 of ``<dataset>/<file>:<row>``.
    ``position`` is its index in the full split, ordered by key. Missing text becomes ``""``.
    """
    layout = find_layout(spark, folder, **layout_options)
    terms = parse_split_expression(split_expr) if split_expr else []
    split_files = _files_by_split(layout, sorted({term.split for term in terms}))
    scans = [
        (split, scan)
        for split, file_set in split_files.items()
        for scan in scan_files(file_set)
    ]
    texts_df = _materialize_keyed_texts(spark, folder, scans)
    if not terms:
        terms = [
            SplitSlice(name)
            for (name,) in texts_df.select("split").distinct().collect()
        ]
    return slice_splits(texts_df, terms or [SplitSlice("train")], FILE_KEY_COL).select(
        _dataset(folder),
        F.lit(layout.everything.format).alias("format"),
        "split",
        F.col("_place").alias("position"),
        FILE_KEY_COL,
        "content",
    )


def import_datasets(
    spark: SparkSession,
    folders: Sequence[str],
    output_dir: str,
    split_expr: str | None = None,
    **layout_options: SplitFiles | str,
) -> DataFrame:
    """Load each folder with ``load_dataset``, write the union and return the saved table."""
    datasets = (
        load_dataset(spark, folder, split_expr, **layout_options) for folder in folders
    )
    corpus = reduce(DataFrame.union, datasets, _empty_df(spark, CORPUS_SCHEMA))
    return Table(spark, output_dir).replace(corpus)


def load_all_columns(
    spark: SparkSession,
    folders: Sequence[str],
    split: str | None = None,
    *,
    numbered: bool = False,
    **layout_options: SplitFiles | str,
) -> ImportResult:
    """Load all columns of one or all splits, adding ``dataset``, ``split`` and ``shard``.

    ``shard`` is the file path. With ``numbered``, ``position`` is the zero-based row index within
    each split, in file order. Columns are matched by name, and missing ones are null. A source
    column that collides with one of these four names is renamed to ``source_<name>``. CSV columns
    are read as strings, and cast to the type they have in another dataset only if that is lossless.
    """
    typed_dfs, csv_dfs = [], []
    undeclared_df = _empty_df(spark, "dataset string, path string")
    missing_cols_df = _empty_df(
        spark, "dataset string, split string, path string, missing array<string>"
    )
    for folder in folders:
        layout = find_layout(spark, folder, **layout_options)
        folder_undeclared_df = layout.manifest.filter("status = 'undeclared'")
        undeclared_df = undeclared_df.union(
            folder_undeclared_df.select(_dataset(folder), "path")
        )
        for split_name, file_set in _files_by_split(
            layout, [split] if split else []
        ).items():
            file_metadata = get_file_metadata(file_set)
            split_missing_df = missing_columns(file_metadata).select(
                _dataset(folder), F.lit(split_name or "train"), "*"
            )
            missing_cols_df = missing_cols_df.union(split_missing_df)
            scans = filter_scans_by_split(
                file_set, scan_files(file_set, census=file_metadata), split
            )
            split_df = _union_labelled_scans(spark, scans, split_name, numbered).select(
                _dataset(folder), "*"
            )
            (csv_dfs if file_set.format == "csv" else typed_dfs).append(split_df)

    target_types = {
        field.name: field.dataType for df in typed_dfs for field in df.schema
    }
    typed_dfs += [_cast_if_lossless(df, target_types) for df in csv_dfs]
    base_schema = (
        "dataset string, split string, shard string" + ", position bigint" * numbered
    )
    return ImportResult(
        union_by_name(spark, typed_dfs, base_schema).drop(*ORIGIN_COLUMNS),
        undeclared_df,
        missing_cols_df,
    )


def import_all_columns(
    spark: SparkSession,
    folders: Sequence[str],
    output_dir: str,
    split: str | None = None,
    **options,
) -> ImportResult:
    """Write the result of ``load_all_columns`` as a corpus table, with reports in subfolders."""
    result = load_all_columns(spark, folders, split, **options)
    undeclared_df = Table(spark, output_dir, "undeclared_files").replace(
        result.undeclared_files
    )
    missing_cols_df = Table(spark, output_dir, "missing_columns").replace(
        result.missing_columns
    )
    log.info(
        "%d files are undeclared, and %d lack a column",
        undeclared_df.count(),
        missing_cols_df.count(),
    )
    return ImportResult(
        Table(spark, output_dir).replace(result.rows), undeclared_df, missing_cols_df
    )


def _dataset(folder: str) -> Column:
    return F.lit(posixpath.basename(folder.rstrip("/"))).alias("dataset")


def _empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet()


def _files_by_split(
    layout: Layout, split_names: Sequence[str]
) -> dict[str | None, FileSet]:
    """Map the requested splits, or all, to their files. A layout without splits uses key None."""
    if not layout.splits and not layout.is_declared:
        layout.everything.require_files()
        return {None: layout.everything}
    return {
        name: layout.files_of(name) for name in split_names or sorted(layout.splits)
    }


def _resolve_split_column(df: DataFrame, path_split: str | None) -> Column:
    return (
        F.lit(path_split)
        if path_split
        else F.coalesce(get_split_column(df), F.lit("train"))
    )


def _materialize_keyed_texts(
    spark: SparkSession, folder: str, scans: list[tuple[str | None, Scan]]
) -> DataFrame:
    """Union the scans and materialize ``split``, key and ``content``, generating missing keys."""
    scan_dfs, read_specs = [], []
    for split, scan in scans:
        df, text_col = scan.rows, text_column(scan, [FILE_KEY_COL, "split"])
        read_specs = [
            merge_read_specs([*read_specs, ReadSpec(text_col, None, scan.example)])
        ]
        scan_dfs.append(
            df.select(
                _resolve_split_column(df, split).alias("split"),
                F.expr(
                    f"string({FILE_KEY_COL if FILE_KEY_COL in df.columns else 'NULL'})"
                ).alias(FILE_KEY_COL),
                F.expr(
                    f"coalesce({quoted(text_col) if text_col else 'NULL'}, '')"
                ).alias("content"),
                *(name for name in ORIGIN_COLUMNS if name in df.columns),
            )
        )
    df = union_by_name(
        spark, scan_dfs, f"split string, {FILE_KEY_COL} string, content string"
    )
    if all(FILE_KEY_COL in scan.columns for _, scan in scans):
        materialized_df = materialize(df.drop(*ORIGIN_COLUMNS))
        if materialized_df.filter(F.col(FILE_KEY_COL).isNull()).isEmpty():
            return materialized_df
    row_location = F.format_string("%s/%s:%d", _dataset(folder), "_file", "_in_file")
    numbered_df = number_in_file_order(df, "_number", "_in_file")
    key_col = F.coalesce(FILE_KEY_COL, F.sha2(row_location, 256)).alias(FILE_KEY_COL)
    return materialize(numbered_df.select("split", key_col, "content"))


def _union_labelled_scans(
    spark: SparkSession, scans: list[Scan], split: str | None, numbered: bool
) -> DataFrame:
    reserved_cols = {"dataset", "shard", "position", *["split"] * bool(split)}
    scan_dfs = []
    for scan in scans:
        names = (
            f"source_{n}" if n.lower() in reserved_cols else n
            for n in scan.rows.columns
        )
        df = scan.rows.toDF(*names)
        scan_dfs.append(
            df.withColumns(
                {"split": _resolve_split_column(df, split), "shard": F.col("_file")}
            )
        )
    df = union_by_name(spark, scan_dfs, "split string, shard string")
    if not numbered:
        return df
    names = (
        [split]
        if split
        else [name for (name,) in df.select("split").distinct().collect()]
    )
    split_dfs = [
        number_in_file_order(df.filter(F.col("split") == name), "position")
        for name in names
    ]
    return union_by_name(spark, split_dfs or [df])


def _cast_if_lossless(df: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
    """Cast each string column to its target type if all its values round-trip, unlike ``007``."""
    casts = {
        name: F.col(quoted(name)).try_cast(target_types[name])
        for name, dtype in df.dtypes
        if dtype == "string" and isinstance(target_types.get(name), AtomicType)
        if not isinstance(target_types[name], StringType)
    }
    if not casts:
        return df
    mismatch_conditions = (
        ~cast.cast("string").eqNullSafe(F.col(quoted(n))) for n, cast in casts.items()
    )
    mismatch_counts = df.select(*map(F.count_if, mismatch_conditions)).first()
    lossless_casts = {
        name: cast
        for (name, cast), count in zip(casts.items(), mismatch_counts)
        if not count
    }
    return df.withColumns(lossless_casts)
