"""Detect the schema of each file in a corpus individually.

Spark infers a scan's schema from a single file and maps CSV columns by position. Shards with
different schemas would yield null or swapped values, so files are first grouped by their schema
fingerprint, ``shape``.
"""

from __future__ import annotations

import csv
import hashlib
import io
from functools import partial
from itertools import islice, tee
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.operators.examples import TEXT_COLUMNS
from lmfeed.session import materialize
from lmfeed.sources.layout import FileSet, LayoutError
from lmfeed.sources.storage import Folder, open_decompressed

# Codecs only Spark can read. For these, Spark validates the headers itself and fails on a mismatch.
_HADOOP_CODECS = (".lz4", ".snappy", ".deflate")


class FileMetadata(NamedTuple):
    path: str
    shape: str  # schema fingerprint; files that share it can be read in one scan
    columns: list[str] | None  # None if only Spark can determine them
    record_end: str | None = None  # line terminator (CSV only)
    rows: int | None = None  # row count (Parquet only)


_FILE_METADATA_SCHEMA = (
    "path string, shape string, columns array<string>, record_end string, rows bigint"
)


def scan_file_metadata(file_set: FileSet) -> DataFrame:
    """Return ``FileMetadata`` rows for Parquet or CSV files. Tasks read only footers or headers."""
    read_fn = partial(_read_file_metadata, file_set.folder, file_set.format)
    return file_set.folder.inspect(
        file_set.files.select("path"), read_fn, _FILE_METADATA_SCHEMA
    )


def scan_json_metadata(file_set: FileSet, lines_df: DataFrame) -> DataFrame:
    """Return ``FileMetadata`` rows for JSON Lines files.

    ``lines_df`` must include ``_file`` and ``_offset``. JSON Lines has no header, so columns are
    collected from every object, in order of first appearance.
    """
    columns_expr = (
        "array_distinct(flatten(sort_array(collect_list(struct(first, names))).names))"
    )
    columns_df = (
        lines_df.select("_file", *named(names="json_object_keys(value)"), "_offset")
        .withColumn("first", F.struct("_offset", F.monotonically_increasing_id()))
        .filter("names IS NOT NULL")
        .groupBy(F.col("_file").alias("path"), "names")
        .agg(*named(first="min(first)"))
        .groupBy("path")
        .agg(*named(columns=columns_expr))
    )
    # Column order only matters when it determines which column is used as the text column.
    has_text = F.arrays_overlap("columns", F.lit(list(TEXT_COLUMNS)))
    normalized_columns = F.when(has_text, F.sort_array("columns")).otherwise(
        F.col("columns")
    )
    metadata_df = file_set.files.join(columns_df, "path", "left").select(
        "path",
        F.md5(F.to_json(F.struct(normalized_columns))).alias("shape"),
        "columns",
        *named(record_end="string(NULL)", rows="bigint(NULL)"),
    )
    return materialize(metadata_df)


def missing_columns(metadata_df: DataFrame) -> DataFrame:
    """Return ``path`` and ``missing`` for each file that lacks columns present in other files."""
    names = (
        metadata_df.select(F.explode("columns").alias("name"))
        .agg(F.collect_set("name"))
        .first()[0]
    )
    missing = F.array_except(F.lit(sorted(names)).cast("array<string>"), "columns")
    return metadata_df.select("path", missing.alias("missing")).filter(
        F.size("missing") > 0
    )


def _read_file_metadata(folder: Folder, format: str, path: str) -> FileMetadata:
    try:
        with folder.open(path) as file:
            return (_read_parquet_footer if format == "parquet" else _read_csv_header)(
                path, file
            )
    except (OSError, pa.ArrowException, csv.Error) as error:
        raise LayoutError(
            f"{path} in {folder.root} is no readable {format} file"
        ) from error


def _read_parquet_footer(path: str, file: BinaryIO) -> FileMetadata:
    footer = pq.read_metadata(file)
    schema = footer.schema.to_arrow_schema()
    fingerprint = _digest([(field.name, str(field.type)) for field in schema])
    return FileMetadata(path, fingerprint, schema.names, rows=footer.num_rows)


def _read_csv_header(path: str, file: BinaryIO) -> FileMetadata:
    if path.endswith(_HADOOP_CODECS):
        return FileMetadata(path, "", None)
    text = io.TextIOWrapper(
        open_decompressed(file, path), "utf-8-sig", errors="replace", newline=""
    )
    lines, raw_lines = tee(text)
    reader = csv.reader(lines)
    names = [
        name or f"_c{index}"
        for index, name in enumerate(next(filter(None, reader), []))
    ]
    header = "".join(islice(raw_lines, reader.line_num))
    line_terminator = header[len(header.rstrip("\r\n")) :] or "\n"
    return FileMetadata(path, _digest([names, line_terminator]), names, line_terminator)


def _digest(values: list) -> str:
    return hashlib.md5(repr(values).encode()).hexdigest()
