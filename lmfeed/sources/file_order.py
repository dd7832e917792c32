"""Assign sequential IDs to a corpus that has none, ordered by file name and position in the file.

Large files are still read in parallel chunks. Offsets are a cumulative sum of per-chunk row counts,
so rows are not shuffled as long as the chunk counts are small enough to broadcast. Parquet exposes
a row index, and its rows can be counted without reading any columns. Other formats are materialized
to scratch storage once, because chunk boundaries can differ between scans.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import named, quoted
from lmfeed.operators.ordering import with_block_offsets
from lmfeed.operators.splits import UnknownSplitError
from lmfeed.session import materialize
from lmfeed.sources.layout import FileSet, find_layout, unescaped
from lmfeed.sources.scans import read_files
from lmfeed.sources.storage import open_decompressed

# Rows per chunk when numbering a Parquet file, so that no single join key covers a whole large file.
ROWS_PER_PIECE = 1 << 18

_CHUNK_KEY = ["_file", "_offset"]
_CHUNK_SORT_KEY = ["_shard", *_CHUNK_KEY]
_POSITION_EXPR = "_start + _row - _first_row"


def number_in_file_order(
    df: DataFrame, id_col: str = "example_id", position_col: str | None = None
) -> DataFrame:
    """Add a consecutive zero-based ``id_col`` to a file scan or rows with ``ORIGIN_COLUMNS``.

    If given, ``position_col`` holds the zero-based row position within each file.
    """
    indexed_df, chunks_df = _index_rows_by_chunk(
        df if "_file" in df.columns else _with_origin(df)
    )
    index_exprs = {id_col: _POSITION_EXPR}
    if position_col:
        chunks_df = _with_row_offsets(chunks_df, F.col("_file"))
        index_exprs[position_col] = "_rows_before + _row - _first_row"
    joined_df = indexed_df.join(with_block_offsets(chunks_df, _CHUNK_KEY), _CHUNK_KEY)
    return joined_df.select(*named(**index_exprs), *map(quoted, df.columns))


def find_text_files(spark: SparkSession, folder: str, split: str = "train") -> FileSet:
    """Return the text files of a split. Any top-level directory also counts as a split."""
    layout = find_layout(spark, folder, "text", folder_per_split=True)
    if not layout.splits and split != "train":
        raise UnknownSplitError(f"no split {split!r} in {folder}")
    return layout.files_of(split)


def read_lines(
    spark: SparkSession,
    source: str | FileSet,
    split: str = "train",
    keep_byte_order_mark: bool = True,
) -> DataFrame:
    """Read a split's text files as rows of ``example_id``, ``shard``, ``line_no`` and ``text``.

    Lines end at LF, CR or CRLF and are not trimmed. ``shard`` is the file's path relative to
    ``source``, or the value of its ``shard=`` partition. ``example_id`` is zero-based across all
    shards, and ``line_no`` is one-based within each shard.
    """
    file_set = (
        find_text_files(spark, source, split) if isinstance(source, str) else source
    )
    indexed_df, chunks_df = _index_rows_by_chunk(
        read_files(file_set, "value string").select("value", *_CHUNK_KEY)
    )
    partition = F.regexp_extract("_file", "(?:^|/)shard=([^/]+)/", 1)
    shard = F.when(partition != "", unescaped(partition)).otherwise(F.col("_file"))
    chunks_df = _with_row_offsets(chunks_df, shard)
    text_expr = "value"
    if keep_byte_order_mark:
        chunks_df = chunks_df.join(_detect_byte_order_marks(file_set), "_file", "left")
        text_expr = r"if(_marked AND _offset = 0 AND _row = _first_row, '\uFEFF' || value, value)"
    line_no_expr = "_rows_before + _row - _first_row + 1"
    return indexed_df.join(
        with_block_offsets(chunks_df, _CHUNK_SORT_KEY), _CHUNK_KEY
    ).select(
        *named(
            example_id=_POSITION_EXPR,
            shard="_shard",
            line_no=line_no_expr,
            text=text_expr,
        )
    )


def _with_origin(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    origin = {
        "_file": unescaped(metadata["file_path"]),
        "_offset": metadata["file_block_start"],
    }
    if "row_index" in df.select(metadata).schema[0].dataType.names:
        origin["_index"] = metadata["row_index"]
    return df.withColumns(origin)


def _index_rows_by_chunk(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``_row`` index, consecutive within each chunk, and the chunk sizes."""
    aggs = named(_size="count(*)", _first_row="min(_row)")
    if "_index" in df.columns:
        chunk_id = F.expr(f"_index div {ROWS_PER_PIECE}")
        indexed_df = df.withColumns({"_offset": chunk_id, "_row": F.col("_index")})
        chunks_df = materialize(
            indexed_df.groupBy(*_CHUNK_KEY).agg(*aggs, F.max("_row").alias("_last_row"))
        )
        # An upstream filter can leave gaps in the row indexes, making them unusable for numbering.
        if chunks_df.filter("_last_row - _first_row >= _size").isEmpty():
            return indexed_df, chunks_df.drop("_last_row")
    # Materialize because a second scan could split the files differently if the cluster is resized.
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    return indexed_df, indexed_df.groupBy(*_CHUNK_KEY).agg(*aggs)


def _with_row_offsets(chunks_df: DataFrame, shard: Column) -> DataFrame:
    """Add ``_shard`` and ``_rows_before``, the total row count of the shard's preceding chunks."""
    offset_expr = (
        "sum(_size) OVER (PARTITION BY _shard ORDER BY _file, _offset) - _size"
    )
    return chunks_df.withColumn("_shard", shard).select(
        "*", *named(_rows_before=offset_expr)
    )


def _detect_byte_order_marks(file_set: FileSet) -> DataFrame:
    """Flag each ``_file`` as ``_marked`` if it starts with a BOM, which Spark's reader strips."""
    folder = file_set.folder

    def check_bom(path: str) -> tuple[str, bool]:
        with folder.open(path) as file:
            return (
                path,
                open_decompressed(file, path).read(len(codecs.BOM_UTF8))
                == codecs.BOM_UTF8,
            )

    return folder.inspect(
        file_set.files.select("path"), check_bom, "_file string, _marked boolean"
    )
