"""List, open and copy the files under a folder from Spark tasks, in pages of bounded size.

Spark's built-in scans skip empty folders and names that start with a dot or an underscore, and
they cannot read just the header or the footer of a file.
"""

from __future__ import annotations

import io
import os
import posixpath
import stat
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import batched, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lmfeed.operators.partitioning import task_count
from lmfeed.session import materialize, ship_package
from lmfeed.sources import files

ROWS_PER_PAGE = 4096
# Maximum number of folders one walk descends into. The rest are distributed to other tasks.
FOLDERS_PER_WALK = 64
# Up to this many files, opening them on the driver is faster than launching a Spark job.
SMALL_LISTING_THRESHOLD = 32

# Arrow codec names by file extension, for the codecs that Arrow reads the same way as Spark.
_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

type Visitor = Callable[..., Iterable[tuple]]


class ListingEntry(NamedTuple):
    path: str  # relative to the root
    is_dir: bool
    size: int | None  # None for a folder
    modified: int | None  # nanoseconds since the Unix epoch


ENTRY_SCHEMA = "path string, is_dir boolean, size bigint, modified bigint"


class Folder:
    """A folder on an Arrow-supported file system, which makes it accessible from Python tasks."""

    in_tasks = True

    def __init__(self, root: str):
        self.root = root

    def entries(self, path: str = "") -> Iterator[ListingEntry]:
        """Yield the direct children of ``path``, or nothing if it does not exist."""
        fs, location = files.locate_in_task(self.root)
        selector = pyarrow.fs.FileSelector(
            files.join(location, path), allow_not_found=True
        )
        for info in fs.get_file_info(selector):
            is_dir = info.type == pyarrow.fs.FileType.Directory
            yield ListingEntry(
                files.join(path, info.base_name), is_dir, info.size, info.mtime_ns
            )

    def open(self, path: str) -> BinaryIO:
        """Open a file for random access to its raw bytes."""
        fs, location = files.locate_in_task(self.root)
        return fs.open_input_file(files.join(location, path))

    def copy(self, path: str, target: Folder, target_path: str) -> None:
        """Copy a file atomically, so that task retries never expose a partial copy."""
        source_fs, source_root = files.locate_in_task(self.root)
        target_fs, target_root = files.locate_in_task(target.root)
        final_path = files.join(target_root, target_path)
        temp_path = files.join(
            posixpath.dirname(final_path), f".{uuid.uuid4().hex}.part"
        )
        target_fs.create_dir(posixpath.dirname(final_path))
        pyarrow.fs.copy_files(
            files.join(source_root, path), temp_path, source_fs, target_fs
        )
        target_fs.move(temp_path, final_path)

    def visit(
        self,
        rows: DataFrame,
        visitor: Visitor,
        schema: str,
        page_rows: int | None = None,
    ) -> DataFrame:
        """Flat-map ``visitor`` over each row's values, in a process that can access the files."""
        ship_package(rows.sparkSession)
        arrow_schema, page_rows = (
            _ddl_to_arrow_schema(schema),
            page_rows or ROWS_PER_PAGE,
        )

        def visit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            inputs = (row.values() for batch in batches for row in batch.to_pylist())
            results = (row for values in inputs for row in visitor(*values))
            return (
                _to_record_batch(page, arrow_schema)
                for page in batched(results, page_rows)
            )

        return rows.mapInArrow(visit_partition, schema)

    def inspect(
        self, rows: DataFrame, map_fn: Callable[..., tuple], schema: str
    ) -> DataFrame:
        """Like ``visit``, but produce one result per row and materialize the output."""
        head = rows.take(SMALL_LISTING_THRESHOLD + 1)
        if len(head) <= SMALL_LISTING_THRESHOLD:
            return create_local_df(
                rows.sparkSession, [map_fn(*row) for row in head], schema
            )
        repartitioned_df = rows.repartition(task_count(rows.sparkSession), "path")
        return materialize(
            self.visit(repartitioned_df, lambda *values: [map_fn(*values)], schema)
        )


class MountedFolder(Folder):
    """A folder mounted on every node. Listings are streamed regardless of their size."""

    def entries(self, path: str = "") -> Iterator[ListingEntry]:
        location = files.join(files.locate_in_task(self.root)[1], path)
        with (
            suppress(FileNotFoundError, NotADirectoryError),
            os.scandir(location) as listing,
        ):
            for entry in listing:
                with suppress(FileNotFoundError):  # removed since the listing began
                    info = entry.stat(follow_symlinks=entry.is_dir() or entry.is_file())
                    is_dir = stat.S_ISDIR(info.st_mode)
                    size = None if is_dir else info.st_size
                    yield ListingEntry(
                        files.join(path, entry.name), is_dir, size, info.st_mtime_ns
                    )


class HadoopFolder(Folder):
    """A folder accessed through Hadoop's JVM API, which paginates listings on any file system.

    Tasks cannot use this API, so ``visit`` streams rows through the driver one page at a time.
    """

    in_tasks = False

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.spark = spark

    def entries(self, path: str = "") -> Iterator[ListingEntry]:
        fs, location = files.get_fs_and_path(self.spark, files.join(self.root, path))
        listing = fs.isDirectory(location) and fs.listStatusIterator(location)
        while listing and listing.hasNext():
            status = listing.next()
            is_dir = status.isDirectory()
            name = status.getPath().getName()
            size = None if is_dir else status.getLen()
            modified_ms = status.getModificationTime()
            yield ListingEntry(
                files.join(path, name), is_dir, size, modified_ms * 1_000_000
            )

    def open(self, path: str) -> BinaryIO:
        return _HadoopFile(
            *files.get_fs_and_path(self.spark, files.join(self.root, path))
        )

    def visit(
        self,
        rows: DataFrame,
        visitor: Visitor,
        schema: str,
        page_rows: int | None = None,
    ) -> DataFrame:
        results = (row for values in rows.toLocalIterator() for row in visitor(*values))
        pages = batched(results, 16 * (page_rows or ROWS_PER_PAGE))
        page_dfs = (
            materialize(create_local_df(self.spark, page, schema)) for page in pages
        )
        return reduce(
            DataFrame.union, page_dfs, create_local_df(self.spark, [], schema)
        )


class _HadoopFile(io.RawIOBase):
    def __init__(self, fs, location):
        if not fs.isFile(location):
            raise FileNotFoundError(location.toString())
        self._size = fs.getFileStatus(location).getLen()
        self._stream = fs.open(location)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        self._stream.seek(offset + (0, self._stream.getPos(), self._size)[whence])
        return self._stream.getPos()

    def __exit__(self, *_) -> None:
        self._stream.close()


def open_folder(spark: SparkSession, path: str) -> Folder:
    """Return a task-accessible ``Folder``, or a ``HadoopFolder`` for a JVM-only file system."""
    root = files.qualify_path(spark, path)
    if root.startswith("file:"):
        return MountedFolder(root)
    return (
        Folder(root) if files.is_arrow_accessible(root) else HadoopFolder(spark, root)
    )


def open_decompressed(file: BinaryIO, path: str) -> BinaryIO:
    """Wrap an open file in a stream that decompresses it according to its extension."""
    return pa.input_stream(file, _CODECS.get(posixpath.splitext(path)[1]))


def walk(
    folder: Folder, top: str, room: float = float("inf")
) -> Iterator[ListingEntry]:
    """Recursively yield the files under ``top``, descending into at most ``room`` folders.

    Folders beyond that limit are yielded instead of traversed.
    """
    stack = [folder.entries(top)]
    while stack:
        entry = next(stack[-1], None)
        if entry is None:
            stack.pop()
        elif entry.is_dir and room > 0:
            stack.append(folder.entries(entry.path))
            room -= 1
        else:
            yield entry


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return a snapshot of the ``path``, ``size`` and ``modified`` of every file under ``folder``.

    A tree that fits in one walk and one page needs no Spark job. Larger trees are listed in rounds,
    each distributing the folders left unvisited by the last, which parallelizes any tree shape.
    """
    bounded_walk = partial(walk, folder, room=FOLDERS_PER_WALK)
    head = list(islice(bounded_walk(""), ROWS_PER_PAGE + 1))
    initial_entries = (
        head if len(head) <= ROWS_PER_PAGE else [ListingEntry("", True, None, None)]
    )
    listing_dfs = [create_local_df(spark, initial_entries, ENTRY_SCHEMA)]
    while not (pending_df := listing_dfs[-1].where("is_dir").select("path")).isEmpty():
        repartitioned_df = pending_df.repartition(task_count(spark), "path")
        listing_dfs.append(
            materialize(folder.visit(repartitioned_df, bounded_walk, ENTRY_SCHEMA))
        )
    return reduce(DataFrame.union, listing_dfs).where("NOT is_dir").drop("is_dir")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame held in the JVM, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_batches(
        [_to_record_batch(rows, to_arrow_schema(spark_schema))]
    )
    return spark.createDataFrame(table, spark_schema)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
