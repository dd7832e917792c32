"""Small-file I/O and directory metadata for any file system configured in Spark.

This library never overwrites files, and only deletes scratch tables created by the current run.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import closing
from functools import lru_cache
from pathlib import Path
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

join = posixpath.join


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(path: str) -> str:
    """Percent-encode the special characters in a qualified path."""
    return quote(path, safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names directly under ``path``, or ``[]`` if it is not a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch the listing as one string, "{<parent>/a,<parent>/b}", to avoid JVM calls per entry.
    paths = _java_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    parent = paths[0].getParent().toString().rstrip("/") if len(paths) else ""
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.getScheme() == "file":
        return Path(fs.makeQualified(hadoop_path).toUri().getPath()).read_bytes()
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed. Fails if the file already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_whole(spark: SparkSession, path: str, content: bytes) -> None:
    """Like ``write_bytes``, but via a temp file and rename so ``path`` is never partly written."""
    temp_path = join(posixpath.dirname(path), f".{uuid.uuid4().hex}.part")
    write_bytes(spark, temp_path, content)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a scratch directory just created by this application for deletion on exit."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def stat_file(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """Return the qualified path, size and mtime (ns) of ``path``, or None if it is not a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return (
        status.getPath().toString(),
        status.getLen(),
        status.getModificationTime() * 1_000_000,
    )


@lru_cache(maxsize=64)
def locate_in_task(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path, as Python tasks lack JVM access."""
    return pyarrow.fs.FileSystem.from_uri(as_uri(re.sub(r"^s3[an]:", "s3:", path)))


def is_arrow_accessible(path: str) -> bool:
    """Return whether Arrow, and thus a Python task, can access a qualified path's file system."""
    try:
        fs, arrow_path = locate_in_task(path)
        fs.get_file_info(arrow_path)
    except (OSError, pyarrow.ArrowException):
        return False
    return True
