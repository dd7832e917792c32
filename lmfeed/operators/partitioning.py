"""Size estimation, size-aware repartitioning and skew-aware joins."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum on-disk bytes of text that justify an additional Python task.
MIN_TASK_BYTES = 32 << 10
# Maximum input per task, as a multiple of the average input per core.
MAX_SHARES = 1.5
# Extensions of non-splittable compressed files, and their approximate compression ratio.
_PACKED = r"\.(gz|zst|lz4|snappy|deflate)$"
_PACKING_RATIO = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_size_config(spark: SparkSession, key: str) -> int:
    """Parse a Spark size config value, such as ``10MB`` or ``-1``, into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return _get_size_config(spark, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def keys_fit_broadcast(keys_df: DataFrame) -> bool:
    """Return whether key columns projected from a wide table fit the broadcast threshold.

    Falls back to measuring the data if the optimizer's estimate exceeds the threshold.
    """
    if fits_broadcast(keys_df):
        return True
    threshold = _get_broadcast_threshold(keys_df.sparkSession)
    row_bytes = F.octet_length(F.concat_ws("", *keys_df.columns)) + 8
    return (
        threshold > 0 and (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
    )


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage on this cluster."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if the scan would not spread it across all cores.

    ``keys`` is an optional unique key to hash-partition by. See ``plan_repartitioning``.
    """
    subsets = (
        subset.repartition(n, *keys) if n else subset
        for subset, n in plan_repartitioning(df)
    )
    return reduce(DataFrame.union, subsets)


def plan_repartitioning(df: DataFrame) -> list[tuple[DataFrame, int]]:
    """Split ``df`` into ``(subset, num_partitions)`` pairs, where 0 means no shuffle is needed.

    An input with less than one full split per core is repartitioned as a whole. For larger inputs,
    only non-splittable files that would cause straggler tasks are repartitioned.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    max_partition_bytes = _get_size_config(spark, "spark.sql.files.maxPartitionBytes")
    if size < cores * max_partition_bytes:
        return [
            (df, min(cores, size // MIN_TASK_BYTES + 1) if size > MIN_TASK_BYTES else 0)
        ]
    is_oversized = _oversized_file_filter(df, int(MAX_SHARES * size) // cores)
    if is_oversized is None:
        return [(df, 0)]
    return [
        (df.filter(~is_oversized.eqNullSafe(True)), 0),
        (df.filter(is_oversized), task_count(spark)),
    ]


def _oversized_file_filter(df: DataFrame, max_bytes: int) -> Column | None:
    """Return a predicate for files where one task would read over ``max_bytes``, if any exist.

    Spark uses metadata predicates to prune the file listing, so small files are never opened.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        is_parquet = "row_index" in df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return None  # Not a plain file scan.
    path = metadata["file_path"]
    name = metadata["file_name"]
    size = metadata["file_size"]
    if not is_parquet:
        is_oversized = name.rlike(_PACKED) & (size > max_bytes // _PACKING_RATIO)
        is_oversized |= name.rlike(r"(?i)\.csv") & (size > max_bytes)
        return None if df.filter(is_oversized).isEmpty() else is_oversized
    if df.filter(size > max_bytes).isEmpty():
        return None
    # Parquet splits only at row group boundaries, so count rows per split to detect skew.
    splits = df.filter(size > max_bytes).groupBy(
        path.alias("path"), size.alias("size"), metadata["file_block_start"]
    )
    skew = splits.count().groupBy("path", "size").agg(F.max("count") / F.sum("count"))
    oversized_paths = [
        file for file, nbytes, ratio in skew.collect() if nbytes * ratio > max_bytes
    ]
    return path.isin(oversized_paths) if oversized_paths else None


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], salt: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup``, which has one row per join key, to a potentially skewed ``df``.

    The lookup is broadcast if it fits the threshold. Otherwise the join key is salted with the SQL
    expression ``salt``, and each lookup row is replicated once per salt value seen for its key.
    This spreads hot keys as needed without replicating rare keys. A stream's salt values cannot be
    enumerated up front, so streaming joins use a small, fixed number of salts for every key.

    Duplicate rows share a salt value. Adaptive query execution splits any partition they skew.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    if df.isStreaming:
        num_salts = min(task_count(df.sparkSession), 32)
        salted = df.withColumn("_salt", F.expr(f"pmod(hash({salt}), {num_salts})"))
        salted_lookup = lookup.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
    else:
        salted = df.withColumn("_salt", F.expr(salt))
        salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, on)
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def hash_salt(spark: SparkSession, *columns: str) -> str:
    """Return a hash-based salt expression for ``join_lookup``, with one salt value per task.

    Use this when the rows have no natural blocks to salt by.
    """
    return f"pmod(xxhash64({', '.join(columns)}), {task_count(spark)})"
