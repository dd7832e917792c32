"""Session settings that limit the memory and disk usage of curation tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.operators.partitioning import estimated_bytes
from lmfeed.session import materialize, ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target size per task, in bytes of stored ids.
TASK_BYTES = 1 << 19


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured.

    Spark's default lets a batch of documents grow to 64 MB. The JVM and the Python worker each
    keep several off-heap copies of it per executor core.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def materialize_coalesced(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Coalesce and materialize ``df``, using the size of ``reference_df`` as its upper bound.

    Later iterations of a loop process few rows and would otherwise write a small file per partition.
    """
    return materialize(
        df.coalesce(min(estimated_bytes(reference_df) // TASK_BYTES + 1, 1 << 30))
    )


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete the intermediate shuffle files afterwards.

    The files would otherwise remain until their plan is garbage collected. Intended for plans
    without joins, where no stage can still be running when the write finishes.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
