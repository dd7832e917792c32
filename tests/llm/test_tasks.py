from __future__ import annotations

import time
from pathlib import Path

from lmfeed.llm.tasks import SHUFFLE_CLEANUP_SETTING, materialize_with_shuffle_cleanup


def list_shuffle_files(spark) -> set[Path]:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    )
    return {
        file for local_dir in local_dirs for file in local_dir.rglob("shuffle_*.data")
    }


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    initial_files = list_shuffle_files(spark)
    materialized_df = materialize_with_shuffle_cleanup(
        spark.range(1000).repartition(4, "id")
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting

    repartitioned_df = materialized_df.repartition(4, "id")
    assert (
        len(repartitioned_df.collect()) == 1000
        and list_shuffle_files(spark) - initial_files
    )
