"""Read run output folders as tables, for storage that has no inventory report."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from lmfeed.functions.sql import from_micros, named
from lmfeed.operators.checkpoints import find_checkpoints
from lmfeed.operators.partitioning import task_count
from lmfeed.session import materialize
from lmfeed.sources.storage import (
    ENTRY_SCHEMA,
    ListingEntry,
    HadoopFolder,
    MountedFolder,
    create_local_df,
    open_folder,
    walk,
)
from lmfeed.sources.tables import SCHEMAS

# The file in a checkpoint folder that holds the trainer's step and log history.
STATE_FILE = "trainer_state.json"
STATES_PER_PAGE = 16


def list_run_folders(
    spark: SparkSession, root: str, with_sizes: bool = False
) -> DataFrame:
    """Build the ``output_listing`` table for ``root``, which contains one folder per run.

    Runs are distributed across tasks, and both the root and per-run listings are paginated. Unlike
    a file scan, this includes empty folders. A missing ``root`` returns no rows. A folder's
    ``size_bytes`` requires a recursive walk, so it is null unless ``with_sizes`` is set; the walks
    for a long run are spread across tasks. The result is materialized so that a job always sees
    the same snapshot of the storage.
    """
    folder = open_folder(spark, root)
    num_partitions = task_count(spark)
    # Arrow cannot paginate listings, so list the root through the JVM on Arrow file systems.
    root_folder = (
        folder
        if isinstance(folder, MountedFolder)
        else HadoopFolder(spark, folder.root)
    )
    runs_df = root_folder.visit(
        create_local_df(spark, [("",)], "path string"),
        root_folder.entries,
        ENTRY_SCHEMA,
    )
    run_paths_df = (
        runs_df.filter("is_dir").select("path").repartition(num_partitions, "path")
    )
    entries_df = folder.visit(run_paths_df, folder.entries, ENTRY_SCHEMA)

    def compute_size(
        path: str, is_dir: bool, size: int | None, modified: int
    ) -> Iterator[ListingEntry]:
        total_bytes = (
            sum(file.size or 0 for file in walk(folder, path)) if is_dir else size
        )
        yield ListingEntry(path, is_dir, total_bytes, modified)

    if with_sizes:
        entries_df = folder.visit(
            entries_df.repartition(num_partitions, "path"), compute_size, ENTRY_SCHEMA
        )
    columns = named(
        run_id="substring_index(path, '/', 1)",
        name="substring_index(path, '/', -1)",
        is_dir="is_dir",
        path="path",
        size_bytes="size",
        modified_at=from_micros("modified div 1000"),
    )
    return materialize(entries_df.select(*columns))


def read_trainer_states(
    spark: SparkSession, root: str, folders_df: DataFrame | None = None
) -> DataFrame:
    """Build the ``trainer_states`` table for ``root``, with one row per folder with a state file.

    ``folders_df`` holds rows of the run listing and defaults to the checkpoints. It is partitioned
    by path so that a long run's folders are read in parallel. The result is materialized.
    """
    root_folder = open_folder(spark, root)

    def read_state(path: str, run_id: str) -> Iterator[tuple]:
        # The file may not be written yet, or may have expired since its folder was listed.
        with suppress(FileNotFoundError), root_folder.open(
            f"{path}/{STATE_FILE}"
        ) as file:
            yield path, run_id, file.read().decode(errors="replace")

    if folders_df is None:
        folders_df = find_checkpoints(list_run_folders(spark, root))
    repartitioned_df = folders_df.select("path", "run_id").repartition(
        task_count(spark), "path"
    )
    return materialize(
        root_folder.visit(
            repartitioned_df, read_state, SCHEMAS["trainer_states"], STATES_PER_PAGE
        )
    )
