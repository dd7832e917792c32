"""Apply the retention policy after every save, as checkpoint folders appear."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lmfeed.functions.sql import named
from lmfeed.operators.checkpoints import find_checkpoints
from lmfeed.operators.ordering import step_block
from lmfeed.operators.partitioning import hash_salt
from lmfeed.operators.runs import with_settings
from lmfeed.session import ship_package
from lmfeed.settings import DEFAULTS, RunSettings
from lmfeed.sources.store import KeyedTable
from lmfeed.streaming.jobs import StreamJob, cached, start

_RETAINED_SCHEMA = "path string, run_id string, step bigint, newest_rank bigint"
_DECISION_COLUMNS = ["path", "run_id", "step", "newest_rank", "is_deleted", "was_kept"]


def expired_checkpoints(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of checkpoints expired by the stream. Their folders are not deleted."""
    return KeyedTable(spark, output_dir, "expired", key=["path"])


def stream_checkpoint_retention(
    listing: DataFrame,
    runs: DataFrame | None,
    output_dir: str,
    defaults: RunSettings = DEFAULTS,
    interval: str | None = None,
) -> StreamJob:
    """Maintain a table of each run's latest checkpoints; ``newest_rank`` 1 is its resume point.

    Paths are deduplicated in state, so a duplicate row neither takes a second retention slot nor
    restores an expired checkpoint. The state also holds each run's retained checkpoints to rank
    new ones against, so a micro-batch does not need to read a stored table.
    """
    spark = listing.sparkSession
    retained = KeyedTable(spark, output_dir, "kept", key=["run_id", "path"])
    expired = expired_checkpoints(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            expired.merge(
                batch_df.where("is_deleted").select("path", "run_id", "step"), batch_id
            )
            retained.merge(
                batch_df.where("was_kept OR NOT is_deleted").drop("was_kept"), batch_id
            )

    checkpoints = find_checkpoints(listing).distinct()
    checkpoints = with_settings(
        checkpoints, runs, ["save_total_limit"], step_block("step"), defaults
    )
    writer = _retention_decisions(checkpoints).writeStream.foreachBatch(upsert_batch)
    return StreamJob(
        start(writer, output_dir, interval),
        lambda: retained.read(if_absent=_RETAINED_SCHEMA),
    )


def _retention_decisions(checkpoints: DataFrame) -> DataFrame:
    """Return the checkpoints that each micro-batch expires or retains at a new rank.

    A checkpoint that is already past the retention limit within its pandas batch does not need its
    run's state, so it gets a salted grouping key. This spreads a long run's backlog over all tasks.
    """
    ship_package(checkpoints.sparkSession)
    marked = checkpoints.mapInPandas(
        _mark_expired_in_batch, checkpoints.selectExpr("*", "true AS loses").schema
    )
    salt = named(
        lane=f"if(loses, 1 + {hash_salt(checkpoints.sparkSession, 'path')}, 0)"
    )
    grouped = marked.select("*", *salt).groupBy("run_id", "lane")
    return grouped.applyInPandasWithState(
        _update_retention_state,
        f"{_RETAINED_SCHEMA}, is_deleted boolean, was_kept boolean",
        "steps array<bigint>, paths array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _mark_expired_in_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        newer_count = (
            batch.sort_values(["step", "path"], ascending=False)
            .groupby("run_id")
            .cumcount()
        )
        yield batch.assign(loses=newer_count.sort_index() >= batch["save_total_limit"])


def _update_retention_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (run_id, salt), retained = key, list(zip(*state.get)) if state.exists else []
    previous_ranks = {path: rank for rank, (_, path) in enumerate(retained, 1)}
    for batch in arrivals:
        limit = 0 if salt else batch["save_total_limit"].iat[0]
        candidates = sorted(
            [*retained, *zip(batch["step"].tolist(), batch["path"])], reverse=True
        )
        retained, evicted = candidates[:limit], candidates[limit:]
        if expired := [
            (path, run_id, step, 0, True, path in previous_ranks)
            for step, path in evicted
        ]:
            yield pd.DataFrame(expired, columns=_DECISION_COLUMNS)
    ranked = (
        (path, run_id, step, rank) for rank, (step, path) in enumerate(retained, 1)
    )
    if rank_updates := [
        (*row, False, True) for row in ranked if previous_ranks.get(row[0]) != row[-1]
    ]:
        state.update(tuple(map(list, zip(*retained))))
        yield pd.DataFrame(rank_updates, columns=_DECISION_COLUMNS)
