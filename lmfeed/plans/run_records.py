"""Jobs that process training run records and persist the results. Reruns overwrite the outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.functions.sql import named
from lmfeed.operators.alerts import resource_alerts
from lmfeed.operators.checkpoints import (
    apply_retention,
    checkpoint_catalog,
    checkpoint_retention,
    restart_points,
)
from lmfeed.operators.ordering import step_block
from lmfeed.operators.partitioning import join_lookup
from lmfeed.operators.progress import run_positions
from lmfeed.operators.runs import with_settings
from lmfeed.operators.step_log import (
    EVENT_KEY,
    LAUNCH_BLOCK_SALT,
    get_latest_attempts,
    on_interval,
)
from lmfeed.operators.trainer_states import merge_log_histories
from lmfeed.settings import DEFAULTS, RunSettings
from lmfeed.sources.listing import list_run_folders, read_trainer_states
from lmfeed.sources.store import KeyedTable, Table


def scan_run_folders(
    spark: SparkSession, root: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Scan the run folders, then write and return ``output_listing`` and ``trainer_states``.

    These tables feed the resume, retention and loss jobs. Nothing under ``root`` is modified.
    """
    listing = list_run_folders(spark, root, with_sizes=True)
    states = read_trainer_states(spark, root, listing.filter("is_dir"))
    return (
        Table(spark, output_dir, "output_listing").replace(listing),
        Table(spark, output_dir, "trainer_states").replace(states),
    )


def catalog_checkpoints(spark: SparkSession, listing: DataFrame | str) -> DataFrame:
    """List all checkpoints in a listing table, or in a folder with one subfolder per run.

    ``is_latest`` flags the checkpoint that each run would resume from.
    """
    if isinstance(listing, str):
        listing = list_run_folders(spark, listing)
    return checkpoint_catalog(listing)


def restart_runs(
    runs: DataFrame,
    listing: DataFrame,
    output_dir: str,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Find restart points and expired checkpoints for registered runs; return the restart table.

    Writes ``restarts`` and ``expired_checkpoints`` to ``output_dir``. Retention limits are at
    least 1, so the checkpoint that a run resumes from never expires. Nothing is deleted.
    """
    spark = runs.sparkSession
    retention = checkpoint_retention(listing, runs, defaults)
    expired = retention.filter("NOT keep").select("run_id", "path", "step")
    registered_expired = join_lookup(
        expired, runs.select("run_id"), ["run_id"], step_block("step"), "inner"
    )
    Table(spark, output_dir, "expired_checkpoints").replace(registered_expired)
    return Table(spark, output_dir, "restarts").replace(
        restart_points(listing, runs, defaults)
    )


def supervise_runs(
    runs: DataFrame,
    step_log: DataFrame,
    samples: DataFrame,
    output_dir: str,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Track progress, raise resource alerts and apply retention for all runs; return their status.

    Writes three tables to ``output_dir``: ``alerts``; ``saves``, the steps where the interval or an
    alert triggers a save, with a ``keep`` flag; and ``status``, with one row per registered run.
    """
    spark = runs.sparkSession
    alerts = Table(spark, output_dir, "alerts").replace(
        resource_alerts(samples, runs, defaults)
    )

    steps = with_settings(
        step_log.select(*EVENT_KEY), runs, ["save_steps"], LAUNCH_BLOCK_SALT, defaults
    )
    save_steps = (
        steps.filter(on_interval("save_steps"))
        .unionByName(alerts, allowMissingColumns=True)
        .selectExpr("run_id", "global_step AS step")
        .distinct()
    )
    saves = Table(spark, output_dir, "saves").replace(
        apply_retention(save_steps, runs, defaults)
    )

    alert_counts = alerts.groupBy("run_id").agg(*named(alerts="count(*)"))
    save_summary = saves.groupBy("run_id").agg(
        *named(saves="count(*)", kept="collect_list(step) FILTER (WHERE keep)")
    )
    status = (
        runs.select("run_id")
        .join(run_positions(step_log), "run_id", "left")
        .join(alert_counts, "run_id", "left")
        .join(save_summary, "run_id", "left")
        .fillna(0, ["current_step", "alerts", "saves"])
        .selectExpr("*", "sort_array(coalesce(kept, array()), false) AS kept_steps")
        .drop("kept")
    )
    return Table(spark, output_dir, "status").replace(status)


def extract_log_history(states: DataFrame, output_dir: str) -> DataFrame:
    """Merge the checkpoints' log histories into a single loss table and return it.

    Writes ``history`` to ``output_dir`` and records invalid state files in ``quarantine``.
    """
    history, invalid_states = merge_log_histories(states)
    Table(states.sparkSession, output_dir, "quarantine").replace(invalid_states)
    return Table(states.sparkSession, output_dir, "history").replace(history)


def step_log_table(spark: SparkSession, log_dir: str) -> KeyedTable:
    """Return the step log table in ``log_dir``, which keeps the latest attempt per run and step."""
    return KeyedTable(
        spark, log_dir, key=["run_id", "global_step"], precedence=["attempt"]
    )


def merge_step_log(events: DataFrame, log_dir: str) -> None:
    """Upsert a batch of raw step events into the step log, creating it if needed.

    Batches may overlap, be replayed or arrive out of order.
    """
    step_log_table(events.sparkSession, log_dir).merge(get_latest_attempts(events))
