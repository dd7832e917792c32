"""Queries over run output folders: checkpoints, retention, restarts and trainer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.operators import (
    alerts,
    attribution,
    checkpoints,
    expiry,
    restarts,
    trainer_states,
)
from lmfeed.plans import run_records
from lmfeed.queries import MAIN_RUN, read_code_split
from lmfeed.session import new_folder
from lmfeed.sources.tables import read_table, read_tables


def _read_listing_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "output_listing", "train_runs")


def checkpoint_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all checkpoints, flagging the one that each run would resume from."""
    return run_records.catalog_checkpoints(
        spark, read_table(spark, data_dir, "output_listing")
    )


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint of each run that has one, including unregistered runs."""
    return checkpoints.latest_checkpoint(read_table(spark, data_dir, "output_listing"))


def checkpoint_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each checkpoint as retained or expired."""
    return checkpoints.checkpoint_retention(*_read_listing_and_runs(spark, data_dir))


def retention_after_each_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine when post-save cleanup should have deleted each checkpoint."""
    return expiry.retention_after_each_save(*_read_listing_and_runs(spark, data_dir))


def restart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered run's resume point, skipped and remaining work, and expirations."""
    listing, runs = _read_listing_and_runs(spark, data_dir)
    return run_records.restart_runs(runs, listing, new_folder(spark, "restarts"))


def storage_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run folder storage per team and how much of it retention would reclaim."""
    return checkpoints.storage_by_team(*_read_listing_and_runs(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from the output folders which runs finished, were interrupted or can resume."""
    return checkpoints.run_outcomes(*_read_listing_and_runs(spark, data_dir))


def missed_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that passed a scheduled save step without persisting a checkpoint."""
    step_log = read_table(spark, data_dir, "step_log")
    return checkpoints.missed_saves(step_log, *_read_listing_and_runs(spark, data_dir))


def resumable_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest checkpoint and its latest checkpoint with a valid state file."""
    listing, states = read_tables(spark, data_dir, "output_listing", "trainer_states")
    return trainer_states.resumable_checkpoints(listing, states)


def checkpoint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loss in each checkpoint's log history."""
    return trainer_states.checkpoint_loss(read_table(spark, data_dir, "trainer_states"))


def extract_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping checkpoint log histories of all runs into a single loss table."""
    states = read_table(spark, data_dir, "trainer_states")
    return run_records.extract_log_history(states, new_folder(spark, "log-history"))


def data_seen_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each repository the main run's latest checkpoint was trained on."""
    listing = read_table(spark, data_dir, "output_listing")
    return attribution.data_seen_by_repo(
        read_code_split(spark, data_dir), listing, MAIN_RUN
    )


def checkpoint_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each checkpoint by its trigger: save interval, alert, final step or unknown."""
    listing, runs = _read_listing_and_runs(spark, data_dir)
    alerts_df = alerts.resource_alerts(
        read_table(spark, data_dir, "resource_samples"), runs
    )
    return restarts.classify_checkpoint_causes(listing, alerts_df, runs)


def audit_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each launch resumed from the latest checkpoint available at its start."""
    table_names = "run_launches", "output_listing", "step_log", "train_runs"
    return restarts.audit_resume_points(*read_tables(spark, data_dir, *table_names))


def interrupt_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each interrupted launch saved its model at the step where it stopped."""
    tables = read_tables(spark, data_dir, "run_launches", "step_log", "output_listing")
    return restarts.audit_interrupt_saves(*tables)


def resume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that the main run would skip or repeat if resumed after the corpus changed."""
    corpus, changes_df = read_tables(spark, data_dir, "code_files", "code_changes")
    resume_step = checkpoints.resume_step(
        read_table(spark, data_dir, "output_listing"), MAIN_RUN
    )
    return restarts.compute_resume_drift(corpus, changes_df, resume_step)
