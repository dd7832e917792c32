"""Queries that monitor training runs: settings, progress, resources, throughput and lost work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.operators import alerts, launches, lineage, progress, runs, step_log
from lmfeed.plans import run_records
from lmfeed.session import new_folder
from lmfeed.sources.tables import read_table, read_tables


def supervise_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered run's progress, alert and save counts, and retained save steps."""
    tables = read_tables(spark, data_dir, "train_runs", "step_log", "resource_samples")
    return run_records.supervise_runs(*tables, new_folder(spark, "supervision"))


def run_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's planned steps and flag mismatches with the trainer's reported total."""
    return runs.run_plans(read_table(spark, data_dir, "train_runs"))


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings that would crash training, break monitoring or lose the resume point."""
    return runs.validate_run_settings(
        *read_tables(spark, data_dir, "train_runs", "base_models")
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's lineage: root, depth, inherited steps and diverged ancestors."""
    return lineage.run_lineage(*read_tables(spark, data_dir, "train_runs", "step_log"))


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's current step, total steps, fraction completed and latest loss."""
    return progress.run_progress(
        *read_tables(spark, data_dir, "step_log", "train_runs")
    )


def run_time_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's remaining training time from the step rate of its latest launch."""
    return progress.run_time_left(
        *read_tables(spark, data_dir, "step_log", "train_runs")
    )


def resource_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource checks where low memory or high CPU load triggers an immediate save."""
    return alerts.resource_alerts(
        *read_tables(spark, data_dir, "resource_samples", "train_runs")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes to distinguish sustained pressure from spikes."""
    return alerts.alert_episodes(
        *read_tables(spark, data_dir, "resource_samples", "train_runs")
    )


def step_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each executed step should save or log, on schedule or because of an alert."""
    steps, train_runs = read_tables(spark, data_dir, "step_log", "train_runs")
    actions = alerts.step_actions(steps, resource_alerts(spark, data_dir), train_runs)
    return actions.select(*step_log.EVENT_KEY, "alerted", "should_save", "should_log")


def memory_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each threshold's alerts and the out-of-memory failures it would have warned of."""
    tables = read_tables(
        spark, data_dir, "resource_samples", "run_launches", "train_runs"
    )
    return alerts.memory_threshold_sweep(*tables)


def step_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find step ranges that a launch must have executed but that are missing from the log."""
    return step_log.step_log_gaps(
        *read_tables(spark, data_dir, "step_log", "run_launches")
    )


def lost_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the steps of each launch that were discarded by a later restart."""
    return launches.lost_work(*read_tables(spark, data_dir, "run_launches", "step_log"))


def save_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checkpoints written with unsaved steps for each candidate save interval."""
    return launches.save_interval_sweep(
        *read_tables(spark, data_dir, "run_launches", "step_log")
    )


def stale_cache_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launches that trained on another run's tokens because of a shared cache file."""
    return launches.stale_cache_launches(
        *read_tables(spark, data_dir, "run_launches", "train_runs")
    )


def throughput_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step time and token throughput by device, base model and sequence length."""
    tables = read_tables(spark, data_dir, "step_log", "run_launches", "train_runs")
    return launches.throughput_by_setting(*tables)


def approx_step_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate step time quantiles per host to find stragglers."""
    return launches.step_time_quantiles(
        *read_tables(spark, data_dir, "step_log", "run_launches")
    )
