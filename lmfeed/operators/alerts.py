"""Resource monitoring: low memory or high CPU load triggers an immediate save and log entry.

``samples`` is a ``resource_samples`` table. Duplicate rows are counted once. ``runs`` provides
per-run settings; if it is omitted, ``defaults`` apply to all runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lmfeed.functions.sql import is_finite, named
from lmfeed.operators.ordering import aggregate_by_marker
from lmfeed.operators.runs import with_settings
from lmfeed.operators.step_log import (
    EVENT_KEY,
    LAUNCH_KEY,
    LAUNCH_BLOCK_SALT,
    on_interval,
)
from lmfeed.operators.sweeps import aggregate_by_candidate, with_candidates
from lmfeed.settings import DEFAULTS, RunSettings


def _evaluate_resource_checks(
    samples: DataFrame, runs: DataFrame | None, defaults: RunSettings
) -> DataFrame:
    """Return the samples on the check interval, with ``low_memory`` and ``high_cpu`` flags.

    The interval counts steps since process start. A check is skipped if any reading is invalid.
    """
    readings = samples.filter(
        f"mem_available IS NOT NULL AND mem_total IS NOT NULL AND {is_finite('cpu_percent')}"
    )
    setting_names = ["check_every", "memory_threshold", "cpu_threshold"]
    return (
        with_settings(readings, runs, setting_names, LAUNCH_BLOCK_SALT, defaults)
        .filter(on_interval("check_every", "(global_step - resumed_from)"))
        .selectExpr(
            *EVENT_KEY,
            "mem_available",
            "mem_total",
            "if(mem_total = 0, 1, mem_available / mem_total) AS mem_fraction",
            "cpu_percent",
            # Spark orders NaN above every number, but a NaN threshold must not trigger an alert.
            "mem_fraction < memory_threshold AND NOT isnan(memory_threshold) AS low_memory",
            "cpu_percent >= cpu_threshold AS high_cpu",
        )
    )


def resource_alerts(
    samples: DataFrame, runs: DataFrame | None = None, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return one row per check that triggers an alert. ``samples`` may be a streaming DataFrame."""
    checks = _evaluate_resource_checks(samples, runs, defaults).drop(
        "mem_available", "mem_total"
    )
    return checks.filter("low_memory OR high_cpu").dropDuplicates(EVENT_KEY)


def step_actions(
    step_log: DataFrame,
    alerts: DataFrame,
    runs: DataFrame | None = None,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Return each executed step with its ``loss`` and flags for whether it saves and logs.

    Each action is triggered at multiples of the run's configured interval, or by an alert.
    """
    steps = step_log.select(*EVENT_KEY, "loss").dropDuplicates(EVENT_KEY)
    return (
        with_settings(
            steps, runs, ["save_steps", "logging_steps"], LAUNCH_BLOCK_SALT, defaults
        )
        .join(alerts.selectExpr(*EVENT_KEY, "true AS has_alert"), EVENT_KEY, "left")
        .selectExpr(
            *EVENT_KEY,
            "loss",
            "has_alert IS NOT NULL AS alerted",
            f"alerted OR {on_interval('save_steps')} AS should_save",
            f"alerted OR {on_interval('logging_steps')} AS should_log",
            f"alerted AND NOT {on_interval('logging_steps')} AS forced_log",
        )
    )


def logged_loss_with_alerts(actions: DataFrame) -> DataFrame:
    """Compute the log entries that each process writes from its ``step_actions``.

    Each entry is the mean of the finite losses since the previous entry, so an entry ``forced``
    by an alert splits the interval. Steps after a process's last entry are excluded.
    """
    entries = aggregate_by_marker(
        actions.selectExpr("*", f"if({is_finite('loss')}, loss, NULL) AS finite_loss"),
        LAUNCH_KEY,
        "should_log",
        forced=("max", "forced_log"),
        total=("sum", "finite_loss"),
        losses=("sum", "int(finite_loss IS NOT NULL)"),
    )
    return entries.filter("end_step IS NOT NULL").selectExpr(
        *LAUNCH_KEY,
        "end_step AS global_step",
        "forced",
        "try_divide(total, losses) AS mean_loss",
    )


def alert_episodes(
    samples: DataFrame, runs: DataFrame | None = None, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Group a launch's consecutive alerts to distinguish sustained pressure from isolated spikes.

    Only a passing check ends an episode; a missing or invalid sample does not.
    """
    checks = (
        _evaluate_resource_checks(samples, runs, defaults)
        .selectExpr(*EVENT_KEY, "mem_fraction", "low_memory OR high_cpu AS alerting")
        .dropDuplicates(EVENT_KEY)
    )
    segments = aggregate_by_marker(
        checks,
        LAUNCH_KEY,
        "NOT alerting",
        first_step=("min", "global_step"),
        last_step=("max", "if(alerting, global_step, NULL)"),
        alerts=("sum", "int(alerting)"),
        lowest_fraction=("min", "if(alerting, mem_fraction, NULL)"),
    )
    episodes = segments.filter("alerts > 0").selectExpr(
        "*", "end_step IS NOT NULL AS recovered"
    )
    return episodes.drop("end_step")


def memory_threshold_sweep(
    samples: DataFrame,
    launches: DataFrame,
    runs: DataFrame | None = None,
    percents: Sequence[int] = range(1, 31),
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Count alerts, false alarms, and detected and missed OOM failures per candidate threshold.

    A check alerts at every threshold above its free memory percentage (rounded down), and a launch
    at every threshold above its minimum, so both are pre-aggregated into a small histogram.
    """
    free_pct = "(100 * cast(greatest(min(mem_available), 0) AS decimal(22, 0))) div min(mem_total)"
    memory_levels = (
        _evaluate_resource_checks(samples, runs, defaults)
        .filter(f"mem_total > 0 AND 100 * mem_fraction < {max(percents) + 1}")
        .groupBy(*EVENT_KEY)
        .agg(*named(free=free_pct))
        .groupBy(*LAUNCH_KEY, "free")
        .agg(*named(checks="count(*)"))
        .selectExpr(
            "*", "free = min(free) OVER (PARTITION BY run_id, attempt) AS is_lowest"
        )
    )
    histogram = (
        launches.join(memory_levels, LAUNCH_KEY, "left")
        .groupBy("free", *named(ran_out="exit_reason = 'out_of_memory'"))
        .agg(*named(checks="sum(checks)", launches="count_if(is_lowest IS NOT FALSE)"))
    )
    below_threshold = "coalesce(free < threshold_percent, false)"
    return aggregate_by_candidate(
        with_candidates(histogram, "threshold_percent", percents),
        "threshold_percent",
        percents,
        alerts=f"sum(checks) FILTER (WHERE {below_threshold})",
        warned=f"sum(launches) FILTER (WHERE ran_out AND {below_threshold})",
        missed=f"sum(launches) FILTER (WHERE ran_out AND NOT {below_threshold})",
        false_alarms=f"sum(launches) FILTER (WHERE NOT ran_out AND {below_threshold})",
    )
