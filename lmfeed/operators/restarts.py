"""Audits of checkpoint and resume behavior, and of the work lost on restart.

``listing`` is an ``output_listing`` table, and ``launches`` is a ``run_launches`` table. Duplicate
rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.operators.changes import latest_changes
from lmfeed.operators.checkpoints import MANUAL_STEP, find_checkpoints
from lmfeed.operators.ordering import over_earlier_rows, with_range_id, step_block
from lmfeed.operators.partitioning import join_lookup
from lmfeed.operators.runs import setting, with_settings, with_step_plan
from lmfeed.operators.schedule import epoch_schedule
from lmfeed.operators.step_log import (
    EVENT_KEY,
    LAUNCH_KEY,
    LAUNCH_BLOCK_SALT,
    on_interval,
)
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS, RunSettings


def classify_checkpoint_causes(
    listing: DataFrame,
    alerts: DataFrame,
    runs: DataFrame,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Classify why each checkpoint was saved, to show monitoring overhead and unexplained saves.

    ``cause`` is the first match of: ``interval`` at a multiple of the run's ``save_steps``,
    ``alert`` if any launch raised one of ``alerts`` at that step, ``last_step`` at the run's
    ``total_steps``, and otherwise ``unexplained``.
    """
    plans = with_step_plan(runs, defaults).select("run_id", "save_steps", "total_steps")
    alert_steps = alerts.selectExpr(
        "run_id", "global_step AS step", "true AS alerted"
    ).distinct()
    cause_expr = f"""CASE
        WHEN {on_interval(setting("save_steps", defaults), "step")} THEN 'interval'
        WHEN alerted THEN 'alert'
        WHEN step = total_steps THEN 'last_step'
        ELSE 'unexplained'
    END"""
    return (
        join_lookup(
            find_checkpoints(listing).distinct(), plans, ["run_id"], step_block("step")
        )
        .join(alert_steps, ["run_id", "step"], "left")
        .select("path", "run_id", "step", *named(cause=cause_expr))
    )


def audit_resume_points(
    launches: DataFrame,
    listing: DataFrame,
    step_log: DataFrame,
    runs: DataFrame | None = None,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Check whether each launch resumed from the highest checkpoint saved before it started.

    The current listing alone is insufficient, because checkpoints expire and resuming from an
    older one overwrites those it skipped. ``available_step`` is the highest step known to have
    been saved by launch time, based on its modification time or an earlier launch resuming from
    it. ``due_step`` is the highest scheduled save step logged by an earlier launch. Both default
    to 0.

    ``verdict`` is ``older`` if the launch resumed below ``available_step`` and therefore reran
    ``repeated_steps``, and ``latest`` if it resumed at the higher of the two steps. Otherwise there
    is not enough history to tell, and it is ``unknown``.
    """
    saves = (
        find_checkpoints(listing, "modified_at AS happened_at")
        .groupBy("run_id", "happened_at")
        .agg(*named(step="max(step)"))
    )
    due_steps = (
        with_settings(
            step_log.select(*EVENT_KEY),
            runs,
            ["save_steps"],
            LAUNCH_BLOCK_SALT,
            defaults,
        )
        .filter(on_interval("save_steps"))
        .groupBy(*LAUNCH_KEY)
        .agg(*named(due="max(global_step)"))
    )
    starts = launches.selectExpr(
        *LAUNCH_KEY, "resumed_from AS step", "started_at AS happened_at"
    )
    # Save events have a null attempt, so they sort before a launch with the same timestamp.
    window_args = {
        "keys": ["run_id"],
        "order_by": ["happened_at", "attempt"],
        "block": "_range",
    }
    events = starts.join(due_steps, LAUNCH_KEY, "left").unionByName(
        saves, allowMissingColumns=True
    )
    verdict_expr = """CASE
        WHEN resumed_from < available_step THEN 'older'
        WHEN resumed_from = greatest(available_step, due_step) THEN 'latest'
        ELSE 'unknown'
    END"""
    return (
        with_range_id(events, ["run_id", *window_args["order_by"]])
        .transform(over_earlier_rows, "available_step", "max", "step", **window_args)
        .transform(over_earlier_rows, "due_step", "max", "due", **window_args)
        .filter("attempt IS NOT NULL")
        .selectExpr(*LAUNCH_KEY, "step AS resumed_from", "available_step", "due_step")
        .fillna(0, ["available_step", "due_step"])
        .select(
            "*",
            *named(
                verdict=verdict_expr,
                repeated_steps="greatest(available_step - resumed_from, 0)",
            ),
        )
    )


def audit_interrupt_saves(
    launches: DataFrame, step_log: DataFrame, listing: DataFrame
) -> DataFrame:
    """Check whether each interrupted launch has a ``manual-step<stop_step>`` checkpoint.

    ``stop_step`` is the launch's highest logged step, falling back to the step it resumed from.
    The directory must have been written between the start of this launch and the run's next one.
    """
    last_steps = step_log.groupBy(*LAUNCH_KEY).agg(*named(reached="max(global_step)"))
    window_args = {
        "order_by": ["attempt"],
        "block": step_block("attempt"),
        "descending": True,
    }
    interrupted = materialize(
        over_earlier_rows(
            launches, "until", "min", "started_at", keys=["run_id"], **window_args
        )
        .filter("exit_reason = 'interrupted'")
        .join(last_steps, LAUNCH_KEY, "left")
        .selectExpr(
            *LAUNCH_KEY,
            "started_at",
            "until",
            "coalesce(reached, resumed_from) AS stop_step",
        )
    )
    # The collected set is bounded: zero padding allows at most 18 directory names per step.
    manual_saves = (
        listing.selectExpr(
            "run_id", f"{MANUAL_STEP} AS stop_step", "path", "modified_at"
        )
        .filter("stop_step IS NOT NULL")
        .groupBy("run_id", "stop_step")
        .agg(*named(folders="collect_set(struct(path, modified_at))"))
    )
    saved_during_launch = (
        "f.modified_at >= started_at AND (f.modified_at < until OR until IS NULL)"
    )
    # The join key may be skewed: a run in a restart loop can stop at one step any number of times.
    return (
        join_lookup(
            interrupted, manual_saves, ["run_id", "stop_step"], step_block("attempt")
        )
        .selectExpr(
            "*", f"array_max(filter(folders, f -> {saved_during_launch}).path) AS path"
        )
        .selectExpr(*LAUNCH_KEY, "stop_step", "path IS NOT NULL AS saved", "path")
    )


def compute_resume_drift(
    corpus: DataFrame,
    changes: DataFrame,
    completed_step: int,
    settings: RunSettings = DEFAULTS,
    split: str = "train",
) -> DataFrame:
    """Return the examples that are skipped or repeated if a run resumes on a changed corpus.

    A restart skips the first ``completed_step`` steps of the new schedule, although the run
    consumed those of the old one. An example in the updated corpus is ``skipped`` if its total
    visit count is below the number of epochs, and ``repeated`` if it is above. ``is_new`` marks
    examples that were not in the old corpus.
    """
    old_ids = corpus.filter(F.col("split") == split).select("example_id")
    changed = latest_changes(changes, split).select("example_id", "is_deleted")
    upserts = changed.filter("NOT is_deleted").select("example_id")
    new_ids = materialize(
        old_ids.join(changed, "example_id", "left_anti").unionByName(upserts)
    )
    old_schedule = epoch_schedule(old_ids, settings).select(
        "example_id", *named(consumed=f"global_step <= {completed_step}")
    )
    new_schedule = epoch_schedule(new_ids, settings).select(
        "example_id", *named(remains=f"global_step > {completed_step}")
    )
    total_visits = "consumed_visits + remaining_visits"
    return (
        old_schedule.unionByName(new_schedule, allowMissingColumns=True)
        .groupBy("example_id")
        .agg(
            *named(
                is_wanted="count(remains) > 0",
                is_new="count(consumed) = 0",
                consumed_visits="count_if(consumed)",
                remaining_visits="count_if(remains)",
            )
        )
        .filter(f"is_wanted AND {total_visits} != {settings.epochs}")
        .selectExpr(
            "*",
            f"if({total_visits} < {settings.epochs}, 'skipped', 'repeated') AS effect",
        )
        .drop("is_wanted")
    )
