"""Checkpoint discovery, resume points and retention across training runs.

``listing`` is an ``output_listing`` table, such as the one ``list_run_folders`` builds from a
directory of run folders. Duplicate rows are ignored. Within a run, checkpoints are ranked by step
and then by path, both descending. These functions only report; they never delete anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.operators.ordering import over_earlier_rows, step_block
from lmfeed.operators.partitioning import join_lookup
from lmfeed.operators.runs import setting, with_settings, with_step_plan
from lmfeed.operators.step_log import LAUNCH_BLOCK_SALT, on_interval
from lmfeed.settings import DEFAULTS, RunSettings


def _folder_number_expr(prefix: str, digits_expr: str) -> str:
    """Build SQL that parses the number in a folder name, or null for files and non-matching names.

    The number must have at most 18 ASCII digits, so it always fits in a bigint.
    """
    is_number = f"octet_length({digits_expr}) BETWEEN 1 AND 18 AND btrim({digits_expr}, '0123456789') = ''"
    return f"if(is_dir AND startswith(name, '{prefix}') AND {is_number}, bigint({digits_expr}), NULL)"


# The step number follows the last hyphen for checkpoints, and the prefix for manual saves.
CHECKPOINT_STEP = _folder_number_expr("checkpoint-", "substring_index(name, '-', -1)")
MANUAL_STEP = _folder_number_expr(
    "manual-step", "substr(name, length('manual-step') + 1)"
)


def find_checkpoints(listing: DataFrame, *columns: str) -> DataFrame:
    """Return ``path``, ``run_id``, ``step`` and ``columns`` for the checkpoints in the listing.

    Rows are not deduplicated.
    """
    return (
        listing.filter(
            "is_dir AND startswith(name, 'checkpoint-')"
        )  # enables predicate pushdown
        .selectExpr("path", "run_id", f"{CHECKPOINT_STEP} AS step", *columns)
        .filter("step IS NOT NULL")
    )


def latest_checkpoint(listing: DataFrame) -> DataFrame:
    """Return ``run_id``, ``step`` and ``path`` of the checkpoint each run would resume from."""
    latest = (
        find_checkpoints(listing)
        .groupBy("run_id")
        .agg(*named(top="max(struct(step, path))"))
    )
    return latest.select("run_id", "top.*")


def resume_step(listing: DataFrame, run_id: str) -> int:
    """Return the step of the run's latest checkpoint, or 0 if it has none."""
    checkpoints = find_checkpoints(listing.filter(F.col("run_id") == run_id))
    return checkpoints.selectExpr("coalesce(max(step), 0)").first()[0]


def checkpoint_catalog(listing: DataFrame) -> DataFrame:
    """Return all checkpoints, with ``is_latest`` flagging the one each run would resume from."""
    latest = latest_checkpoint(listing).selectExpr("run_id", "path AS latest_path")
    catalog = join_lookup(
        find_checkpoints(listing).distinct(), latest, ["run_id"], step_block("step")
    )
    return catalog.selectExpr(
        "path", "run_id", "step", "path = latest_path AS is_latest"
    )


def apply_retention(
    checkpoints: DataFrame,
    runs: DataFrame | None = None,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Add ``newest_rank`` and flag each run's newest ``save_total_limit`` checkpoints as ``keep``.

    ``checkpoints`` must have distinct rows of ``run_id``, ``step`` and, if steps can tie, ``path``.
    """
    order_cols = [name for name in ("step", "path") if name in checkpoints.columns]
    block = step_block("step")
    ranked = over_earlier_rows(
        checkpoints,
        "newer",
        "sum",
        "1",
        keys=["run_id"],
        order_by=order_cols,
        block=block,
        descending=True,
    )
    with_limits = with_settings(ranked, runs, ["save_total_limit"], block, defaults)
    return with_limits.select(
        *checkpoints.columns,
        *named(newest_rank="newer + 1", keep="newer < save_total_limit"),
    )


def checkpoint_retention(
    listing: DataFrame, runs: DataFrame | None = None, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return every checkpoint with its ``newest_rank`` and ``keep`` flag."""
    return apply_retention(find_checkpoints(listing).distinct(), runs, defaults)


def restart_points(
    listing: DataFrame, runs: DataFrame, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return the resume point of each registered run.

    Includes the number of examples to skip, remaining steps and expired checkpoints.
    """
    checkpoint_stats = (
        find_checkpoints(listing)
        .distinct()
        .groupBy("run_id")
        .agg(*named(latest="max(struct(step, path))", checkpoints="count(*)"))
    )

    def null_if_unplanned(expr: str) -> str:
        return f"if(max_steps > 0, {expr}, NULL)"

    return (
        with_step_plan(runs, defaults)
        .join(checkpoint_stats, "run_id", "left")
        .select(
            "run_id",
            *named(
                resume_path="latest.path",
                resume_step="coalesce(latest.step, 0)",
                expired=f"greatest(checkpoints - {setting('save_total_limit', defaults)}, 0)",
                steps_left=null_if_unplanned("greatest(max_steps - resume_step, 0)"),
                resume_epoch=null_if_unplanned("resume_step div steps_per_epoch"),
                examples_to_skip=null_if_unplanned(
                    "resume_step % steps_per_epoch * effective_batch"
                ),
            ),
        )
    )


def storage_by_team(
    listing: DataFrame, runs: DataFrame, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Sum entries and bytes by team and ``kind``: ``kept``, ``expired``, ``manual``, ``other``."""
    retention = apply_retention(
        find_checkpoints(listing, "size_bytes").distinct(), runs, defaults
    )
    checkpoints = retention.selectExpr(
        "run_id", "if(keep, 'kept', 'expired') AS kind", "size_bytes"
    )
    is_manual = "is_dir AND startswith(name, 'manual-')"
    other_entries = (
        listing.filter(f"{CHECKPOINT_STEP} IS NULL")
        .selectExpr(
            "path",
            "run_id",
            f"if({is_manual}, 'manual', 'other') AS kind",
            "size_bytes",
        )
        .distinct()
        .drop("path")
    )
    return (
        checkpoints.unionByName(other_entries)
        .groupBy("run_id", "kind")
        .agg(
            *named(
                entries="count(*)", bytes="sum(size_bytes)", sized="count(size_bytes)"
            )
        )
        .join(runs.select("run_id", "team"), "run_id", "left")
        .groupBy("team", "kind")
        .agg(
            *named(
                entries="sum(entries)",
                runs="count(*)",
                total_bytes="coalesce(sum(bytes), 0)",
                unsized="sum(entries - sized)",
            )
        )
    )


def run_outcomes(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Infer the final status of each registered run from its output folder.

    A restart never resumes from a manual save, so ``ignored_steps`` counts the steps that an
    interrupted run saved manually but would still have to repeat.
    """
    folder_stats = listing.groupBy("run_id").agg(
        *named(
            finished="bool_or(is_dir AND name = 'manual-final')",
            checkpoint_step=f"max({CHECKPOINT_STEP})",
            manual_step=f"max({MANUAL_STEP})",
        )
    )
    status_expr = """CASE
        WHEN finished THEN 'finished'
        WHEN manual_step >= coalesce(checkpoint_step, 0) THEN 'interrupted'
        WHEN checkpoint_step IS NOT NULL THEN 'resumable'
        ELSE 'nothing_saved'
    END"""
    ignored_steps_expr = (
        "if(status = 'interrupted', manual_step - coalesce(checkpoint_step, 0), 0)"
    )
    return (
        runs.select("run_id")
        .join(folder_stats, "run_id", "left")
        .select("run_id", *named(status=status_expr), "checkpoint_step", "manual_step")
        .select("*", *named(ignored_steps=ignored_steps_expr))
    )


def missed_saves(
    step_log: DataFrame,
    listing: DataFrame,
    runs: DataFrame | None = None,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Return runs that missed a scheduled save after their latest checkpoint.

    Earlier save steps are ignored, since retention may have deleted those checkpoints.
    """
    steps = step_log.select("run_id", "attempt", "global_step")
    # Aggregate each run's non-save steps into one row, preserving the highest step.
    scheduled_saves = (
        with_settings(steps, runs, ["save_steps"], LAUNCH_BLOCK_SALT, defaults)
        .groupBy(
            "run_id",
            *named(due_step=f"if({on_interval('save_steps')}, global_step, 0)"),
        )
        .agg(*named(highest_step="max(global_step)"))
    )
    latest_saves = (
        find_checkpoints(listing).groupBy("run_id").agg(*named(saved="max(step)"))
    )
    return (
        join_lookup(scheduled_saves, latest_saves, ["run_id"], step_block("due_step"))
        .selectExpr("*", "coalesce(saved, 0) AS saved_step")
        .groupBy("run_id", "saved_step")
        .agg(
            *named(
                missed="count_if(due_step > saved_step)",
                first_missed="min(due_step) FILTER (WHERE due_step > saved_step)",
                last_missed="max(due_step)",
                unsaved_steps="max(highest_step) - saved_step",
            )
        )
        .filter("missed > 0")
    )
