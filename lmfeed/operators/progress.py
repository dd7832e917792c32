"""Progress and estimated time remaining for each run."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import micros_between, named
from lmfeed.operators.ordering import latest_per_key
from lmfeed.operators.runs import with_step_plan
from lmfeed.operators.step_log import LAUNCH_KEY
from lmfeed.settings import DEFAULTS, RunSettings


def run_positions(step_log: DataFrame) -> DataFrame:
    """Return each run's ``current_step`` and ``last_loss``. ``step_log`` may be a stream.

    Both are maxima by step, so duplicate and out-of-order events do not affect the result.
    """
    events = step_log.selectExpr(
        "*", "if(loss IS NULL, NULL, global_step) AS loss_step"
    )
    if not step_log.isStreaming:
        # max() over a struct forces a sort aggregate, so pre-aggregate on scalar columns first.
        events = events.groupBy(*LAUNCH_KEY).agg(
            *named(
                global_step="max(global_step)",
                loss="max_by(loss, loss_step)",
                loss_step="max(loss_step)",
            )
        )
    return events.groupBy("run_id").agg(
        *named(
            current_step="max(global_step)",
            last_loss="max(if(loss IS NULL, NULL, struct(loss_step, attempt, loss))).loss",
        )
    )


def _with_total_steps(
    df: DataFrame, runs: DataFrame, defaults: RunSettings
) -> DataFrame:
    totals = with_step_plan(runs, defaults).select("run_id", "total_steps")
    return df.join(totals, "run_id", "left")


def with_fraction_done(
    positions: DataFrame, runs: DataFrame, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Add ``total_steps`` and ``fraction_done`` (not capped at 1) to ``run_positions`` output."""
    return _with_total_steps(positions, runs, defaults).selectExpr(
        "run_id",
        "current_step",
        "total_steps",
        "try_divide(current_step, total_steps) AS fraction_done",
        "last_loss",
    )


def loss_text(loss: Column | str) -> Column:
    """Format a loss as trainers print it: with four decimals, or ``-`` if null.

    This uses a Python UDF because the JVM formatter rounds a double's shortest decimal form rather
    than its exact value, so the last digit could differ from the trainer's output.
    """

    @F.arrow_udf("string")
    def format_losses(losses: pa.Array) -> pa.Array:
        formatted = [
            "-" if value is None else f"{value:.4f}" for value in losses.to_pylist()
        ]
        return pa.array(formatted, pa.string())

    return format_losses(loss)


def run_progress(
    step_log: DataFrame, runs: DataFrame, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return the current step, total steps, fraction done and latest loss of each logged run."""
    progress = with_fraction_done(run_positions(step_log), runs, defaults)
    return progress.withColumn("loss_text", loss_text("last_loss"))


def run_time_left(
    step_log: DataFrame, runs: DataFrame, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Estimate each logged run's remaining seconds from the step rate of its latest launch."""
    elapsed = micros_between(
        "max_by(logged_at, global_step)", since="min_by(logged_at, global_step)"
    )
    launches = step_log.groupBy(*LAUNCH_KEY).agg(
        *named(
            last_step="max(global_step)",
            steps="max(global_step) - min(global_step)",
            seconds=f"{elapsed} / 1e6",
        )
    )
    latest_launches = latest_per_key(launches, ["run_id"], ["attempt"])
    remaining_steps = "if(total_steps < last_step, 0, total_steps - last_step)"
    return _with_total_steps(latest_launches, runs, defaults).selectExpr(
        *LAUNCH_KEY,
        "last_step",
        "total_steps",
        "if(steps > 0 AND seconds > 0, seconds / steps, NULL) AS seconds_per_step",
        f"{remaining_steps} * seconds_per_step AS seconds_left",
    )
