"""Loss curve analytics across runs, using each run's latest attempt at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lmfeed.functions.sql import ceil_div, is_finite, named
from lmfeed.operators.ordering import over_earlier_rows, with_range_id, step_block
from lmfeed.operators.runs import with_settings
from lmfeed.operators.step_log import get_latest_attempts
from lmfeed.settings import DEFAULTS, RunSettings, require_positive


def with_interval(
    steps: DataFrame,
    runs: DataFrame | None,
    salt: str,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Filter to positive steps and add ``interval_end``, their logging interval's last step."""
    steps = with_settings(
        steps.filter("global_step > 0"), runs, ["logging_steps"], salt, defaults
    )
    end_expr = f"{ceil_div('global_step', 'logging_steps')} * logging_steps"
    return steps.selectExpr("*", f"{end_expr} AS interval_end")


def interval_loss(
    step_log: DataFrame, runs: DataFrame | None = None, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return the mean finite loss of each logging interval whose last step was logged.

    Alerts and restarts do not shift interval boundaries, so curves are comparable across runs.
    """
    latest_attempts = get_latest_attempts(step_log)
    return (
        with_interval(latest_attempts, runs, step_block(), defaults)
        .selectExpr("*", f"if({is_finite('loss')}, loss, NULL) AS finite_loss")
        .groupBy("run_id", "interval_end")
        .agg(
            *named(
                global_step="max(global_step)",
                finite_losses="count(finite_loss)",
                mean_loss="avg(finite_loss)",
            )
        )
        .filter("global_step = interval_end")
        .drop("interval_end")
    )


def loss_as_of_step(step_log: DataFrame) -> DataFrame:
    """Return the most recent loss logged before each step, as shown by a progress display."""
    with_previous_loss = over_earlier_rows(
        get_latest_attempts(step_log).select("run_id", "global_step", "loss"),
        "last",
        "max",
        "if(loss IS NULL, NULL, struct(global_step, loss))",
        keys=["run_id"],
        order_by=["global_step"],
        block=step_block(),
    )
    return with_previous_loss.selectExpr(
        "run_id",
        "global_step",
        "last.global_step AS loss_step",
        "last.loss AS shown_loss",
    )


def rank_runs_by_loss(
    step_log: DataFrame, runs: DataFrame, last_steps: int = 10
) -> DataFrame:
    """Rank runs within each dataset and base model by the mean of their last finite losses.

    A run has ``diverged`` if a NaN or infinite loss follows its last finite one. Diverged runs
    rank last.
    """
    require_positive(last_steps=last_steps)
    # Spark also applies the window group limit before the shuffle, so even a long run shuffles
    # few rows per task.
    recency_expr = (
        "row_number() OVER (PARTITION BY run_id, sound ORDER BY global_step DESC)"
    )
    final_losses = (
        get_latest_attempts(step_log)
        .filter("loss IS NOT NULL")
        .selectExpr("run_id", "global_step", "loss", f"{is_finite('loss')} AS sound")
        .selectExpr("*", f"{recency_expr} AS recency")
        .filter(f"recency <= {last_steps}")
        .groupBy("run_id")
        .agg(
            *named(
                last_step="max(global_step) FILTER (WHERE sound)",
                final_loss="avg(loss) FILTER (WHERE sound)",
                diverged="NOT max_by(sound, global_step)",
            )
        )
        .filter("last_step IS NOT NULL")
    )
    run_losses = runs.select("run_id", "dataset_id", "model_name").join(
        final_losses, "run_id"
    )
    # Round to eight decimals so that floating-point summation order does not affect the ranking.
    with_sort_keys = run_losses.selectExpr(
        "*",
        "struct(dataset_id, model_name) AS peers",
        "round(final_loss, 8) AS comparable_loss",
    )
    sort_keys = ["diverged", "comparable_loss", "run_id"]
    partitioned = with_range_id(with_sort_keys, ["peers", *sort_keys])
    ranked = over_earlier_rows(
        partitioned,
        "better",
        "sum",
        "1",
        keys=["peers"],
        order_by=sort_keys,
        block="_range",
    )
    return ranked.selectExpr(*run_losses.columns, "better + 1 AS loss_rank")


def forecast_final_loss(
    step_log: DataFrame, runs: DataFrame, min_points: int = 20
) -> DataFrame:
    """Fit a power law to each run's positive losses and extrapolate to ``trainer_max_steps``."""
    regression_args = "ln(loss), ln(global_step)"
    return (
        get_latest_attempts(step_log.filter("global_step > 0"))
        .filter(f"loss > 0 AND {is_finite('loss')}")
        .groupBy("run_id")
        .agg(
            *named(
                points="count(*)",
                slope=f"regr_slope({regression_args})",
                intercept=f"regr_intercept({regression_args})",
            )
        )
        .filter(f"points >= {min_points}")
        .join(runs.select("run_id", "trainer_max_steps"), "run_id", "left")
        .selectExpr(
            "*", "exp(intercept + slope * ln(trainer_max_steps)) AS forecast_loss"
        )
        .drop("trainer_max_steps")
    )


def loss_spikes(
    step_log: DataFrame, factor: float = 1.5, lookback: int = 10, min_losses: int = 5
) -> DataFrame:
    """Return the steps whose loss exceeds ``factor`` times their ``baseline``.

    The baseline is the mean finite loss over the preceding ``lookback`` step numbers and requires
    at least ``min_losses`` values. Each block of steps is sorted independently, so steps within
    its lookback window are replicated from the previous block.
    """
    require_positive(lookback=lookback)
    block_ids = f"sequence({step_block()}, {step_block(f'(global_step + {lookback})')})"
    window = f"""OVER (
        PARTITION BY run_id, block ORDER BY global_step
        RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"""
    return (
        get_latest_attempts(step_log)
        .filter(is_finite("loss"))
        .selectExpr("run_id", "global_step", "loss", f"explode({block_ids}) AS block")
        .selectExpr(
            "*", f"avg(loss) {window} AS baseline", f"count(*) {window} AS losses"
        )
        .filter(
            f"block = {step_block()} AND losses >= {min_losses} AND loss > {factor}D * baseline"
        )
        .drop("block", "losses")
    )
