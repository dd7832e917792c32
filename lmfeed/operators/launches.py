"""Throughput, lost work and stale cache reports for launches (the individual attempts of a run)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lmfeed.functions.sql import micros_between, named
from lmfeed.operators.ordering import over_earlier_rows, step_block
from lmfeed.operators.partitioning import join_lookup, hash_salt
from lmfeed.operators.quantiles import approx_quantiles
from lmfeed.operators.runs import setting
from lmfeed.operators.step_log import EVENT_KEY, LAUNCH_KEY, compute_step_durations
from lmfeed.operators.sweeps import aggregate_by_candidate, with_candidates
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS, RunSettings


def lost_work(launches: DataFrame, step_log: DataFrame) -> DataFrame:
    """Report, per launch, the steps discarded by a later restart and the time spent on them.

    Work is retained through the lowest step that any later launch of the run resumed from.
    """
    with_cutoffs = over_earlier_rows(
        launches.select(*LAUNCH_KEY, "resumed_from"),
        "kept_through",
        "min",
        "resumed_from",
        keys=["run_id"],
        order_by=["attempt"],
        block=step_block("attempt"),
        descending=True,
    )
    cutoffs = materialize(with_cutoffs.drop("resumed_from"))
    steps = step_log.select(*EVENT_KEY, "logged_at").dropDuplicates(EVENT_KEY)
    launch_stats = (
        join_lookup(steps, cutoffs, LAUNCH_KEY, step_block(), "inner")
        .selectExpr(
            *LAUNCH_KEY, "if(global_step > kept_through, logged_at, NULL) AS lost_at"
        )
        .groupBy(*LAUNCH_KEY)
        .agg(
            *named(
                logged="count(*)",
                lost="count(lost_at)",
                lost_micros=micros_between("max(lost_at)", since="min(lost_at)"),
            )
        )
    )
    return cutoffs.join(launch_stats, LAUNCH_KEY, "left").selectExpr(
        *LAUNCH_KEY,
        "coalesce(logged, 0) AS logged_steps",
        "kept_through",
        "coalesce(lost, 0) AS lost_steps",
        "coalesce(lost_micros, 0) / 1e6 AS lost_seconds",
    )


def save_interval_sweep(
    launches: DataFrame,
    step_log: DataFrame,
    intervals: Sequence[int] = (10, 25, 50, 100, 250, 500),
) -> DataFrame:
    """Count checkpoints written and steps unsaved at actual stops, per candidate save interval."""
    launch_progress = (
        step_log.groupBy(*LAUNCH_KEY)
        .agg(*named(last_step="max(global_step)"))
        .join(launches, LAUNCH_KEY)
        .filter("last_step > resumed_from")
    )

    def last_save_expr(step_col: str) -> str:
        return f"({step_col} - pmod({step_col}, save_steps))"

    scenarios = with_candidates(launch_progress, "save_steps", intervals).selectExpr(
        "save_steps",
        "exit_reason != 'finished' AS stopped_early",
        f"({last_save_expr('last_step')} - {last_save_expr('resumed_from')}) div save_steps AS saves",
        f"last_step - greatest(resumed_from, {last_save_expr('last_step')}) AS unsaved",
    )
    return aggregate_by_candidate(
        scenarios,
        "save_steps",
        intervals,
        saves="sum(saves)",
        unsaved_steps="sum(unsaved) FILTER (WHERE stopped_early)",
        worst_unsaved="max(unsaved) FILTER (WHERE stopped_early)",
        stops_without_save="count_if(stopped_early AND saves = 0)",
    )


def throughput_by_setting(
    step_log: DataFrame,
    launches: DataFrame,
    runs: DataFrame,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Report step time and token slots per second by device, base model and sequence length."""
    max_length, batch_size, accumulation_steps = (
        setting(name, defaults)
        for name in ("max_length", "batch_size", "gradient_accumulation")
    )
    run_configs = runs.selectExpr(
        "run_id",
        "model_name",
        f"double({max_length}) * {batch_size} * {accumulation_steps} AS step_slots",
        f"{max_length} AS max_length",
    )
    return (
        compute_step_durations(step_log)
        .groupBy(*LAUNCH_KEY)
        .agg(*named(steps="count(*)", seconds="sum(step_micros / 1e6)"))
        .join(launches.select(*LAUNCH_KEY, "device"), LAUNCH_KEY)
        .groupBy("run_id", "device")
        .agg(*named(steps="sum(steps)", seconds="sum(seconds)"))
        .join(run_configs, "run_id")
        .groupBy("device", "model_name", "max_length")
        .agg(
            *named(
                runs="count(*)",
                timed_steps="sum(steps)",
                seconds_per_step="sum(seconds) / sum(steps)",
                slots_per_second="sum(steps * step_slots) / sum(seconds)",
            )
        )
    )


def step_time_quantiles(
    step_log: DataFrame, launches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate step time percentiles per host to identify stragglers."""
    hosts = launches.select(*LAUNCH_KEY, "host")
    durations = join_lookup(
        compute_step_durations(step_log), hosts, LAUNCH_KEY, step_block(), "inner"
    )
    return approx_quantiles(
        durations, ["host"], "step_micros", percentiles, count_as="timed_steps"
    )


def stale_cache_launches(
    launches: DataFrame, runs: DataFrame, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return launches that trained on a token cache built with a different tokenization config.

    A trainer that uses one fixed cache file per folder reuses it regardless of its settings. The
    first launch on a host and folder populates the cache, and every later launch reads it.
    """
    config_expr = f"""struct(
        dataset_id, coalesce(max_length, {defaults.max_length}) AS max_length, model_name,
        coalesce(split, 'train') AS split)"""
    # The prefix prevents a named folder from colliding with the default (null) folder.
    folder_expr = "coalesce('named:' || cache_dir, 'default')"
    run_configs = runs.select("run_id", *named(folder=folder_expr, recipe=config_expr))
    launch_starts = launches.select(*LAUNCH_KEY, "host", "started_at")
    cache_accesses = materialize(
        join_lookup(
            launch_starts, run_configs, ["run_id"], step_block("attempt"), "inner"
        )
    )
    cache_writes = cache_accesses.groupBy("host", "folder").agg(
        *named(fill="min(struct(started_at, run_id, attempt, recipe))")
    )
    differences = ", ".join(
        f"if(recipe.{name} = fill.recipe.{name}, NULL, '{name}')"
        for name in sorted(run_configs.schema["recipe"].dataType.names)
    )
    return (
        join_lookup(
            cache_accesses,
            cache_writes,
            ["host", "folder"],
            hash_salt(runs.sparkSession, *LAUNCH_KEY),
        )
        .filter("recipe != fill.recipe")
        .selectExpr(
            *LAUNCH_KEY,
            "host",
            "fill.run_id AS filled_by",
            f"array_compact(array({differences})) AS differences",
        )
    )
