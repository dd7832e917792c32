"""Run registry operators: settings resolution, step plans and settings validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lmfeed.functions.sql import ceil_div, named
from lmfeed.operators.partitioning import join_lookup, fits_broadcast, hash_salt
from lmfeed.session import materialize
from lmfeed.settings import COUNT_SETTINGS, DEFAULTS, RunSettings

# Valid range of each threshold. Outside it, healthy and overloaded hosts are indistinguishable.
THRESHOLD_RANGES = {"memory_threshold": (0, 1), "cpu_threshold": (0, 100)}


def setting(name: str, defaults: RunSettings = DEFAULTS) -> str:
    """Return SQL for a setting's effective value. Nulls and counts below 1 use the default."""
    default = getattr(defaults, name)
    if name in COUNT_SETTINGS:
        return f"if({name} > 0, {name}, {default})"
    return f"coalesce({name}, double('{default}'))"


def with_settings(
    events: DataFrame,
    runs: DataFrame | None,
    names: Sequence[str],
    salt: str,
    defaults: RunSettings = DEFAULTS,
) -> DataFrame:
    """Add the named run settings to each event. See ``join_lookup`` for ``salt``.

    Unregistered runs use ``defaults``, as do all runs if ``runs`` is None. Only runs that override
    a default need a lookup, so the registry is filtered to those. If it still looks too large to
    broadcast, it is materialized to get its actual size.
    """
    if runs is None:
        joined = events.select("*", *named(**dict.fromkeys(names, "int(NULL)")))
    else:
        predicates = (
            f"{setting(n, defaults)} != double('{getattr(defaults, n)}')" for n in names
        )
        overrides = runs.select("run_id", *names).filter(" OR ".join(predicates))
        joined = join_lookup(
            events,
            overrides if fits_broadcast(overrides) else materialize(overrides),
            ["run_id"],
            salt,
        )
    return joined.select(
        *events.columns, *named(**{n: setting(n, defaults) for n in names})
    )


def with_step_plan(runs: DataFrame, defaults: RunSettings = DEFAULTS) -> DataFrame:
    """Add ``effective_batch``, ``steps_per_epoch``, ``max_steps`` and ``total_steps``.

    The first three are derived from the settings and are null if any of those is below 1.
    ``total_steps`` is the total reported by the trainer, falling back to ``max_steps``.
    """
    batch_size, accumulation, epochs = (
        f"bigint(coalesce({name}, {getattr(defaults, name)}))"
        for name in ("batch_size", "gradient_accumulation", "epochs")
    )
    is_valid = f"least({batch_size}, {accumulation}, {epochs}) > 0"
    steps_per_epoch = ceil_div("total_examples", "effective_batch")
    return runs.select(
        "*",
        *named(
            effective_batch=f"if({is_valid}, {batch_size} * {accumulation}, NULL)",
            steps_per_epoch=f"if(total_examples >= 0, {steps_per_epoch}, NULL)",
            max_steps=f"try_multiply(steps_per_epoch, {epochs})",
            total_steps="if(trainer_max_steps > 0, trainer_max_steps, max_steps)",
        ),
    )


def run_plans(runs: DataFrame, defaults: RunSettings = DEFAULTS) -> DataFrame:
    """Return each run's step plan and its difference from the trainer-reported total."""
    return with_step_plan(runs, defaults).selectExpr(
        "run_id",
        "effective_batch",
        "steps_per_epoch",
        "max_steps",
        "if(trainer_max_steps > 0, trainer_max_steps - max_steps, NULL) AS trainer_gap",
    )


def validate_run_settings(runs: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per run and invalid ``setting``. Nulls that use a default are valid."""
    rules = [
        *((name, "below_one", f"{name} < 1") for name in COUNT_SETTINGS),
        *(
            (name, "out_of_range", f"{name} NOT BETWEEN {low} AND {high}")
            for name, (low, high) in THRESHOLD_RANGES.items()
        ),
        ("model_name", "unknown_model", "context_length IS NULL"),
        (
            "max_length",
            "exceeds_context",
            "max_length > context_length AND max_length > 0",
        ),
    ]
    rules_sql = ", ".join(
        f"('{name}', '{problem}', {expr})" for name, problem, expr in rules
    )
    context_lengths = models.select("model_name", "context_length")
    return (
        join_lookup(
            runs,
            context_lengths,
            ["model_name"],
            hash_salt(runs.sparkSession, "run_id"),
        )
        .selectExpr(
            "run_id", f"inline(array({rules_sql})) AS (setting, problem, faulty)"
        )
        .filter("faulty")
        .drop("faulty")
    )
