"""Parse trainer state files in checkpoint folders. Truncated files are treated as unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lmfeed.functions.json_objects import trainer_state
from lmfeed.functions.sql import named
from lmfeed.operators.checkpoints import find_checkpoints
from lmfeed.operators.ordering import latest_per_key
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import materialize


def _parse_states(states: DataFrame, last: int | None) -> DataFrame:
    """Add the parsed ``state``, keeping at most the ``last`` most recent losses of each file."""
    state_col = trainer_state(states.sparkSession, "state_json", last)
    return repartition_if_needed(states, "path").withColumn("state", state_col)


def checkpoint_loss(states: DataFrame) -> DataFrame:
    """Return the most recent loss in each file's log history, skipping entries without one."""
    return _parse_states(states, last=1).selectExpr(
        "path",
        "run_id",
        "state.readable",
        "if(state.readable, coalesce(state.history_size, 0), NULL) AS entries",
        "get(state.losses, 0).loss AS last_loss",
        "get(state.losses, 0).step AS loss_step",
    )


def resumable_checkpoints(listing: DataFrame, states: DataFrame) -> DataFrame:
    """Return each run's latest checkpoint and its latest valid one (the ``sound_*`` columns).

    A checkpoint is valid if its state file is complete and its step matches the folder name.
    """
    state_steps_df = _parse_states(states, last=0).selectExpr(
        "path", "state.global_step AS stated_step"
    )
    latest_sql = "max(struct(step, path))"
    return (
        find_checkpoints(listing)
        .distinct()
        .join(state_steps_df, "path", "left")
        .groupBy("run_id")
        .agg(
            *named(
                latest=latest_sql,
                sound=f"{latest_sql} FILTER (WHERE stated_step = step)",
            )
        )
        .selectExpr(
            "run_id",
            "latest.path AS latest_path",
            "latest.step AS latest_step",
            "sound.path AS sound_path",
            "coalesce(sound.step, 0) AS sound_step",
            "latest_step - sound_step AS steps_at_risk",
        )
    )


def merge_log_histories(states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return losses deduplicated by run and step, and the invalid state files with a ``reason``.

    A run's histories overlap and may conflict. Conflicts are resolved by the file with the highest
    step, then the greatest path, then the last entry in the file.
    """
    reason_sql = """CASE
        WHEN NOT state.readable THEN 'unreadable'
        WHEN state.global_step IS NULL THEN 'no_global_step'
        WHEN state.history_size IS NULL THEN 'no_log_history'
    END"""
    parsed_df = materialize(
        _parse_states(states, last=None).selectExpr(
            "path",
            "run_id",
            "state.global_step",
            "state.losses",
            f"{reason_sql} AS reason",
            "if(reason IS NULL, NULL, state_json) AS unusable_json",
        )
    )
    entries_df = (
        parsed_df.filter("reason IS NULL")
        .selectExpr("run_id", "global_step", "path", "posexplode(losses)")
        .selectExpr("run_id", "col.*", "path", "global_step", "-pos AS recency")
        .filter("step IS NOT NULL")
    )
    history_df = latest_per_key(
        entries_df, ["run_id", "step"], ["global_step", "path", "recency"]
    )
    invalid_df = parsed_df.filter("reason IS NOT NULL").selectExpr(
        "path", "run_id", "reason", "unusable_json AS state_json"
    )
    return history_df.drop("global_step", "recency"), invalid_df
