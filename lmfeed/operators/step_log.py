"""Operators for the raw step log, which has one event per optimizer step of a launch.

Events may be duplicated, late or missing. The log can be heavily skewed towards one run, so no
operator here sorts or collects all the events of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.sql import micros_between, named
from lmfeed.operators.ordering import over_earlier_rows, step_block
from lmfeed.operators.partitioning import join_lookup
from lmfeed.session import materialize

# The columns that identify a launch, which is one process of a run.
LAUNCH_KEY = ["run_id", "attempt"]
# The columns that identify an event or a resource sample.
EVENT_KEY = [*LAUNCH_KEY, "global_step"]
# A salt that spreads a run's events over buckets of bounded size.
LAUNCH_BLOCK_SALT = f"hash(attempt, {step_block()})"


def on_interval(interval: str, step: str = "global_step") -> str:
    """Build a SQL predicate that checks whether ``step`` is a positive multiple of ``interval``."""
    return f"({step} > 0 AND {step} % {interval} = 0)"


def get_latest_attempts(step_log: DataFrame) -> DataFrame:
    """Deduplicate by run and step, keeping the highest attempt, since resumed runs repeat steps."""
    return step_log.groupBy("run_id", "global_step").agg(
        *named(
            attempt="max(attempt)",
            logged_at="max_by(logged_at, attempt)",
            loss="max_by(loss, attempt)",
        )
    )


def stop_step(step_log: DataFrame, run_id: str) -> int:
    """Return the highest step of the run's latest launch, or 0 if the run has logged none."""
    events_df = step_log.filter(F.col("run_id") == run_id)
    return (
        events_df.selectExpr("max(struct(attempt, global_step)).global_step").first()[0]
        or 0
    )


def compute_step_durations(step_log: DataFrame) -> DataFrame:
    """Compute ``step_micros``, the time since the previous step, where it is known and positive.

    Each event marks the end of its step and the start of the next, so one aggregation pairs them
    without a sort. Partial aggregation combines most adjacent and duplicate events before the
    shuffle.
    """
    end_time, start_time = (
        f"max(logged_at) FILTER (WHERE ahead = {n})" for n in (0, 1)
    )
    return (
        step_log.selectExpr(*EVENT_KEY, "logged_at", "explode(array(0, 1)) AS ahead")
        .groupBy(*LAUNCH_KEY, *named(global_step="global_step + ahead"))
        .agg(*named(step_micros=micros_between(end_time, since=start_time)))
        .filter("step_micros > 0")
    )


def step_log_gaps(step_log: DataFrame, launches: DataFrame) -> DataFrame:
    """Find the ranges of steps that a launch must have run but that are missing from the log.

    Every 64 steps are packed into one bitmap before the shuffle, which also deduplicates them.
    Only bitmaps that contain a gap are unpacked.
    """
    bitmaps_df = materialize(
        step_log.groupBy(*LAUNCH_KEY, *named(word="shiftright(global_step, 6)")).agg(
            *named(
                bits="bit_or(shiftleft(1L, int(global_step & 63)))",
                low="min(global_step)",
                high="max(global_step)",
            )
        )
    )
    bitmaps_df = over_earlier_rows(
        bitmaps_df,
        "reached",
        "max",
        "high",
        keys=LAUNCH_KEY,
        order_by=["word"],
        block=step_block("word"),
    )
    # Steps are missing if fewer bits are set than there are steps since the previous bitmap's max.
    follows_or_contains_gap = "reached IS NULL OR bit_count(bits) < high - reached"
    # If a bitmap's steps are contiguous, only the first can follow a gap.
    logged_steps_sql = """if(
        bit_count(bits) > high - low, array(low),
        filter(sequence(low, high), step -> bit_get(bits, int(step & 63)) = 1))"""
    gap_bounds_df = (
        bitmaps_df.filter(follows_or_contains_gap)
        .selectExpr(*LAUNCH_KEY, "reached", f"{logged_steps_sql} AS steps")
        .selectExpr("*", "posexplode(steps) AS (i, global_step)")
        .selectExpr(*EVENT_KEY, "coalesce(get(steps, i - 1), reached) AS previous")
        .filter("previous IS NULL OR global_step > previous + 1")
    )
    return (
        join_lookup(
            gap_bounds_df,
            launches.select(*LAUNCH_KEY, "resumed_from"),
            LAUNCH_KEY,
            step_block(),
            "inner",
        )
        .selectExpr(
            *LAUNCH_KEY,
            "greatest(previous, resumed_from) + 1 AS first_step",
            "global_step - 1 AS last_step",
            "last_step - first_step + 1 AS missing_steps",
        )
        .filter("missing_steps > 0")
    )
