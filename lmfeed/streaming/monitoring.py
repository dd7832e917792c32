"""Streaming views of running jobs: resource alerts, progress, loss curves and activity periods.

Events can be duplicated or arrive days late, and none may be dropped, so no stream has a watermark.
Results do not depend on arrival order or restarts. See ``start`` for the ``interval`` parameter.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from lmfeed.functions.sql import is_finite, named
from lmfeed.operators.alerts import resource_alerts
from lmfeed.operators.losses import with_interval
from lmfeed.operators.progress import run_positions, with_fraction_done
from lmfeed.operators.step_log import LAUNCH_BLOCK_SALT
from lmfeed.settings import DEFAULTS, RunSettings
from lmfeed.sources import files
from lmfeed.sources.store import KeyedTable
from lmfeed.streaming.activity import PERIOD_GAP, period_changes
from lmfeed.streaming.jobs import StreamJob, cached, start

# Maximum number of steps of a logging interval stored in a single state row.
STEPS_PER_PIECE = 1024


def stream_resource_alerts(
    samples: DataFrame,
    runs: DataFrame | None,
    output_dir: str,
    defaults: RunSettings = DEFAULTS,
    interval: str | None = None,
) -> StreamJob:
    """Append each resource alert, exactly once, to the Parquet table ``<output_dir>/alerts``.

    The state store holds only the keys of alerts, not those of all samples.
    """
    alerts = resource_alerts(samples, runs, defaults)
    path = files.join(output_dir, "alerts")
    query = start(
        alerts.writeStream.format("parquet").option("path", path), output_dir, interval
    )
    return StreamJob(
        query, lambda: samples.sparkSession.read.schema(alerts.schema).parquet(path)
    )


def stream_run_progress(
    step_log: DataFrame,
    runs: DataFrame,
    output_dir: str,
    defaults: RunSettings = DEFAULTS,
    interval: str | None = None,
) -> StreamJob:
    """Upsert each run's current step, fraction done and latest loss. State is one row per run."""
    positions = run_positions(step_log)
    schema = with_fraction_done(positions, runs, defaults).schema
    table = KeyedTable(runs.sparkSession, output_dir, "runs", key=["run_id"])

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(with_fraction_done(batch_df, runs, defaults))

    writer = positions.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(
        start(writer, output_dir, interval), lambda: table.read(if_absent=schema)
    )


def stream_interval_loss(
    step_log: DataFrame,
    runs: DataFrame | None,
    output_dir: str,
    defaults: RunSettings = DEFAULTS,
    interval: str | None = None,
) -> StreamJob:
    """Maintain each run's loss curve, correcting intervals for late and replayed steps.

    The state holds each interval's events, so a micro-batch recomputes only the affected intervals
    and upserts them into ``<output_dir>/intervals``. A very long interval is split into pieces,
    whose partial totals are stored in ``<output_dir>/pieces`` and aggregated from there.
    """
    spark = step_log.sparkSession
    key = ["run_id", "global_step"]
    intervals_table = KeyedTable(spark, output_dir, "intervals", key=key)
    pieces_table = KeyedTable(spark, output_dir, "pieces", key=[*key, "piece"])

    def finalize_intervals(totals: DataFrame) -> DataFrame:
        mean = named(mean_loss="try_divide(loss_sum, finite_losses)")
        return totals.filter("has_end").select(*key, "finite_losses", *mean)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            intervals, pieces = finalize_intervals(
                batch_df.filter("is_whole")
            ), batch_df.filter("NOT is_whole")
            if not pieces.isEmpty():
                pieces_table.merge(pieces, batch_id)
                grouped_pieces = (
                    pieces_table.read().join(pieces, key, "left_semi").groupBy(*key)
                )
                sums = {name: f"sum({name})" for name in ("finite_losses", "loss_sum")}
                combined_totals = grouped_pieces.agg(
                    *named(has_end="bool_or(has_end)", **sums)
                )
                intervals = intervals.union(finalize_intervals(combined_totals))
            intervals_table.merge(intervals, batch_id)

    totals = _partial_loss_totals(
        with_interval(step_log, runs, LAUNCH_BLOCK_SALT, defaults)
    )
    query = start(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        interval,
    )
    return StreamJob(
        query, lambda: intervals_table.read(if_absent=finalize_intervals(totals).schema)
    )


def stream_activity_periods(
    step_log: DataFrame,
    output_dir: str,
    gap: timedelta = PERIOD_GAP,
    interval: str | None = None,
) -> StreamJob:
    """Sessionize each run's steps into a table of periods with no pause longer than ``gap``.

    The state holds each run's periods. A late event may extend one period or merge two.
    """
    table = KeyedTable(
        step_log.sparkSession, output_dir, "periods", key=["run_id", "first_at"]
    )
    changes = period_changes(step_log, gap)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(batch_df)

    query = start(changes.writeStream.foreachBatch(upsert_batch), output_dir, interval)
    return StreamJob(
        query, lambda: table.read(if_absent=changes.drop("is_deleted").schema)
    )


def _partial_loss_totals(events: DataFrame) -> DataFrame:
    """Count and sum the finite losses per interval piece, using each step's highest attempt."""
    event = f"struct(global_step AS step, attempt, if({is_finite('loss')}, loss, NULL) AS loss)"
    latest_attempts = "filter(events, (e, i) -> NOT e.step <=> get(events, i - 1).step)"
    group_columns = named(
        global_step="interval_end",
        piece=f"(interval_end - global_step) div {STEPS_PER_PIECE}",
        is_whole=f"logging_steps <= {STEPS_PER_PIECE}",
    )
    return (
        events.select("run_id", *named(event=event), *group_columns)
        .groupBy("run_id", "global_step", "piece", "is_whole")
        .agg(*named(events="sort_array(collect_set(event), false)"))
        .select("*", *named(losses=f"array_compact({latest_attempts}.loss)"))
        .select(
            "*",
            *named(
                has_end="events[0].step = global_step",
                finite_losses="bigint(size(losses))",
                loss_sum="aggregate(losses, 0D, (sum, loss) -> sum + loss)",
            ),
        )
        .drop("events", "losses")
    )
