"""Sessionize step events into activity periods to expose stalls and downtime between restarts.

Events are pre-aggregated into periods map-side, so even a busy run shuffles only a few rows per
batch. These are then merged with the run's earlier periods in keyed state. State size is bounded by
elapsed time rather than event count: at most 48 periods per run per day at the default gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lmfeed.functions.sql import from_micros, micros_between, named
from lmfeed.session import ship_package

# A gap longer than this between consecutive events of a run starts a new period.
PERIOD_GAP = timedelta(minutes=30)

_PERIOD_FIELDS = ("first_at", "last_at", "lowest_step", "highest_step")
_PERIOD_SCHEMA = "run_id string, " + ", ".join(
    f"{name} bigint" for name in _PERIOD_FIELDS
)


def period_changes(step_log_df: DataFrame, gap: timedelta = PERIOD_GAP) -> DataFrame:
    """Return a change stream of activity periods, keyed by ``run_id`` and ``first_at``.

    Each micro-batch emits new and extended periods, plus a tombstone (``is_deleted``) for each
    existing period that was merged into another or whose start moved earlier.
    """
    ship_package(step_log_df.sparkSession)
    gap_micros = gap // timedelta(microseconds=1)
    event_micros = micros_between("logged_at")
    events_df = step_log_df.dropna(subset=["run_id", "logged_at", "global_step"])
    changes_df = (
        events_df.select("run_id", *named(at=event_micros, step="global_step"))
        .mapInArrow(partial(_sessionize_batches, gap_micros), _PERIOD_SCHEMA)
        .groupBy("run_id")
        .applyInPandasWithState(
            partial(_update_run_state, gap_micros),
            f"{_PERIOD_SCHEMA}, is_deleted boolean",
            "periods binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    timestamp_cols = named(**{name: from_micros(name) for name in _PERIOD_FIELDS[:2]})
    return changes_df.select(
        "run_id", *timestamp_cols, *_PERIOD_FIELDS[2:], "is_deleted"
    )


def _merge_periods(periods: np.ndarray, pause: int) -> np.ndarray:
    """Sort ``_PERIOD_FIELDS`` rows by time and merge those at most ``pause`` microseconds apart."""
    first, last, min_step, max_step = periods[periods[:, 0].argsort()].T
    starts = np.flatnonzero(
        np.append(True, first[1:] - np.maximum.accumulate(last)[:-1] > pause)
    )
    agg_min = np.minimum.reduceat
    agg_max = np.maximum.reduceat
    fields = (
        first[starts],
        agg_max(last, starts),
        agg_min(min_step, starts),
        agg_max(max_step, starts),
    )
    return np.column_stack(fields)


def _sessionize_batches(
    pause: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch["run_id"].dictionary_encode()
        codes = runs.indices.to_numpy()
        events = np.column_stack([batch[name] for name in ("at", "at", "step", "step")])
        events_by_run = np.split(
            events[codes.argsort()], np.bincount(codes).cumsum()[:-1]
        )
        periods = [_merge_periods(run_events, pause) for run_events in events_by_run]
        run_ids = runs.dictionary.take(
            np.repeat(np.arange(len(periods)), list(map(len, periods)))
        )
        yield pa.record_batch(
            [run_ids, *np.vstack(periods).T], ["run_id", *_PERIOD_FIELDS]
        )


def _update_run_state(
    pause: int, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    periods = stored = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, 4)
    for batch in arrivals:
        periods = _merge_periods(
            np.vstack([periods, batch.iloc[:, 1:].to_numpy(np.int64)]), pause
        )
    state.update((periods.tobytes(),))
    old, new = (
        {row[0]: row for row in snapshot.tolist()} for snapshot in (stored, periods)
    )
    changes = [
        (*key, *row, False) for start, row in new.items() if old.get(start) != row
    ]
    changes += [(*key, *row, True) for start, row in old.items() if start not in new]
    if changes:
        yield pd.DataFrame(changes, columns=["run_id", *_PERIOD_FIELDS, "is_deleted"])
