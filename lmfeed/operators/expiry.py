"""Compute when each checkpoint should have been deleted by the cleanup that follows every save.

With a retention limit of K, a checkpoint expires as soon as it and K higher-ranked checkpoints
exist: at the K-th earliest save time among those ranked higher, or at its own save time if that is
later. Save times need not follow step order.

Plotted by rank and time, a run's K-th save times form a monotonic step function, the expiry
boundary. Checkpoints are bucketed into a grid by rank (rows) and time (columns), and per-cell
counts identify the cells on the boundary: at most one per diagonal. Each boundary cell is resolved
from its own grid row and column, so the work is linear in the number of checkpoints regardless of
K, and no task has to process a whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lmfeed.functions.sql import named
from lmfeed.operators.checkpoints import find_checkpoints
from lmfeed.operators.ordering import over_earlier_rows, with_range_id, step_block
from lmfeed.operators.runs import with_settings
from lmfeed.session import materialize, ship_package
from lmfeed.settings import DEFAULTS, RunSettings

# Number of checkpoints per grid row and per grid column.
BLOCK_CHECKPOINTS = 1 << 16

_CELL_KEY = ["run_id", "save_total_limit", "row", "col"]


def retention_after_each_save(
    listing: DataFrame, runs: DataFrame | None = None, defaults: RunSettings = DEFAULTS
) -> DataFrame:
    """Return every checkpoint with ``expired_at``, which is null if it is still retained."""
    ship_package(listing.sparkSession)
    points = assign_grid_cells(listing, runs, defaults)
    block_size = BLOCK_CHECKPOINTS
    expirations = (
        cell_members(points)
        .groupBy(*_CELL_KEY, "wanted")
        .agg(
            *named(
                members="sort_array(collect_list(struct(newer, slot, modified_at, asks)))"
            )
        )
        .mapInArrow(
            lambda batches: (
                _resolve_expirations(batch, block_size) for batch in batches
            ),
            "run_id string, newer bigint, full_at timestamp_ntz",
        )
    )
    expired_at = named(expired_at="if(full_at < modified_at, modified_at, full_at)")
    joined = points.join(expirations, ["run_id", "newer"], "left")
    return joined.select("path", "run_id", "step", *expired_at)


def assign_grid_cells(
    listing: DataFrame, runs: DataFrame | None, defaults: RunSettings
) -> DataFrame:
    """Return each checkpoint with its grid cell and counts of ``newer`` and ``earlier`` ones."""
    checkpoints = find_checkpoints(listing, "modified_at").distinct()
    time_order = ["modified_at", "path"]
    with_ranges = with_range_id(checkpoints, ["run_id", *time_order])
    count_kwargs = {"aggregate": "sum", "value": "1", "keys": ["run_id"]}
    time_ranked = over_earlier_rows(
        with_ranges, "earlier", **count_kwargs, order_by=time_order, block="_range"
    )
    block = step_block("step")
    ranked = over_earlier_rows(
        time_ranked,
        "newer",
        **count_kwargs,
        order_by=["step", "path"],
        block=block,
        descending=True,
    )
    cell_cols = named(
        row=f"newer div {BLOCK_CHECKPOINTS}", col=f"earlier div {BLOCK_CHECKPOINTS}"
    )
    points = materialize(ranked.select("*", *cell_cols))
    return materialize(
        with_settings(points, runs, ["save_total_limit"], "row", defaults)
    )


def cell_members(points: DataFrame) -> DataFrame:
    """Return the points in each boundary cell's row and the higher-ranked points in its column.

    ``wanted`` is the number of saves still needed to reach the limit, after counting those both
    higher-ranked and earlier than the entire cell. ``slot`` is a point's 1-based position in the
    cell's column, clamped to just outside that range for other columns. ``asks`` flags points that
    need an expiry lookup: those neither ranked above the cell nor in their run's top K.
    """
    cell_counts = points.groupBy(*_CELL_KEY).agg(*named(saves="count(*)"))
    dense_grid = (
        cell_counts.groupBy("run_id", "save_total_limit")
        .agg(*named(last="max(row)"))
        .selectExpr("*", "explode(sequence(0, last)) AS row")
        .repartition("run_id", "row")
        .selectExpr(*_CELL_KEY[:3], "explode(sequence(0, last)) AS col", "0 AS saves")
    )
    row_window = "PARTITION BY run_id, row ORDER BY col"
    col_window = "PARTITION BY run_id, col ORDER BY row"
    boundary_cells = (
        cell_counts.union(dense_grid)
        .selectExpr("*", f"sum(saves) OVER ({row_window}) AS in_row")
        .groupBy(*_CELL_KEY, "in_row")
        .agg(*named(before="in_row - sum(saves)"))
        .select(
            *_CELL_KEY,
            *named(
                reached=f"sum(in_row) OVER ({col_window}) >= save_total_limit",
                wanted=f"save_total_limit + before - sum(before) OVER ({col_window})",
            ),
        )
        .filter("reached AND wanted > 0")
    )
    points = points.drop("save_total_limit")
    row_points = points.drop("col").join(boundary_cells, ["run_id", "row"])
    col_points = points.drop("row").join(boundary_cells, ["run_id", "col"])
    row_start = f"row * {BLOCK_CHECKPOINTS}"
    col_start = f"col * {BLOCK_CHECKPOINTS}"
    return row_points.unionByName(col_points.filter(f"newer < {row_start}")).select(
        *_CELL_KEY,
        *["wanted", "newer", "modified_at"],
        *named(
            slot=f"least(greatest(earlier - {col_start}, -1), {BLOCK_CHECKPOINTS}) + 1",
            asks=f"newer >= greatest({row_start}, save_total_limit)",
        ),
    )


def _resolve_expirations(cells: pa.RecordBatch, block: int) -> pa.RecordBatch:
    """Find the ``wanted``-th earliest higher-ranked save for each member with ``asks`` set.

    Only results that fall within the cell's time range are returned.
    """
    members = cells["members"].flatten()
    cell_indices = cells["members"].value_parent_indices().to_numpy()
    slots = members.field("slot").to_numpy()
    saves_needed = cells["wanted"].to_numpy()[cell_indices]
    starts = np.searchsorted(cell_indices, cell_indices)
    is_query = np.asarray(members.field("asks"))
    query_indices = np.flatnonzero(
        is_query & (np.arange(len(cell_indices)) - starts >= saves_needed)
    )
    kth_indices = _kth_smallest(
        slots, starts[query_indices], query_indices, saves_needed[query_indices] - 1
    )
    in_cell = (slots[kth_indices] >= 1) & (slots[kth_indices] <= block)
    return pa.record_batch(
        {
            "run_id": cells["run_id"].take(cell_indices[query_indices[in_cell]]),
            "newer": members.field("newer").take(query_indices[in_cell]),
            "full_at": members.field("modified_at").take(kth_indices[in_cell]),
        }
    )


def _kth_smallest(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the index of the k-th smallest value (0-based) in each range.

    All range queries are answered in one vectorized wavelet matrix traversal.
    """
    order = np.arange(len(values))
    bounds = np.array([starts, ends])
    for bit in reversed(range(int(values.max()).bit_length())):
        is_zero = values[order] >> bit & 1 == 0
        zeros_before = np.append(0, np.cumsum(is_zero))[bounds]
        num_zeros = zeros_before[1] - zeros_before[0]
        bounds = np.where(
            k < num_zeros, zeros_before, is_zero.sum() + bounds - zeros_before
        )
        k = np.where(k < num_zeros, k, k - num_zeros)
        order = np.append(order[is_zero], order[~is_zero])
    return order[bounds[0]]
