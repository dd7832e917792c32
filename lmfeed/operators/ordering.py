"""Ranks and running aggregates that avoid sorting an entire key or table in a single task.

Rows are split into ordered blocks. A window function runs within each block, and the contribution
of preceding blocks is computed from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lmfeed.functions.sql import array_literal, named
from lmfeed.session import materialize

# Number of consecutive steps of a run that are sorted together in one task.
STEPS_PER_BLOCK = 1 << 15

# SQL templates that merge the aggregate over preceding blocks with the within-block aggregate.
_COMBINE_EXPRS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def step_block(step: str = "global_step") -> str:
    """Return a SQL expression for the block ID of a step or any other counter."""
    return f"({step} div {STEPS_PER_BLOCK})"


def over_earlier_rows(
    df: DataFrame,
    name: str,
    aggregate: str,
    value: str,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str,
    descending: bool = False,
) -> DataFrame:
    """Add column ``name``, aggregating ``value`` over strictly preceding rows with the same key.

    ``aggregate`` is ``sum``, ``min`` or ``max``. On a key's first row, ``sum`` yields 0 and the
    others yield null. ``value`` and ``block`` are SQL expressions, and ``block`` must be numeric
    and non-decreasing in ``order_by``. Keys and block must not be null.
    """
    block_keys = [*keys, "_block"]

    def agg_preceding(expr: str, partition: Sequence[str], order: Sequence[str]) -> str:
        ordering = ", ".join(
            f"{column} DESC" if descending else column for column in order
        )
        return f"""{aggregate}({expr}) OVER (
            PARTITION BY {", ".join(partition)} ORDER BY {ordering}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    combined_expr = _COMBINE_EXPRS[aggregate].format("_carried", "_inside")
    # Spark infers this filter on one side of the join. Applying it to both lets them reuse the
    # same input.
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in block_keys)
    with_block = df.selectExpr("*", f"{block} AS _block").filter(not_null)
    block_prefixes = (
        with_block.groupBy(*block_keys)
        .agg(*named(_total=f"{aggregate}({value})"))
        .select(*block_keys, *named(_carried=agg_preceding("_total", keys, ["_block"])))
        .filter(
            "_carried IS NOT NULL"
        )  # Most keys fit in one block, so few rows remain.
    )
    return (
        with_block.select(
            "*", *named(_inside=agg_preceding(value, block_keys, order_by))
        )
        .join(block_prefixes, block_keys, "left")
        .selectExpr(*df.columns, f"{combined_expr} AS {name}")
    )


def aggregate_by_marker(
    df: DataFrame, keys: Sequence[str], is_marker: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Aggregate each key's steps in segments that end at a marker row, inclusive.

    ``end_step`` is the marker's ``global_step``, or null for the steps after the last marker.
    Each aggregation is ``name=(function, SQL)``, where the function is ``sum``, ``min`` or ``max``.

    Segments are pre-aggregated within each block. Only a block's first segment and its trailing
    open segment can span blocks, so only those two are merged in a shared per-key group.
    """
    keys_sql = ", ".join(keys)
    next_marker = f"""min(if({is_marker}, global_step, NULL)) OVER (
        PARTITION BY {keys_sql}, _block ORDER BY global_step DESC ROWS UNBOUNDED PRECEDING)"""
    is_interior = f"_end > min(_end) OVER (PARTITION BY {keys_sql}, _block)"
    next_end = f"""min(_end) OVER (
        PARTITION BY {keys_sql}, _group ORDER BY _block DESC, _end DESC NULLS FIRST
        ROWS UNBOUNDED PRECEDING)"""
    return (
        df.selectExpr("*", f"{step_block()} AS _block")
        .selectExpr("*", f"{next_marker} AS _end")
        .groupBy(*keys, "_block", "_end")
        .agg(*named(**{name: f"{func}({expr})" for name, (func, expr) in aggs.items()}))
        .selectExpr("*", f"if({is_interior}, _block, NULL) AS _group")
        .selectExpr("*", f"{next_end} AS end_step")
        .groupBy(*keys, "_group", "end_step")
        .agg(*named(**{name: f"{func}({name})" for name, (func, _) in aggs.items()}))
        .drop("_group")
    )


def with_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_range``, a range partition ID for orderings that have no natural block ID.

    There are at most as many ranges as shuffle partitions. Range boundaries are sampled, so the
    result is materialized to keep them stable across later passes and task retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def with_block_offsets(blocks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each block's row offset ``_start``, the total ``_size`` of all preceding blocks.

    Sizes are summed per range partition, so only one total per range is collected to the driver.
    The result is materialized, so a join broadcasts it only if its actual size allows.
    """
    partitioned = with_range_id(blocks, order_by)
    range_sizes = dict(partitioned.groupBy("_range").sum("_size").collect())
    preceding_sizes = (
        range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))
    )
    range_offsets = array_literal(accumulate(preceding_sizes, initial=0), "bigint")
    running_size = (
        f"sum(_size) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)})"
    )
    offset_cols = named(_start=f"{range_offsets}[_range] + {running_size} - _size")
    return materialize(partitioned.select(*blocks.columns, *offset_cols))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``precedence``. Nulls rank lowest.

    Spark applies the window group limit before and after the shuffle, so a hot key shuffles only
    one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, precedence))
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")
