"""Lineage of runs that are initialized from other runs' saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lmfeed.functions.sql import named
from lmfeed.operators.partitioning import join_lookup, hash_salt
from lmfeed.session import materialize

# Columns summed over a chain segment, from the run itself to ``top``, whose parent is ``next``.
_TOTAL_COLUMNS = ("depth", "steps", "diverged")


def run_lineage(runs: DataFrame, step_log: DataFrame) -> DataFrame:
    """Return each run's root, depth, inherited steps and count of ancestors with a NaN loss.

    ``status`` is ``complete`` if the chain ends at a run without a parent, ``broken`` if it ends
    at a parent that is not registered, and ``cycle`` if it never ends.

    Uses pointer jumping: each row aggregates a segment of a run's ancestor chain, and each
    iteration joins it to the next segment. Segments double in length, so a chain of depth d takes
    log2(d) iterations. Every iteration resolves at least one acyclic chain while any remain, so
    the chains left when an iteration makes no progress are cycles.
    """
    run_stats = step_log.groupBy("run_id").agg(
        *named(
            own_steps="max(global_step)", own_diverged="bigint(bool_or(isnan(loss)))"
        )
    )
    chains = materialize(
        runs.select("run_id", "parent_run_id")
        .join(run_stats, "run_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "own_steps",
            "own_diverged",
            "run_id AS top",
            "parent_run_id AS next",
            "false AS broken",
            "1L AS depth",
            "own_steps AS steps",
            "own_diverged AS diverged",
        )
    )
    unresolved_count = None
    while unresolved_count != 0:
        chains = materialize(_extend_chains(chains))
        prev_count = unresolved_count
        unresolved_count = chains.filter("next IS NOT NULL").count()
        if unresolved_count == prev_count:
            break

    lineage_exprs = {
        "root_run_id": "top",
        "depth": "int(depth - 1)",
        "inherited_steps": "steps - own_steps",
        "diverged_ancestors": "int(diverged - own_diverged)",
    }
    status_expr = "CASE WHEN next IS NOT NULL THEN 'cycle' WHEN broken THEN 'broken' ELSE 'complete' END"
    resolved_exprs = {
        name: f"if(next IS NULL, {expr}, NULL)" for name, expr in lineage_exprs.items()
    }
    return chains.select("run_id", *named(status=status_expr, **resolved_exprs))


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Join each unresolved segment to the segment that starts at its ``next`` run."""
    segments = chains.selectExpr(
        "run_id AS link",
        f"struct(top, next, broken, {', '.join(_TOTAL_COLUMNS)}) AS above",
    )
    unresolved = chains.filter("next IS NOT NULL").withColumnRenamed("next", "link")
    extended = join_lookup(
        unresolved, segments, ["link"], hash_salt(chains.sparkSession, "run_id")
    ).select(
        "run_id",
        "own_steps",
        "own_diverged",
        *named(
            top="coalesce(above.top, top)",
            next="above.next",
            broken="coalesce(above.broken, true)",
            # Sums along a cycle can overflow, hence try_add. Those values are never used.
            **{
                name: f"try_add({name}, if(above IS NULL, 0, above.{name}))"
                for name in _TOTAL_COLUMNS
            },
        ),
    )
    return extended.unionByName(chains.filter("next IS NULL"))
