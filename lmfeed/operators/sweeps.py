"""Helpers for parameter sweeps, which report one row per candidate value of a setting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lmfeed.functions.sql import array_literal, named
from lmfeed.settings import require_positive


def with_candidates(
    df: DataFrame, setting: str, candidates: Iterable[int]
) -> DataFrame:
    """Explode each row into one row per distinct candidate, held in the ``setting`` column."""
    values = sorted(set(candidates))
    require_positive(**{setting: min(values)})
    return df.selectExpr("*", f"explode({array_literal(values)}) AS {setting}")


def aggregate_by_candidate(
    df: DataFrame, setting: str, candidates: Iterable[int], **aggregations: str
) -> DataFrame:
    """Aggregate ``df`` by ``setting``, filling in zeros for candidates without rows."""
    candidates_df = with_candidates(
        df.sparkSession.range(0, 1, 1, 1), setting, candidates
    )
    return (
        df.unionByName(candidates_df.select(setting), allowMissingColumns=True)
        .groupBy(setting)
        .agg(
            *named(
                **{name: f"coalesce({expr}, 0L)" for name, expr in aggregations.items()}
            )
        )
    )
