"""Approximate percentiles per group, in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lmfeed.functions.sql import array_literal, named

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the group's exact row count.

    Each approximate percentile is an actual value from the group. Tasks shuffle only a small
    sketch per group, so large groups cost no more to shuffle than small ones.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    group_stats = df.groupBy(*by).agg(
        *named(
            size="count(*)",
            found=f"percentile_approx({column}, array({fractions}), {PERCENTILE_ACCURACY})",
        )
    )
    return group_stats.selectExpr(*by, "size", "posexplode(found)").selectExpr(
        *by,
        f"{array_literal(percentiles)}[pos] AS percentile",
        f"size AS {count_as}",
        f"col AS {column}",
    )
