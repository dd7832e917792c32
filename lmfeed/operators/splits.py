"""Parse and apply split expressions such as ``train[:10%]+validation``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lmfeed.functions.sql import array_literal, named, quoted
from lmfeed.operators.partitioning import task_count

_SPLIT_TERM_PATTERN = re.compile(r"([\w.-]+)(?:\[(-?[0-9]+%?)?:(-?[0-9]+%?)?\])?")
_SAMPLES_PER_RANGE = 8


class UnknownSplitError(ValueError):
    """Raised when the requested split does not exist in the corpus."""


@dataclass(frozen=True)
class SplitSlice:
    """A slice of a split. Bounds are row indices or percentages; negatives count from the end."""

    split: str
    start: str | None = None
    stop: str | None = None

    def places(self, num_rows: int) -> range:
        """Return the selected row indices. Percentages round to the nearest row, ties to even."""

        def resolve_bound(bound: str | None) -> int | None:
            if bound and bound.endswith("%"):
                return round(Fraction(int(bound[:-1]) * num_rows, 100))
            return bound and int(bound)

        return range(num_rows)[resolve_bound(self.start) : resolve_bound(self.stop)]


def parse_split_expression(split_expr: str) -> list[SplitSlice]:
    """Parse a split expression into slices. Raise ``ValueError`` if it is malformed."""
    matches = [
        _SPLIT_TERM_PATTERN.fullmatch(term.strip()) for term in split_expr.split("+")
    ]
    percents = [int(number) for number in re.findall(r"([0-9]+)%", split_expr)]
    if not all(matches) or any(percent > 100 for percent in percents):
        raise ValueError(f"malformed split setting {split_expr!r}")
    return [SplitSlice(*match.groups()) for match in matches]


def select_splits(
    corpus: DataFrame, split_expr: str, id_col: str = "example_id"
) -> DataFrame:
    """Select rows by ``split_expr`` and add a zero-based ``position``, ordered by term, then id."""
    selected_df = slice_splits(corpus, parse_split_expression(split_expr), id_col)
    return selected_df.select(
        *named(position="_position"), *map(quoted, corpus.columns)
    )


def slice_splits(
    corpus: DataFrame, terms: Sequence[SplitSlice], id_col: str
) -> DataFrame:
    """Select ``terms``, indexing rows by ``_place`` in their split and ``_position`` in the result.

    Ids may be numbers or strings. Id-only scans divide them into evenly sized ranges and count the
    rows in each. Only the ranges that overlap a slice are then read in full, each sorted by its
    own task. A null id raises ``ValueError``.
    """
    quoted_id = quoted(id_col)
    ranged_df = _with_id_ranges(
        corpus.filter(F.col("split").isin([t.split for t in terms])), quoted_id
    )
    range_stats = (
        ranged_df.groupBy("split", "_range")
        .agg(
            *named(size="count(*)", low=f"min({quoted_id})", high=f"max({quoted_id})"),
            F.count(quoted_id),
        )
        .collect()
    )
    if any(row.size > row[-1] for row in range_stats):
        raise ValueError(f"rows without a value in {id_col!r} have no place in a split")
    slice_dfs, offset = [], 0
    for term in terms:
        split_stats = sorted(row for row in range_stats if row["split"] == term.split)
        if not split_stats and not corpus.isEmpty():
            raise UnknownSplitError(f"no split {term.split!r} in the corpus")
        indices = term.places(sum(row.size for row in split_stats))
        slice_df = _filter_by_position(
            ranged_df.filter(F.col("split") == term.split),
            quoted_id,
            split_stats,
            indices,
        )
        slice_dfs.append(
            slice_df.withColumn("_position", F.col("_place") + (offset - indices.start))
        )
        offset += len(indices)
    return reduce(DataFrame.union, slice_dfs).drop("_range")


def _with_id_ranges(df: DataFrame, quoted_id: str) -> DataFrame:
    """Add a ``_range`` index by binary search over sampled id boundaries, about one per task."""
    fraction = min(
        _SAMPLES_PER_RANGE * task_count(df.sparkSession) / max(df.count(), 1), 1.0
    )
    sampled_ids = (
        df.select(quoted_id).sample(fraction, seed=0).toArrow().column(0).drop_null()
    )
    bounds = sampled_ids.sort().to_pylist()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    if not bounds:
        return df.withColumn("_range", F.lit(0))

    def advance_search(index: Column, stride: Column) -> Column:
        is_at_or_above_bound = F.get(F.lit(bounds), index + stride - 1) <= F.col(
            quoted_id
        )
        return F.when(is_at_or_above_bound, index + stride).otherwise(index)

    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return df.withColumn(
        "_range", F.aggregate(F.lit(strides), F.lit(0), advance_search)
    )


def _filter_by_position(
    df: DataFrame, quoted_id: str, range_stats: Sequence[Row], indices: range
) -> DataFrame:
    """Return the rows of one split whose index in id order, ``_place``, is in ``indices``."""
    range_offsets, overlapping, offset = {}, [], 0
    for row in range_stats:
        range_offsets[row["_range"]] = offset
        if offset < indices.stop and indices.start < offset + row.size:
            overlapping.append(row)
        offset += row.size
    offsets_sql = array_literal(
        (range_offsets.get(i, 0) for i in range(max(range_offsets, default=0) + 1)),
        "bigint",
    )
    index_sql = f"{offsets_sql}[_range] + row_number() OVER (PARTITION BY _range ORDER BY {quoted_id}) - 1"
    return (
        df.filter(
            F.col(quoted_id).between(overlapping[0].low, overlapping[-1].high)
            if overlapping
            else "false"
        )
        .selectExpr("*", f"{index_sql} AS _place")
        .filter(f"_place >= {indices.start} AND _place < {indices.stop}")
    )
