"""Mix sources to target weights by systematic sampling, using only Spark SQL functions.

Within a source, a cumulative sum gives each document an interval as long as its expected number of
copies. The intervals are shifted by one random offset, and a document is emitted once per integer
in its interval. Documents are sorted by size, so a source misses its target by less than the size
of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.columns import words
from lmfeed.operators.ordering import (
    over_earlier_rows,
    with_range_id,
    with_block_offsets,
)
from lmfeed.operators.partitioning import join_lookup, hash_salt
from lmfeed.session import materialize

# Fixed-point scale: expected copies are multiples of 1 / _UNIT, so sums are exact in any order.
_UNIT = 1 << 24


@dataclass(frozen=True)
class Mix:
    """Settings that determine how many words to sample from each source.

    ``weights`` maps sources to weights, and unlisted sources are not sampled. A sequence of weights
    is instead assigned cyclically to the sources, sorted in code point order with null last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0  # words to sample, as a multiple of the total word count
    max_repeats: int = 2  # per-source cap, as a multiple of the source's word count
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and 1 or more repeats"
            )


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Compute how many ``copies`` of each input row to include in the mix.

    Returns ``doc_id, source, size, source_size, target, copies, taken, row_hash``. Sizes are word
    counts of the full texts, and ``taken`` is ``copies * size``. ``target`` is the source's share
    of the budget; a capped source's shortfall is redistributed to the others by weight.

    A null text has size 0, and a source without words is not sampled. Null is a valid source and
    ``doc_id``. Duplicate rows are sampled individually, and size ties are broken by hash, so the
    result is deterministic under any partitioning. Other columns are ignored, and empty input gives
    empty output.
    """
    # Wrap the source in a struct so that joins are null-safe and null sorts last.
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            F.struct(F.isnull("source").alias("missing"), "source").alias("origin"),
            F.size(words("text")).cast("bigint").alias("size"),
            _row_hash(docs).alias("row_hash"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _compute_source_targets(materialize(_assign_source_weights(sources, mix)), mix)
    )
    joined = join_lookup(
        doc_sizes, targets, ["origin"], hash_salt(docs.sparkSession, "row_hash")
    )
    expected = f"coalesce(bigint(round({_UNIT} * try_divide(target, source_size))), 0)"
    sort_cols = ["size", "draw", "doc_id"]
    bucketed = with_range_id(
        joined.select(
            "*", *named(expected=expected, draw=f"xxhash64(row_hash, {mix.seed})")
        ),
        ["origin", *sort_cols],
    )
    prefix_sums = over_earlier_rows(
        bucketed,
        "before",
        "sum",
        "expected",
        keys=["origin"],
        order_by=sort_cols,
        block="_range",
    )
    start = f"(before + pmod(xxhash64(origin, {mix.seed}), {_UNIT}))"
    copies = f"(({start} + expected) div {_UNIT} - {start} div {_UNIT})"
    return prefix_sums.select(
        *["doc_id", "origin.source", "size", "source_size", "target"],
        *named(copies=copies, taken=f"{copies} * size", row_hash="row_hash"),
    )


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``plan_mix`` assigns."""
    keys = [F.struct("doc_id").alias("id"), "row_hash"]
    counts = (
        plan_mix(docs, mix)
        .groupBy(*keys)
        .agg(*named(copies="sum(copies)", twins="count(*)"))
    )
    rows = docs.select(
        F.struct("*").alias("row"), keys[0], _row_hash(docs).alias("row_hash")
    )
    # Distribute the copies evenly across rows with the same id, source and text.
    row_num = F.row_number().over(
        Window.partitionBy("id", "row_hash").orderBy("row_hash")
    )
    copies = F.floor(
        (F.col("copies") + F.col("twins") - row_num) / F.col("twins")
    ).cast("int")
    return (
        rows.join(counts, ["id", "row_hash"])
        .select("row", copies.alias("copies"))
        .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("row.*")
    )


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(
        docs["doc_id"], docs["source"].isNull(), docs["source"], docs["text"]
    )


def _assign_source_weights(sources: DataFrame, mix: Mix) -> DataFrame:
    """Assign a weight to each source, returning ``origin, source_size, weight``."""
    if isinstance(mix.weights, Mapping):
        source = F.col("origin.source")
        cases = (
            F.when(source.eqNullSafe(name), float(w)) for name, w in mix.weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        sources = with_block_offsets(sources.withColumn("_size", F.lit(1)), ["origin"])
        weight_array = F.array(*(F.lit(float(weight)) for weight in mix.weights))
        weight = weight_array[F.col("_start") % len(mix.weights)]
    return sources.select("origin", "source_size", weight.alias("weight"))


def _compute_source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Allocate the budget by water-filling, returning ``origin, source_size, target``.

    The rate, in words per unit of weight, increases until no further source reaches its cap.
    """
    cap = F.col("source_size") * mix.max_repeats
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = cap < weight * rate
        remaining = F.sum("source_size") * mix.budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        new_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_rate is None or new_rate <= rate:
            target = F.least(cap.cast("double"), weight * rate)
            return sources.select("origin", "source_size", target.alias("target"))
        rate = new_rate
