"""Estimate a corpus's token count from a sample, without the cost of tokenizing all of it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row

from lmfeed.functions.sql import named
from lmfeed.operators.examples import tokenize
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import materialize
from lmfeed.settings import DEFAULTS
from lmfeed.vocabulary import Vocabulary

# Files are bucketed by log2 of their size, which gives at most 31 strata.
_STRATUM = "cast(log2(bytes) AS int)"
# Minimum target sample size per stratum, so that every stratum is represented.
_MIN_PER_STRATUM = 20


def estimate_tokens(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = DEFAULTS.max_length,
    sample_fraction: float = 0.05,
    min_sample_size: int = 2000,
) -> DataFrame:
    """Return one row with exact ``files`` and ``text_bytes``, and estimated token counts.

    Tokens are estimated both before and after truncation. At most ``sample_fraction`` of the files
    are tokenized, or ``min_sample_size`` files if that is more. Sampling uses a hash of
    ``example_id``, so the estimate is deterministic. File sizes are heavy-tailed, so the sample is
    stratified by size, and each stratum's tokens per byte are scaled to its exact byte count.
    """
    stratified_df = corpus.selectExpr(
        "example_id", "content", "octet_length(content) AS bytes"
    ).selectExpr("*", f"{_STRATUM} AS stratum")
    stratum_stats = (
        stratified_df.groupBy("stratum")
        .agg(*named(files="count(*)", bytes="sum(bytes)"))
        .collect()
    )
    total_files = sum(row.files for row in stratum_stats)
    strata = [row for row in stratum_stats if row.stratum is not None]
    sample_budget = max(min_sample_size, math.ceil(total_files * sample_fraction))

    # Hash sampling gives an approximate sample size, so check the count before tokenizing.
    rates = _sampling_rates(strata, sample_budget)
    while (
        sample_df := _stratified_sample(stratified_df, rates)
    ).count() > sample_budget:
        rates = {stratum: rate * 0.9 for stratum, rate in rates.items()}

    stratum_files = _stratum_lookup_sql({row.stratum: row.files for row in strata})
    stratum_bytes = _stratum_lookup_sql({row.stratum: row.bytes for row in strata})
    kept_tokens_sql = f"sum(least(token_count, {max_length}))"
    estimates_df = (
        tokenize(
            repartition_if_needed(sample_df, "example_id"),
            "content",
            vocabulary,
            keep=0,
        )
        .groupBy("stratum")
        .agg(
            *named(
                encoded="count(*)",
                tokens=f"sum(token_count) * {stratum_bytes} / sum(bytes)",
                # After truncation, tokens scale with bytes for short files, file count for long.
                kept=f"""{kept_tokens_sql} * if(
                    avg(token_count) < {max_length}, {stratum_bytes} / sum(bytes), {stratum_files} / count(*)
                )""",
            )
        )
    )
    return estimates_df.agg(
        *named(
            files=f"{total_files}L",
            text_bytes=f"{sum(row.bytes for row in strata)}L",
            encoded_files="coalesce(sum(encoded), 0)",
            est_tokens="bigint(rint(coalesce(sum(tokens), 0)))",
            est_kept_tokens="bigint(rint(coalesce(sum(kept), 0)))",
        )
    )


def _sampling_rates(strata: list[Row], sample_budget: int) -> dict[int, float]:
    """Return the sampling rate for each stratum.

    Beyond the per-stratum minimum, half the budget is allocated by file count, which drives the
    token count after truncation, and half by bytes.
    """
    total_files = sum(row.files for row in strata)
    total_bytes = sum(row.bytes for row in strata)
    if total_files <= sample_budget:
        return {row.stratum: 1.0 for row in strata}
    remaining_budget = max(0.9 * sample_budget - _MIN_PER_STRATUM * len(strata), 0)
    rates = {}
    for row in strata:
        target_files = (
            _MIN_PER_STRATUM
            + remaining_budget * (row.files / total_files + row.bytes / total_bytes) / 2
        )
        rates[row.stratum] = min(target_files / row.files, 1.0)
    return rates


def _stratum_lookup_sql(values: dict[int, float]) -> str:
    """Build a SQL expression that looks up a row's stratum in ``values``."""
    literals = ", ".join(f"{values.get(stratum, 0)}D" for stratum in range(32))
    return f"get(array({literals}), stratum)"


def _stratified_sample(df: DataFrame, rates: dict[int, float]) -> DataFrame:
    uniform_hash_sql = f"pmod(xxhash64(example_id), {1 << 40}) / {1 << 40}"
    return materialize(df.filter(f"{uniform_hash_sql} < {_stratum_lookup_sql(rates)}"))
