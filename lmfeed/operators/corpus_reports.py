"""Corpus reports for choosing a sequence length and a base model.

``corpus`` must have ``example_id``, ``content`` and any columns that a report groups by.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.functions.encoding import encode
from lmfeed.functions.sql import named
from lmfeed.functions.tokens import real_token_count
from lmfeed.operators.examples import measure_examples, tokenize
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.operators.quantiles import approx_quantiles
from lmfeed.operators.sweeps import aggregate_by_candidate, with_candidates
from lmfeed.settings import DEFAULTS
from lmfeed.vocabulary import Vocabulary


def _select_and_repartition_texts(corpus: DataFrame, *columns: str) -> DataFrame:
    return repartition_if_needed(
        corpus.select("example_id", *columns, "content"), "example_id"
    )


def truncation_report(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = DEFAULTS.max_length,
    by: Sequence[str] = ("split", "lang"),
) -> DataFrame:
    """Report, per group, how much text is truncated and how much of the cache is padding."""
    num_special_tokens = (vocabulary.start_id is not None) + vocabulary.append_end
    return (
        measure_examples(
            _select_and_repartition_texts(corpus, *by),
            "content",
            vocabulary,
            max_length,
        )
        .groupBy(*by)
        .agg(
            *named(
                files="count(*)",
                tokens=f"sum(token_count + {num_special_tokens})",
                kept_tokens="sum(real_tokens)",
                pad_slots=f"sum({max_length} - real_tokens)",
                targets="sum(targets)",
                truncated_files=f"count_if(token_count + {num_special_tokens} > {max_length})",
                files_without_target="count_if(targets = 0)",
            )
        )
        .selectExpr("*", "try_divide(kept_tokens, tokens) AS kept_share")
    )


def max_length_sweep(
    corpus: DataFrame, vocabulary: Vocabulary, lengths: Sequence[int] = range(1, 1025)
) -> DataFrame:
    """Count retained, truncated and padding tokens for each candidate sequence length.

    The corpus is encoded once and reduced to a histogram whose size depends only on ``lengths``.
    """
    histogram = (
        tokenize(_select_and_repartition_texts(corpus), "content", vocabulary, keep=0)
        .groupBy(*named(length=f"least(token_count, {max(lengths) + 1})"))
        .agg(*named(files="count(*)", tokens="sum(token_count)"))
    )
    return aggregate_by_candidate(
        with_candidates(histogram, "max_length", lengths),
        "max_length",
        lengths,
        kept_tokens="sum(files * least(length, max_length))",
        lost_tokens="sum(tokens - files * least(length, max_length))",
        pad_slots="sum(files * greatest(max_length - length, 0))",
        truncated_files="sum(if(length > max_length, files, 0))",
    )


def tokenizer_comparison(
    corpus: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    max_length: int = DEFAULTS.max_length,
    by: Sequence[str] = ("lang",),
) -> DataFrame:
    """Count tokens and truncated files per vocabulary and group in a single scan."""
    token_counts = [
        F.struct(
            F.lit(name).alias("vocabulary"),
            encode(corpus.sparkSession, "content", vocabulary, keep=0)[
                "token_count"
            ].alias("n"),
        )
        for name, vocabulary in vocabularies.items()
    ]
    return (
        _select_and_repartition_texts(corpus, *by)
        .select(
            *by,
            F.octet_length("content").alias("bytes"),
            F.array(*token_counts).alias("counts"),
        )
        .select(*by, "bytes", F.inline_outer("counts"))
        .groupBy("vocabulary", *by)
        .agg(
            *named(
                files="count(*)",
                text_bytes="coalesce(sum(bytes), 0)",
                tokens="sum(n)",
                truncated_files=f"count_if(n > {max_length})",
            )
        )
        .selectExpr("*", "try_divide(text_bytes, tokens) AS bytes_per_token")
    )


def token_length_quantiles(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    by: Sequence[str] = ("lang",),
) -> DataFrame:
    """Compute approximate percentiles of the untruncated token count per group."""
    lengths = tokenize(
        _select_and_repartition_texts(corpus, *by), "content", vocabulary, keep=0
    )
    return approx_quantiles(lengths, by, "token_count", percentiles, count_as="files")


def example_totals(examples: DataFrame) -> DataFrame:
    """Return one row of reconciliation totals: examples, non-padding tokens and token ID sum."""
    return examples.select(
        real_token_count("attention_mask").alias("real_tokens"),
        *named(id_sum="aggregate(input_ids, 0L, (total, id) -> total + id)"),
    ).agg(
        *named(
            examples="count(*)",
            real_tokens="coalesce(sum(real_tokens), 0)",
            id_sum="coalesce(sum(id_sum), 0)",
        )
    )
