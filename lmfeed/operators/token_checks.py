"""Validation of pre-tokenized corpora, which bypass truncation and padding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lmfeed.functions.sql import has_null, named
from lmfeed.functions.tokens import IGNORED_LABEL, masked_labels, target_count
from lmfeed.operators.examples import TRAINING_COLUMNS

_ARRAY_SIZES = ", ".join(f"array_size({name})" for name in TRAINING_COLUMNS)
_LENGTHS_DIFFER = f"least({_ARRAY_SIZES}) < greatest({_ARRAY_SIZES})"


def _any_out_of_range(array_sql: str, max_value: int) -> str:
    """Build a predicate for a non-null array with a null or a value outside 0 to ``max_value``."""
    out_of_range = f"array_min({array_sql}) < 0 OR array_max({array_sql}) > {max_value}"
    return f"{array_sql} IS NOT NULL AND ({out_of_range} OR {has_null(array_sql)})"


def with_validation_errors(
    df: DataFrame, vocabulary_size: int, context_length: int
) -> DataFrame:
    """Add ``problems``, an array of errors that would break training, empty for valid rows."""
    checks = {
        "missing_array": " OR ".join(f"{name} IS NULL" for name in TRAINING_COLUMNS),
        "length_mismatch": _LENGTHS_DIFFER,
        "empty": "array_size(input_ids) = 0",
        "too_long": f"array_size(input_ids) > {context_length}",
        "bad_id": _any_out_of_range("input_ids", vocabulary_size - 1),
        "bad_mask": _any_out_of_range("attention_mask", 1),
        "bad_label": _any_out_of_range(
            f"array_remove(labels, {IGNORED_LABEL})", vocabulary_size - 1
        ),
    }
    errors_sql = ", ".join(
        f"if({condition}, array('{name}'), array())"
        for name, condition in checks.items()
    )
    return df.selectExpr("*", f"concat({errors_sql}) AS problems")


def with_collation_error(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a row cannot be collated into a batch, or null if it can.

    Supplied labels are not checked, since collation rebuilds them.
    """
    reason_sql = f"""CASE
        WHEN input_ids IS NULL OR attention_mask IS NULL THEN 'missing_array'
        WHEN size(input_ids) != size(attention_mask) THEN 'length_mismatch'
        WHEN {has_null("input_ids")} OR {has_null("attention_mask")} THEN 'null_element'
    END"""
    return df.selectExpr("*", f"{reason_sql} AS reason")


def label_masking_audit(
    df: DataFrame, pad_id: int, group_cols: Sequence[str] = ("origin",)
) -> DataFrame:
    """Report, per group, how rebuilding labels by masking ``pad_id`` changes the supplied labels.

    Real EOS tokens that share the pad id stop being targets, and any masking supplied by the
    corpus, such as prompt masking, is lost. Rows with missing arrays, mismatched lengths or null
    elements are counted but excluded from the other metrics.
    """
    skip_condition = " OR ".join([*map(has_null, TRAINING_COLUMNS), _LENGTHS_DIFFER])

    def count_positions(condition: str) -> str:
        return f"size(filter(input_ids, (id, i) -> {condition}))"

    metrics = {
        "positions": "size(input_ids)",
        "real_ends_masked": count_positions(
            f"id = {pad_id} AND get(attention_mask, i) = 1"
        ),
        "masks_discarded": count_positions(
            f"get(labels, i) = {IGNORED_LABEL} AND id NOT IN ({pad_id}, {IGNORED_LABEL})"
        ),
        "examples_changed": "int(rebuilt != labels)",
        "examples_without_target": "int(targets = 0)",
    }
    return (
        df.withColumn("rebuilt", masked_labels("input_ids", pad_id))
        .select(
            "*",
            target_count("rebuilt", IGNORED_LABEL).alias("targets"),
            *named(skip=skip_condition),
        )
        .groupBy(*group_cols)
        .agg(
            *named(examples="count(*)", skipped="count_if(skip)"),
            *named(
                **{name: f"sum(if(skip, 0, {expr}))" for name, expr in metrics.items()}
            ),
        )
    )
