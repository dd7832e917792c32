"""Convert a table of texts into fixed-length examples for a causal language model.

All transformations are row-wise, so preparing a corpus takes one scan and never drops rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lmfeed.functions.encoding import encode
from lmfeed.functions.sql import array_literal, named, quoted
from lmfeed.functions.tokens import (
    attention_mask,
    masked_labels,
    pad_tokens,
    real_token_count,
    target_count,
    truncate_tokens,
)
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.settings import DEFAULTS, require_positive
from lmfeed.vocabulary import Vocabulary

# Candidate text column names, in order of preference.
TEXT_COLUMNS = ("code", "content")
# Columns that the trainer reads from each example.
TRAINING_COLUMNS = ("input_ids", "attention_mask", "labels")


def is_tokenized(df: DataFrame) -> bool:
    """Return True if the corpus has ``input_ids``, even if it also has a text column."""
    return "input_ids" in df.columns


def choose_text_column(schema: StructType, exclude: Sequence[str] = ()) -> str:
    """Return ``code``, else ``content``, else the first string column. Names are case-sensitive."""
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    for name in (*TEXT_COLUMNS, *string_cols):
        if name in schema.names and name not in exclude:
            return name
    raise ValueError(f"no string column to take the text from among {schema.names}")


def select_text(
    df: DataFrame, id_col: str = "example_id", text_col: str | None = None
) -> DataFrame:
    """Select ``example_id`` and ``text``. The text column is chosen once, not per row."""
    text_col = text_col or choose_text_column(df.schema, exclude=(id_col, "split"))
    for name in (id_col, text_col):
        if name not in df.columns:
            raise ValueError(f"no column {name!r} among {df.columns}")
    if not isinstance(df.schema[text_col].dataType, StringType):
        raise ValueError(f"the text column {text_col!r} does not hold strings")
    # Select by position: Spark is case-insensitive, so "code" and "Code" would be ambiguous.
    by_position = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return by_position.selectExpr(
        f"_{df.columns.index(id_col)} AS example_id",
        f"_{df.columns.index(text_col)} AS text",
    )


def tokenize(
    df: DataFrame,
    text_col: str,
    vocabulary: Vocabulary,
    keep: int | None = None,
    batch_size: int = DEFAULTS.encode_batch_size,
) -> DataFrame:
    """Replace the text column with its full encoding, ``token_ids``, and ``token_count``.

    If ``keep`` is set, ``token_ids`` is truncated to that length, but ``token_count`` is still the
    full count. ``batch_size`` limits how many texts are encoded at once and does not affect output.
    """
    encoded = encode(df.sparkSession, quoted(text_col), vocabulary, keep, batch_size)
    other_cols = [quoted(name) for name in df.columns if name != text_col]
    return df.select(*other_cols, encoded.alias("_encoded")).select(
        *other_cols, "_encoded.*"
    )


def tokenize_and_truncate(
    df: DataFrame,
    text_col: str,
    vocabulary: Vocabulary,
    max_length: int,
    batch_size: int = DEFAULTS.encode_batch_size,
) -> DataFrame:
    """Like ``tokenize``, but truncate ``token_ids`` to ``max_length`` without padding.

    The vocabulary's start and end tokens count towards the length and are preserved on truncation.
    """
    require_positive(max_length=max_length)
    prefix_ids = [] if vocabulary.start_id is None else [vocabulary.start_id]
    suffix_ids = [vocabulary.end_id] if vocabulary.append_end else []
    max_text_tokens = max(max_length - len(prefix_ids) - len(suffix_ids), 0)
    encoded = tokenize(df, text_col, vocabulary, max_text_tokens, batch_size)
    if not prefix_ids and not suffix_ids:
        return encoded
    with_special_tokens = F.expr(
        f"concat({array_literal(prefix_ids)}, token_ids, {array_literal(suffix_ids)})"
    )
    return encoded.withColumn(
        "token_ids", truncate_tokens(with_special_tokens, max_length)
    )


def encode_examples(
    df: DataFrame,
    text_col: str,
    vocabulary: Vocabulary,
    max_length: int = DEFAULTS.max_length,
    batch_size: int = DEFAULTS.encode_batch_size,
) -> DataFrame:
    """Replace the text with ``input_ids``, ``attention_mask`` and ``labels`` of ``max_length``."""
    truncated = tokenize_and_truncate(
        df, text_col, vocabulary, max_length, batch_size
    ).drop("token_count")
    return copy_labels(pad_examples(truncated, vocabulary, max_length))


def pad_examples(df: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Replace ``token_ids`` with ``input_ids`` and ``attention_mask`` padded to ``max_length``."""
    side = vocabulary.padding_side
    padded_cols = {
        "input_ids": pad_tokens("token_ids", max_length, vocabulary.fill_id, side),
        "attention_mask": attention_mask("token_ids", max_length, side),
    }
    return df.withColumns(padded_cols).drop("token_ids")


def strip_padding(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Undo ``pad_examples`` for the same vocabulary, returning ``example_id`` and ``token_ids``."""
    unpadded_length = real_token_count("attention_mask")
    start = (
        F.size("input_ids") - unpadded_length + 1
        if vocabulary.padding_side == "left"
        else 1
    )
    return examples.select(
        "example_id", F.slice("input_ids", start, unpadded_length).alias("token_ids")
    )


def measure_examples(
    df: DataFrame,
    text_col: str,
    vocabulary: Vocabulary,
    max_length: int = DEFAULTS.max_length,
) -> DataFrame:
    """Replace the text with ``token_count`` and post-truncation ``real_tokens`` and ``targets``."""
    count_cols = {
        "real_tokens": F.size("token_ids"),
        "targets": target_count("token_ids", vocabulary.fill_id),
    }
    return (
        tokenize_and_truncate(df, text_col, vocabulary, max_length)
        .withColumns(count_cols)
        .drop("token_ids")
    )


def copy_labels(examples: DataFrame) -> DataFrame:
    """Copy ``input_ids`` to ``labels``, unshifted and unmasked, as stored in the token cache."""
    return examples.withColumn("labels", F.col("input_ids"))


def mask_labels(examples: DataFrame, pad_id: int) -> DataFrame:
    """Rebuild ``labels`` from ``input_ids``, masking every ``pad_id`` as in training batches."""
    return examples.withColumn("labels", masked_labels("input_ids", pad_id))


def training_columns(df: DataFrame, id_col: str = "example_id") -> DataFrame:
    """Select ``example_id`` and the training columns; raise ValueError listing any missing ones."""
    missing = [name for name in (id_col, *TRAINING_COLUMNS) if name not in df.columns]
    if missing:
        raise ValueError(f"the tokenized corpus lacks {', '.join(missing)}")
    cast_exprs = {name: f"cast({name} AS array<int>)" for name in TRAINING_COLUMNS}
    return df.select(*named(example_id=quoted(id_col), **cast_exprs))


def ensure_tokenized(
    df: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = DEFAULTS.max_length,
    id_col: str = "example_id",
    text_col: str | None = None,
    batch_size: int = DEFAULTS.encode_batch_size,
) -> DataFrame:
    """Build examples from any corpus. Pretokenized input is not truncated, padded or masked."""
    if is_tokenized(df):
        return training_columns(df, id_col)
    texts = repartition_if_needed(select_text(df, id_col, text_col), "example_id")
    return encode_examples(texts, "text", vocabulary, max_length, batch_size)


def next_token_targets(
    examples: DataFrame, pad_id: int, ids_col: str = "input_ids", history: int = 0
) -> DataFrame:
    """Return one row per next-token prediction target; ``pad_id`` is never a target.

    ``input_id`` is the token at ``position`` and ``target_id`` the next one. ``history`` adds
    ``back_1``, ``back_2``, ...: the tokens before ``input_id``, or -1 before the example's start.
    """
    targets_expr = (
        f"posexplode(slice({ids_col}, 2, size({ids_col}))) AS (position, target_id)"
    )
    history_exprs = {
        f"back_{n}": f"coalesce(get({ids_col}, position - {n}), -1)"
        for n in range(1, history + 1)
    }
    return (
        examples.selectExpr("example_id", ids_col, targets_expr)
        .filter(f"target_id != {pad_id}")
        .select(
            "example_id",
            "position",
            *named(
                input_id=f"{ids_col}[position]", target_id="target_id", **history_exprs
            ),
        )
    )


def text_targets(
    corpus: DataFrame, vocabulary: Vocabulary, max_length: int = DEFAULTS.max_length
) -> DataFrame:
    """Compute ``next_token_targets`` for a text corpus without padding the examples first."""
    truncated = tokenize_and_truncate(
        repartition_if_needed(select_text(corpus), "example_id"),
        "text",
        vocabulary,
        max_length,
    )
    return next_token_targets(truncated, vocabulary.fill_id, ids_col="token_ids")
