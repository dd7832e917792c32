"""Column expressions for token id arrays. All run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label value ignored by the loss function.
IGNORED_LABEL = -100


def truncate_tokens(ids: Column | str, max_length: int) -> Column:
    """Truncate ``ids`` to ``max_length``. Overflow is dropped, not carried into another example."""
    return F.slice(ids, 1, max_length)


def pad_tokens(
    ids: Column | str, length: Column | int, pad_id: int, side: str = "right"
) -> Column:
    """Pad ``ids`` to ``length`` with ``pad_id``. Longer arrays are returned unchanged."""
    padding = F.array_repeat(F.lit(pad_id), length - F.size(ids))
    return F.concat(padding, ids) if side == "left" else F.concat(ids, padding)


def attention_mask(
    ids: Column | str, length: Column | int, side: str = "right"
) -> Column:
    """Build an attention mask with 1 for each of the unpadded ``ids`` and 0 for padding.

    The mask is based on length, so a real EOS token is attended to even if EOS is the pad token.
    """
    return pad_tokens(F.array_repeat(F.lit(1), F.size(ids)), length, 0, side)


def masked_labels(ids: Column | str, pad_id: int) -> Column:
    """Build labels from ``ids``, replacing every ``pad_id`` with ``IGNORED_LABEL``.

    Masking is based on value, so a real EOS token is also ignored if EOS is the pad token.
    """
    masked = F.transform(
        ids, lambda id: F.when(id == pad_id, IGNORED_LABEL).otherwise(id)
    )
    # transform is interpreted per token, so rows with only trailing padding use a codegen path.
    unpadded = F.array_remove(ids, pad_id)
    is_right_padded = ~F.array_contains(F.slice(ids, 1, F.size(unpadded)), pad_id)
    return F.when(
        is_right_padded, pad_tokens(unpadded, F.size(ids), IGNORED_LABEL)
    ).otherwise(masked)


def real_token_count(mask: Column | str) -> Column:
    """Count the non-padding positions in an attention mask."""
    return F.size(F.array_remove(mask, 0))


def target_count(ids: Column | str, pad_id: int) -> Column:
    """Count the prediction targets: all tokens after the first, excluding ``pad_id``."""
    return F.size(F.array_remove(F.slice(ids, 2, F.size(ids)), pad_id))
