"""Column and DataFrame helpers shared by the curation operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Size limit for ``broadcast_if_small``, in values (rows times columns): 8 MB of data.
MAX_BROADCAST_NUMBERS = 1_000_000


def words(text: Column | str) -> Column:
    """Split text into an array of words. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / (1 << 53)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized numeric DataFrame and add a broadcast hint if it is small enough.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skew.
    """
    is_small = df.count() * len(df.columns) <= MAX_BROADCAST_NUMBERS
    return F.broadcast(df) if is_small else df
