"""Synthetic texts and pure-Python reference implementations shared by the curation tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00 \x00\x00",
    "é É \U0001f600  İ",
    "12 34",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """kept score secrets digest node size row_hash stream copy bytes doc tree strength
    lang_pred origin text_hash n_words component""".split()
)


def prose(seed: object, num_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    return add_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
