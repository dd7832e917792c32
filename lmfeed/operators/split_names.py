"""Infer each file's dataset split from its path, and flag ambiguous files.

Guessing could drop training data or leak test data into training, so every file gets a ``status``:

- ``named``: its path matches exactly one split, or exactly one is declared for it.
- ``default``: no path in its dataset matches a split, so it defaults to ``train``.
- ``conflict``: it matches multiple splits.
- ``unassigned``: it matches no split, although other files in its dataset do.
- ``undeclared``: its dataset declares the files of each split, and it is not among them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.operators.partitioning import join_lookup, hash_salt

# Path keywords that identify each standard split.
SPLIT_KEYWORDS = {
    "train": ("train", "training"),
    "validation": ("validation", "valid", "val", "dev"),
    "test": ("test", "testing", "eval", "evaluation"),
}
KEYWORD_TO_SPLIT = {
    keyword: split for split, keywords in SPLIT_KEYWORDS.items() for keyword in keywords
}
SPLIT_KEYWORD_PATTERN = f"(?i:{'|'.join(KEYWORD_TO_SPLIT)})"
# A dataset is not loaded if any of its files has one of these statuses.
UNRESOLVED_STATUSES = ("conflict", "unassigned")

# Regex equivalents of the glob wildcards.
_GLOB_TO_REGEX = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def build_split_manifest(listing: DataFrame) -> DataFrame:
    """Add ``split`` and ``status`` to a file listing with ``dataset`` and ``path`` columns.

    All rows are kept, including duplicate paths. A null dataset forms its own group, and a null
    path matches no split. ``split`` is null for ``conflict`` and ``unassigned`` files.
    """
    inferred = listing.withColumns(
        {
            "_splits": infer_splits_from_keywords(F.col("path")),
            "_dataset": F.struct("dataset"),
        }
    )
    datasets = inferred.groupBy("_dataset").agg(
        F.bool_or(F.size("_splits") > 0).alias("_any")
    )
    joined = join_lookup(
        inferred, datasets, ["_dataset"], hash_salt(listing.sparkSession, "path")
    )
    fallback = F.when(F.col("_any"), "unassigned").otherwise("default")
    return with_split_status(joined, F.col("_splits"), fallback).drop(
        "_splits", "_dataset", "_any"
    )


def infer_splits_from_keywords(path: Column) -> Column:
    """Return the distinct splits identified by keywords at any depth of ``path``.

    A token is a sequence of ASCII letters, digits and underscores. Case and trailing digits are
    ignored. A keyword with an underscore suffix, such as ``train_extra``, is a split of its own.
    """
    pattern = rf"(?<!\w){SPLIT_KEYWORD_PATTERN}(?:_\w*|[0-9]*)(?!\w)"
    keyword_map = F.expr(
        f"map({', '.join(f'{k!r}, {v!r}' for k, v in KEYWORD_TO_SPLIT.items())})"
    )

    def resolve_split(token: Column) -> Column:
        normalized = F.lower(F.regexp_replace(token, "[0-9]+$", ""))
        return F.coalesce(keyword_map[normalized], normalized)

    tokens = F.regexp_extract_all(F.coalesce(path, F.lit("")), F.lit(pattern), 0)
    return F.array_distinct(F.transform(tokens, resolve_split))


def match_declared_splits(
    path: Column, patterns: Mapping[str, Sequence[str]]
) -> Column:
    """Return the splits with a glob pattern that matches ``path``."""
    matches = (
        F.when(matches_any_glob(path, globs), F.lit(split))
        for split, globs in patterns.items()
    )
    return F.array_compact(F.array(*matches).cast("array<string>"))


def matches_any_glob(path: Column, patterns: Sequence[str]) -> Column:
    """Return whether ``path`` matches any of the glob ``patterns``.

    ``*``, ``?`` and ``[a-z]`` match within one path segment, while ``**`` matches recursively.
    """
    alternatives = "|".join(
        _glob_to_regex(pattern.removeprefix("./")) for pattern in patterns
    )
    return path.rlike(rf"(?s)\A(?:{alternatives})\z")


def with_split_status(
    listing: DataFrame, splits: Column, fallback: Column
) -> DataFrame:
    """Add ``split`` and ``status``, using ``fallback`` as the status when ``splits`` is empty."""
    num_splits = F.size("_found")
    status = (
        F.when(num_splits == 1, "named")
        .when(num_splits > 1, "conflict")
        .otherwise(fallback)
    )
    split = F.when(num_splits == 1, F.get("_found", 0)).when(
        status == "default", "train"
    )
    with_splits = listing.withColumn("_found", splits)
    return with_splits.withColumns({"split": split, "status": status}).drop("_found")


def _glob_to_regex(pattern: str) -> str:
    def translate(match: re.Match) -> str:
        token = match[0]
        if len(token) > 2 and token[0] == "[":
            char_class = re.sub(r"[\\\[&]", r"\\\g<0>", token[1:-1])
            return f"(?!/)[{re.sub('^!', '^', char_class)}]"
        if len(token) > 2 and token[0] == "{":
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        return _GLOB_TO_REGEX.get(token) or re.escape(token)

    return re.sub(r"(?s)\*\*/?|\[[^]/]+]|\{[^{}]*,[^{}]*}|.", translate, pattern)
