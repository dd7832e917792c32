"""Detect and redact credentials using known patterns and token efficiency.

A BPE vocabulary has merges for natural text, so words and identifiers average three or more
characters per token. It has none for random strings, which average fewer than two.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.encoding import BYTE_LEVEL_PATTERN, Encoder, broadcast_encoder
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.vocabulary import installed_path, read_vocabulary_file

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
# Secret kind -> (regex, capture group of the value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        rf"""(?i)({_SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Below this length, token efficiency cannot distinguish random single-case strings from rare words.
MIN_ONE_CASE_CHARS = 20

# Strings that tokenize poorly but are public: UUIDs and subresource-integrity digests.
_UUID_OR_HASH = re.compile(
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|sha(?:1|256|384|512)-.+"
)
_NUMBER = re.compile(
    r"(?i)[+-]?(?:[0-9_]+(?:e[+-]?[0-9]+)?|0x[0-9a-f_]{,20}|0[bo][0-7_]+)[jlu]*"
)
# A part of an identifier or path: a word, a number, a camel-case name, or an MD5 or SHA digest.
_NAME_PART = re.compile(
    r"(?:[a-z]*+|[A-Z]++)\d*+"
    r"|[a-z]*+\d*+(?:[A-Z]++[a-z]{2,}+\d*+)++[A-Z]*+\d*+"
    r"|" + "|".join(f"[0-9a-fA-F]{{{digits}}}" for digits in (32, 40, 56, 64, 96, 128))
)
# A single-case part, which could be either a word or a random key.
_ONE_CASE = re.compile(r"([a-z]++|[A-Z]++)\d*+")
# BPE is slow on very long words, so candidates are encoded in chunks of this length.
_STRETCH = 256

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Serializable scanner holding the encoder and thresholds for the token-efficiency test."""

    encoder: Callable[[], Encoder]
    max_chars_per_token: float
    min_chars: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        ranks_path: str | None = None,
        max_chars_per_token: float = 1.9,
        min_chars: int = 16,
    ) -> SecretScanner:
        """Build a scanner from a ``tiktoken`` rank file, by default the installed 50k vocabulary.

        Only strings of at least ``min_chars`` characters are tested. A lower value finds shorter
        keys but flags more ordinary identifiers.
        """
        prepare_tasks(spark)
        content = read_vocabulary_file(
            spark, ranks_path or installed_path("byte_bpe_50k.tiktoken")
        )
        return cls(
            broadcast_encoder(spark, content, _load_ranks),
            max_chars_per_token,
            min_chars,
        )

    def looks_random(self, candidate: str) -> bool:
        candidate = candidate.rstrip("=")
        if _NUMBER.fullmatch(candidate):
            return False
        parts = re.split(r"[+/_-]", _UUID_OR_HASH.sub("", candidate))
        irregular_chars = sum(
            len(part) for part in parts if not _NAME_PART.fullmatch(part)
        )
        # Tolerate a few irregular characters, as identifiers may contain unusual abbreviations.
        if irregular_chars >= min(self.min_chars, len(candidate) / 2):
            return self._tokenizes_badly(candidate)
        if len(candidate) < MIN_ONE_CASE_CHARS:
            return False
        # Capitals and separators add tokens in identifiers too, so test lowercased letter runs.
        runs = [run[1].lower() for run in map(_ONE_CASE.fullmatch, parts) if run]
        if any(
            len(run) >= MIN_ONE_CASE_CHARS and self._tokenizes_badly(run)
            for run in runs
        ):
            return True
        is_mostly_runs = 2 * sum(map(len, runs)) > len(candidate)
        return (
            is_mostly_runs
            and self._tokenizes_badly(*runs)
            and self._tokenizes_badly(candidate)
        )

    def _tokenizes_badly(self, *strings: str) -> bool:
        encode = self.encoder()
        chunks = (
            s[i : i + _STRETCH] for s in strings for i in range(0, len(s), _STRETCH)
        )
        n_tokens = sum(len(encode(chunk)) for chunk in chunks)
        return sum(map(len, strings)) < self.max_chars_per_token * n_tokens

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the row index, text and sorted spans for each text that contains a secret."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        # A "random" match is only reported if it also fails the token-efficiency test.
        rules = SECRET_PATTERNS | {
            "random": (rf"[A-Za-z0-9+/_-]{{{self.min_chars},}}={{0,2}}", 0, 0)
        }
        # Prefilter with Arrow's regex engine, which is much faster than ``re``.
        hits = np.column_stack(
            [
                pc.match_substring_regex(texts, pattern)
                for pattern, _, _ in rules.values()
            ]
        )
        for row in np.flatnonzero(hits.any(axis=1)):
            text = texts[row].as_py().decode(errors="replace")
            spans = [
                (kind, *match.span())
                for has_match, (kind, (pattern, group, min_len)) in zip(
                    hits[row], rules.items()
                )
                if has_match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[group]) >= min_len
                and (kind != "random" or self.looks_random(match[0]))
            ]
            if spans:
                yield row, text, _drop_nested_spans(
                    sorted(spans, key=lambda span: span[1])
                )


def _load_ranks(content: bytes) -> Encoder:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    """Drop ``random`` spans contained in a span of a known kind."""
    filtered_spans, max_end = [], 0
    for kind, start, end in spans:
        if kind != "random" or end > max_end:
            filtered_spans.append((kind, start, end))
        max_end = max(max_end, end)
    return filtered_spans


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add ``secrets``: an array of ``kind, start, end``, in code points with exclusive ends.

    Each span is a full match of one of ``SECRET_PATTERNS`` or a ``random`` string. Matches of one
    kind are leftmost-first and non-overlapping. Spans are sorted by start, with ties broken by
    kind in the order above.

    Each row is scanned independently and in full, so duplicate rows are preserved and empty input
    gives empty output. Null or empty text has no spans. Other columns pass through, except that an
    existing ``secrets`` column is overwritten.
    """
    scanner = scanner or SecretScanner.load(docs.sparkSession)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        row_spans = {row: spans for row, _, spans in scanner.scan(texts)}
        return pa.array(
            [row_spans.get(row, []) for row in range(len(texts))], pa.list_(span_type)
        )

    return repartition_if_needed(docs).withColumn("secrets", find_spans("text"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``mark``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner = scanner or SecretScanner.load(docs.sparkSession)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text, spans in scanner.scan(texts):
            clean_segments, max_end = [], 0
            for _, start, end in spans:
                if start >= max_end:
                    clean_segments.append(text[max_end:start])
                max_end = max(max_end, end)
            redacted[row] = mark.join([*clean_segments, text[max_end:]])
        return pa.array(redacted, pa.string())

    return repartition_if_needed(docs).withColumn(
        "text", F.coalesce(redact("text"), "text")
    )
