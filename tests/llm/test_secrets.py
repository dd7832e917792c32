"""Tests for secret detection and redaction. All credentials in this module are fake."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from random import Random

import pytest

from lmfeed.llm import queries
from lmfeed.llm.secrets import SecretScanner, find_secrets, redact_secrets
from tests.helpers import assert_rows, data_dir, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_ENTROPY_TOKEN = "q7Zk2VxW9pLr4TnB8yGd3HsJ"


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def test_known_secret_types_match_regex_reference(spark):
    parts = [
        "token",
        "API_KEY",
        "toKen=",
        "toKen",
        "=",
        " : '",
        "short",
        "long-value",
        "é😀",
    ]
    parts += ["AKIA", "MADEUP012345", "0123456789abcdef", " ", "\n"]
    rng = Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "word " * 300_000 + "passwd=not-a-real-one"]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    secrets_df = find_secrets(documents(spark, rows))
    expected = [
        (
            n,
            [
                dict(zip(("kind", "start", "end"), span))
                for span in reference_spans(text)
            ],
        )
        for n, text in rows
    ]
    assert_rows(
        secrets_df.selectExpr("doc_id", "filter(secrets, s -> s.kind != 'random')"),
        expected,
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_strings(spark, alphabet):
    scanner = SecretScanner.load(spark)
    rng = Random(0)
    detected = [
        scanner.looks_random("".join(rng.choices(alphabet, k=32))) for _ in range(500)
    ]
    assert sum(detected) >= 0.95 * len(detected)


def test_minimum_candidate_length_is_configurable(spark):
    rng = Random(0)
    alphabet = string.ascii_letters + string.digits
    docs = documents(
        spark, [(n, "".join(rng.choices(alphabet, k=n))) for n in [12, 16] * 300]
    )
    for scanner, lengths in (
        (None, [16]),
        (SecretScanner.load(spark, min_chars=12), [12, 16]),
    ):
        counts_df = (
            find_secrets(docs, scanner)
            .filter("size(secrets) > 0")
            .groupBy("doc_id")
            .count()
        )
        assert_rows(
            counts_df.selectExpr("doc_id", "count >= 270"), [(n, True) for n in lengths]
        )


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("groups", [1, 4, 8])
def test_detects_single_case_random_keys(spark, alphabet, groups):
    scanner = SecretScanner.load(spark)
    rng = Random(0)
    keys = [
        "-".join("".join(rng.choices(alphabet, k=32 // groups)) for _ in range(groups))
        for _ in range(500)
    ]
    assert sum(map(scanner.looks_random, keys)) >= 0.95 * len(keys)


def test_redacts_single_case_keys_and_preserves_identifiers(spark):
    key = "qzkvxwplrtnbygdhsjfmqcxzvkwjhgpb"  # Fake key for testing.
    identifiers = "PTHREAD_MUTEX_RECURSIVE_NP state-of-the-art-and-up-to-date v1/2024-01-02_10-20-30"
    docs = documents(
        spark, [(1, f"{key} {key.upper()} production/service/{key} {identifiers}")]
    )
    assert_rows(
        redact_secrets(docs, mark="#").select("text"), [(f"# # # {identifiers}",)]
    )


def test_digests_and_identifiers_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"public")
    non_secrets = [
        digest.hexdigest().upper(),
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        f"orders/{uuid.UUID(bytes=digest.digest()[:16])}/items",
        "AbstractSingletonProxyFactoryBean",
        "parseHTTP2ResponseHeadersV2",
        "MAX_UTF8_BUF_SZ_X86_64",
        "usr/lib/x86_64-linux-gnu/libz",
        "PyCF_DONT_IMPLY_DEDENT",
        "TAKEN_FROM_ARGUMENT4U",
        "12137_94301_58659_5867e+4",
        "0x9E3779B97F4A7C15ULL",
        "donaudampfschifffahrtsgesellschaft",
    ]
    assert list(filter(SecretScanner.load(spark).looks_random, non_secrets)) == []


def test_reports_random_string_unless_covered_by_known_secret_type(spark):
    secrets_df = find_secrets(
        documents(
            spark, [(1, f"é {HIGH_ENTROPY_TOKEN}."), (2, f"token={HIGH_ENTROPY_TOKEN}")]
        )
    )
    expected = [(1, "random", 2, 26), (2, "assign", 0, 30)]
    assert_rows(secrets_df.selectExpr("doc_id", "inline(secrets)"), expected)


def test_redaction_merges_overlaps_and_preserves_clean_text(spark):
    secret_row = (-1, f"é secret: {'ab12' * 10} and {HIGH_ENTROPY_TOKEN}")
    docs = documents(spark, [secret_row, *enumerate(EDGE_CASE_TEXTS)])
    redacted_df = redact_secrets(docs, mark="#")
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(-1, "é # and #"), *enumerate(EDGE_CASE_TEXTS)],
    )


def test_sample_table_has_no_false_positives(spark):
    input_dir, expected = data_dir("sf0.01"), []
    for doc_id, text, *_ in collect_sorted(
        queries.read_table(spark, input_dir, "documents")
    ):
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        counts = map(serialized.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.secret_scan(spark, input_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(redact_secrets(find_secrets(documents(spark, [])))) == []
