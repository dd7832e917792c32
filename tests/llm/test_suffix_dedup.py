from __future__ import annotations

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lmfeed.llm import queries
from lmfeed.llm.arrays import true_runs
from lmfeed.llm.suffix_dedup import (
    PREFIX_BYTES,
    _search_buckets,
    remove_repeated_passages,
)
from lmfeed.llm.suffix_sort import sort_strings
from lmfeed.llm.tasks import prepare_tasks
from tests.helpers import assert_rows, data_dir, make_df, physical_plan, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edited, prose


def reference_suffix_dedup(rows: list[tuple], length: int = 200) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]

    hash_counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                is_duplicate[start : start + length] = True
        runs = [
            {"start": int(start), "end": int(end)}
            for start, end in zip(*true_runs(is_duplicate))
        ]
        results.append(
            (
                doc_id,
                len(text),
                runs,
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


@given(
    st.lists(st.text("\x00ab", max_size=20).map(str.encode), min_size=1, max_size=40)
)
def test_multikey_quicksort_sorts_and_finds_common_prefixes(strings):
    lengths = np.array(list(map(len, strings)))
    order, prefix_lengths = sort_strings(
        np.frombuffer(b"".join(strings), np.uint8), lengths
    )
    sorted_strings = [strings[index] for index in order]
    assert sorted_strings == sorted(strings)
    for previous, current, prefix_length in zip(
        [b"", *sorted_strings], sorted_strings, prefix_lengths
    ):
        assert prefix_length == max(
            n for n in range(len(previous) + 1) if previous[:n] == current[:n]
        )


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = prose("passage", 100)
    long_text = prose("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{n}{passage[:199]}{n}" for n in (1, 2)),
        *(f"{n}{passage[200:400]}{n}" for n in (3, 4)),
        *(f"{delimiter}{prose('accent', 60, 'éü漢')}{delimiter}" for delimiter in "éè"),
        "a" * 200,
        "b" * 201,
        "\x00" * 150_000,
        f"{prose(1, 30)}{'tick tock ' * 9000}{prose(2, 30)}",
        *[prose("half", 20)[:100]] * 4,
        long_text + long_text[70_000:70_300],
        long_text[65_400:65_700] + long_text[:250] + "!",
    ]
    rows = [
        *enumerate(texts),
        (None, prose(3, 80)),
        (None, prose(4, 80)),
        (0, prose(5, 80)),
    ]
    rows += [(99, prose(6, 80))] * 2
    assert_rows(
        remove_repeated_passages(documents(spark, rows)), reference_suffix_dedup(rows)
    )


@pytest.mark.parametrize("length", [48, 90, 200])
def test_frequent_passages_are_compared_across_buckets(spark, as_if_large, length):
    rng = Random(length)
    original = prose("original", 150)
    blocks = [prose(n, size, "ab\x00") for n, size in enumerate([3, 9, 12, 15, 20, 45])]
    blocks += ["ab" * 40, " " * 70]
    texts = ["".join(rng.choices(blocks, k=rng.randint(1, 9))) for _ in range(200)]
    texts += [edited(original, n, 3) for n in range(60)]
    texts += [f"{prose(n, 40)}{blocks[5]}{prose(-n, 40)}" for n in range(1, 400)]
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(documents(spark, rows), length)
    assert_rows(result_df, reference_suffix_dedup(rows, length))


def test_retried_task_output_is_independent_of_input_order(spark):
    prepare_tasks(spark)
    prefix = b"x" * PREFIX_BYTES
    tails = [b"%02d" % (n // 3) for n in range(60)]
    rows = [(n, 0, 0, 0, b"", prefix + tail) for n, tail in enumerate(tails)]
    schema = (
        "doc bigint, variant bigint, at int, run int, context binary, suffix binary"
    )
    first, second = (
        collect_sorted(
            _search_buckets(
                make_df(spark, schema, input_rows).coalesce(1), PREFIX_BYTES + 2
            )
        )
        for input_rows in (rows, Random(0).sample(rows, len(rows)))
    )
    assert first and first == second


def test_query_matches_brute_force_and_reuses_shuffle(spark):
    input_dir = data_dir("sf0.001")
    rows = collect_sorted(
        queries.read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(runs),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, runs, deduplicated in reference_suffix_dedup(rows)
    ]
    result_df = queries.suffix_dedup(spark, input_dir)
    assert_rows(result_df, expected)
    assert "ReusedExchange" in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_passages(documents(spark, []))) == []
