from __future__ import annotations

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lmfeed.llm import columns, minhash, queries
from lmfeed.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from lmfeed.llm.shingles import shingle_sets, sketch
from lmfeed.llm.tasks import prepare_tasks
from tests.helpers import assert_rows, data_dir, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    reference_connected_components,
)


def reference_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_duplicate_clusters(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        passes_size_filter = 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b), 1)
        return passes_size_filter and 7 * len(a & b) >= 3 * (len(a) + len(b))

    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    component_ids = reference_connected_components(shingles, links)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n, _ in rows
    ]


def find_duplicate_clusters(spark, rows):
    return near_duplicate_classes(documents(spark, rows)).drop("text_hash")


def test_shingle_counts_match_reference_for_edge_case_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a b c d e",
        "a b c d e " * 9,
        "É é É é É é É",
        prose(0, 120_000),
    ]
    shingle_counts = [len(shingles) for shingles in shingle_sets(pa.array(texts), 5)]
    assert shingle_counts == [len(reference_shingles(text)) for text in texts]


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = prose("edge", 104).split()
    long_text = prose("long", 60_000)
    chain_words = prose("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One  Two\tthree",
        "one two THREE",
        " ".join(words),
        " ".join(words[:79]),  # Shares 75 of 100 shingles: exactly at the threshold
        " ".join(words[26:]),  # Shares 74 of 100 shingles: just below the threshold
        *(" ".join(chain_words[start : start + 100]) for start in range(200, -1, -10)),
        long_text,
        edited(long_text, 1, 300),
        long_text[:120_000],
    ]
    rows = [*enumerate(texts, -5), (10, texts[15])]
    null_id_rows = [(None, texts[15])]
    assert_rows(
        find_duplicate_clusters(spark, rows + null_id_rows),
        [*reference_duplicate_clusters(rows), (None, 1, None, True)],
    )


def test_oversized_buckets_are_searched_exhaustively(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 16)
    monkeypatch.setattr(minhash, "FANOUT", 3)
    monkeypatch.setattr(columns, "MAX_BROADCAST_NUMBERS", 0)
    original = prose("original", 100)
    shared_passage = prose("passage", 80)
    borderline_texts = [edited(original, n, 3 + n % 3) for n in range(120)]
    prefixed_texts = [f"{prose(n, 8 + n % 25)} {shared_passage}" for n in range(80)]
    rows = list(
        enumerate([*borderline_texts, *prefixed_texts, *[borderline_texts[7]] * 100])
    )
    assert_rows(
        find_duplicate_clusters(spark, rows), reference_duplicate_clusters(rows)
    )


@pytest.mark.parametrize("shared_fillers", [False, True])
def test_templated_pages_produce_few_candidate_pairs(
    spark, monkeypatch, shared_fillers
):
    def make_filler(page: int) -> str:
        """Return unique filler text or, with shared_fillers, two halves each shared with one other page."""
        seeds = (
            (page + half) % 100 if shared_fillers else (page, half) for half in (0, 1)
        )
        return " ".join(prose(seed, 400) for seed in seeds)

    template = prose("template", 3200)
    candidate_counts = []
    original_confirmed = minhash._confirmed
    texts = [f"{template} {make_filler(page)}" for page in range(100)]
    texts += [edited(texts[page], page, 90) for page in range(10)] + [
        template + texts[50][-2500:]
    ]

    def confirmed_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    def blocks_spy(members_df):
        unmatched_counts.append(members_df.filter("stray").count())
        return original_blocks(members_df)

    unmatched_counts = []
    original_blocks = minhash._blocks
    monkeypatch.setattr(minhash, "BLOCK_SETS", 16)
    monkeypatch.setattr(minhash, "_confirmed", confirmed_spy)
    monkeypatch.setattr(minhash, "_blocks", blocks_spy)
    assert_rows(
        find_duplicate_clusters(spark, enumerate(texts)),
        reference_duplicate_clusters(list(enumerate(texts))),
    )
    assert sum(candidate_counts) < 12 * len(texts)
    assert shared_fillers or unmatched_counts[1] < unmatched_counts[0] / 5


def test_polynomial_hash_collisions_are_not_treated_as_duplicates(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba")))]
    assert_rows(
        find_duplicate_clusters(spark, rows), reference_duplicate_clusters(rows)
    )


def test_skewed_candidate_pairs_are_verified_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 4)
    monkeypatch.setattr(columns, "MAX_BROADCAST_NUMBERS", 0)
    prepare_tasks(spark)
    original = prose("original", 200)
    texts = [
        original,
        *(edited(original, n, 1) for n in range(300)),
        prose("other", 200),
    ]
    nodes_df = documents(spark, enumerate(texts)).select(
        F.col("doc_id").alias("node"),
        "text",
        sketch("text", 5, 64)["signature"].alias("signature"),
    )
    pairs_df = spark.range(1, len(texts)).selectExpr("id", "0L")
    confirmed_df = minhash._confirmed(pairs_df, nodes_df, MinHashSettings())
    links = collect_sorted(confirmed_df.select("a", F.spark_partition_id()))
    assert sorted(node for node, _ in links) == list(range(1, 301))
    assert max(Counter(partition_id for _, partition_id in links).values()) < 100


def test_query_matches_brute_force_on_sample_table(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted(
        queries.read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    assert_rows(
        queries.minhash_dedup(spark, input_dir), reference_duplicate_clusters(rows)
    )


def test_keeps_one_document_per_cluster(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected = [(1, text), (1, other_text), (5, None), (6, ""), (None, text)]
    docs_df = documents(
        spark, [*expected, (1, text), (2, text), (3, edited(text, 0, 1))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_min_collisions_increases_with_miss_rate():
    assert (
        MinHashSettings().min_collisions
        == 32
        < MinHashSettings(miss_rate=0.01).min_collisions
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
