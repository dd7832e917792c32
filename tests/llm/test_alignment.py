from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, batched, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from lmfeed.functions.encoding import byte_alphabet
from lmfeed.llm import alignment, chunk_memory
from lmfeed.llm.alignment import (
    ALIGNMENT_FIELDS,
    align_tokens,
    link_counts,
    summarize_alignments,
)
from lmfeed.llm.queries import read_table, token_alignment
from lmfeed.llm.spelling import ByteTokenizer, encode_with_both
from lmfeed.vocabulary import Vocabulary
from tests.helpers import assert_rows, data_dir, collect_sorted, tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "Unbelievably  long words,\n\n\tindented!",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "a piece mark ▁ comes back as a space",
    "中文 and 😀 fall apart into bytes",
    *(prose(seed, 300) for seed in range(8)),
]


@cache
def libraries() -> tuple:
    bpe_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, sentencepiece.SentencePieceProcessor(
        tokenizer_path("piece_bpe_32k.model")
    )


def reference_alignment(text: str | None) -> dict[str, list[int]]:
    """Compute the expected alignment by mapping each byte to its token in both tokenizations."""
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    a = [
        bytes(map(byte_alphabet().get, tokenizer_a.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or {b"".join(a), b"".join(b)} != {f" {text}".encode()}:
        return dict.fromkeys(ALIGNMENT_FIELDS, [])
    byte_to_token = (
        [i for i, token in enumerate(side) for _ in token] for side in (a, b)
    )
    links = sorted(set(zip(*byte_to_token)))
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, s)), 1)} for s in (a, b)
    )
    groups = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
    return dict(
        zip(ALIGNMENT_FIELDS, map(list, (a_ids, b_ids, *zip(*links), *zip(*groups))))
    )


def reference_token_pairs(aligned: dict) -> list[tuple[int, int]]:
    links = zip(aligned["link_a"], aligned["link_b"])
    return [(aligned["a_ids"][a], aligned["b_ids"][b]) for a, b in links]


def reference_pair_counts(
    alignments: list[dict],
) -> dict[tuple[int, int], tuple[int, bool]]:
    counts = Counter(
        pair for aligned in alignments for pair in reference_token_pairs(aligned)
    )
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_summaries(rows: list[tuple]) -> list[tuple]:
    alignments = [reference_alignment(text) for _, text in rows]
    summaries = []
    counts = reference_pair_counts(alignments)
    for (doc_id, _), aligned in zip(rows, alignments):
        sides = (
            [
                ",".join(map(str, aligned[f"{side}_ids"][start:end]))
                for start, end in pairwise([0, *aligned[f"group_{side}"]])
            ]
            for side in "ab"
        )
        groups = ";".join(map("|".join, zip(*sides)))
        pair_stats = [counts[pair] for pair in reference_token_pairs(aligned)]
        sizes = (len(aligned[name]) for name in ("a_ids", "b_ids", "group_a", "link_a"))
        totals = (sum(entry[n] for entry in pair_stats) for n in (1, 0))
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        summaries.append((doc_id, *sizes, *totals, digest))
    return summaries


def align_documents(docs):
    return align_tokens(
        docs, Vocabulary.named("byte_bpe_50k"), Vocabulary.named("piece_bpe_32k")
    )


def test_links_and_groups_match_byte_level_reference(spark):
    texts = [*TEXTS, prose("long", 60_000), *TEXTS]
    actual = align_documents(documents(spark, enumerate(texts)).coalesce(1)).select(
        "doc_id", "alignment.*"
    )
    expected = [
        (doc_id, *reference_alignment(text).values())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(actual, expected)
    assert [row[0] for row in expected[: len(TEXTS)] if not row[1]] == [0, 1, 10]


def test_chunked_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(chunk_memory, "REMEMBERED_BYTES", 50_000)
    fragments = [*" \n\u00a0\u3000àa7.😀▁", "  ", "'s", " the"]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    tokenizer_pair = tuple(
        ByteTokenizer(Path(tokenizer_path(name)).read_bytes()) for name in names
    )
    actual = [
        encode_with_both(pa.array(batch), tokenizer_pair).to_pylist()
        for batch in batched(texts, 5000)
    ]
    expected = (list(reference_alignment(text).values())[:2] for text in texts)
    assert [list(row.values()) for rows in actual for row in rows] == list(expected)


def test_trailing_space_is_encoded_as_separate_token():
    tokenizer = ByteTokenizer(Path(tokenizer_path("piece_bpe_32k.model")).read_bytes())
    assert tokenizer.spell([b" "]).to_pylist() == [
        reference_alignment("word ")["b_ids"][-1:]
    ]


def test_swapping_vocabularies_swaps_alignment_sides(spark, vocabulary):
    docs = documents(spark, [(1, TEXTS[8])])
    expected = reference_alignment(TEXTS[8])
    swapped = (
        align_tokens(docs, Vocabulary.named("piece_bpe_32k"), vocabulary)
        .first()
        .alignment
    )
    assert (swapped.link_a, swapped.group_b) == (
        expected["link_b"],
        expected["group_a"],
    )


def test_link_counts_flag_all_pairs_tied_for_best(spark):
    counts = reference_pair_counts([reference_alignment(text) for text in TEXTS * 2])
    assert (
        max(Counter(b for (_, b), (_, is_best) in counts.items() if is_best).values())
        > 1
    )
    actual = link_counts(align_documents(documents(spark, enumerate(TEXTS * 2))))
    assert_rows(actual, [(*pair, *entry) for pair, entry in counts.items()])


@pytest.mark.parametrize("broadcast_pairs", [1 << 20, 200, 0])
def test_summaries_are_independent_of_broadcast_limit(
    spark, monkeypatch, as_if_large, broadcast_pairs
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    rows = [*enumerate(TEXTS), (8, TEXTS[8]), (8, "the same id"), (None, "no id")]
    extra_columns = ["alignment", "n_a", "row", "pairs", "groups", "_0", "`meta.url`"]
    docs = documents(spark, rows).selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_columns)
    )
    actual = summarize_alignments(align_documents(docs))
    assert_rows(
        actual.select("doc_id", *alignment.SUMMARY_COLUMNS), reference_summaries(rows)
    )
    assert_rows(actual.select(*extra_columns[2:]).distinct(), [("extra",) * 5])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_summaries_handle_input_without_tokens(spark, rows):
    actual = summarize_alignments(
        align_documents(documents(spark, rows)).select("doc_id", "alignment")
    )
    assert_rows(actual, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows])


def test_token_alignment_query_matches_reference(spark):
    folder = data_dir("sf0.001")
    rows = collect_sorted(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    assert_rows(token_alignment(spark, folder), reference_summaries(rows))
