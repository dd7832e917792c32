from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from itertools import batched, pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from lmfeed.llm import chunk_memory
from lmfeed.llm.bpe import Codec, decode_documents, encode_documents
from lmfeed.llm.bpe_trie import TrieEncoder, trie_branches
from lmfeed.llm.queries import bpe_round_trip, read_table
from lmfeed.vocabulary import Vocabulary
from tests.helpers import (
    assert_rows,
    data_dir,
    make_df,
    physical_plan,
    plain_ids,
    plain_tokenizer,
    collect_sorted,
    tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose

TOKENIZER_NAMES = ["word_bpe_49k", "byte_bpe_50k"]
# Fragments whose boundaries can expose bugs in normalization, splitting or special token handling.
BOUNDARY_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2028\u3000\u200b\u0301",
    *"aeΣİß7½.'中😀à",
    *[
        "'s",
        "'LL",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "ᄒ",
        "ᅡ",
    ],
]


def apply_merges_in_order(
    word: str, merges: list[tuple[str, str]], word_end: str
) -> list[str]:
    symbols = [*word[:-1], word[-1] + word_end]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("word_end", ["", "$"])
def test_trie_encoder_matches_reference_for_random_merges(word_end):
    words = [
        "".join(word) for length in range(1, 9) for word in product("ab", repeat=length)
    ]
    for rng in map(Random, range(40)):
        tokens, merges = (
            list(dict.fromkeys(["a", "b", f"a{word_end}", f"b{word_end}"])),
            [],
        )
        for _ in range(30):
            left, right = rng.choices(
                tokens, [len(token) ** -2 for token in tokens], k=2
            )
            if "$" not in left and left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        encoder = TrieEncoder(
            {token: i for i, token in enumerate(tokens)}, merges, "ab", word_end
        )
        actual = {
            word: [tokens[i] for i in ids] for word, ids in encoder.encode(words * 2)
        }
        assert actual == {
            word: apply_merges_in_order(word, merges, word_end) for word in words
        }


def test_trie_traverses_shared_prefix_once():
    branches = list(trie_branches({"tea", "ten", "to", "tent", "in"}))
    assert branches == [(0, "in"), (0, "tea"), (2, "ten"), (3, "tent"), (1, "to")]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encoding_matches_reference_for_boundary_fragments_and_full_vocabulary(
    name, monkeypatch
):
    monkeypatch.setattr(chunk_memory, "REMEMBERED_BYTES", 300_000)
    monkeypatch.setattr(chunk_memory, "CHUNKS_PER_CALL", 1000)
    texts = ["".join(fragments) for fragments in product(BOUNDARY_FRAGMENTS, repeat=3)]
    vocab = plain_tokenizer(name).get_vocab()
    texts += [token.replace("</w>", "").replace("Ġ", " ") for token in vocab]
    codec = Codec(Path(tokenizer_path(f"{name}.json")).read_bytes())
    actual = pa.concat_arrays(
        [codec.encode(pa.array(batch)) for batch in batched(texts, 5000)]
    )
    assert actual.to_pylist() == [plain_ids(text, name) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_word_boundaries_match_reference_across_code_points(name):
    characters = [
        chr(code_point)
        for code_point in range(0x12000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f" a{c}{c}'s.{c}  {c}1" for c in batch)
        for batch in batched(characters, 50)
    ]
    codec = Codec(Path(tokenizer_path(f"{name}.json")).read_bytes())
    assert codec.encode(pa.array(texts)).to_pylist() == [
        plain_ids(text, name) for text in texts
    ]


def test_text_is_not_chunked_when_pre_tokenizer_spans_whitespace():
    config = json.loads(plain_tokenizer().to_str())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    tokenizer = type(plain_tokenizer()).from_str(json.dumps(config))
    texts = ["a\nb  c . .", ""]
    actual = Codec(json.dumps(config).encode()).encode(pa.array(texts))
    assert actual.to_pylist() == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_round_trip_handles_edge_cases_long_texts_and_duplicate_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 60_000),
        "ab" * 50_000,
        "=" * 30_001,
        "A<|endoftext|> b",
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    vocabulary = Vocabulary.named(name)
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded", "3 AS `a.b`"
    )
    result_df = decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    encoded = [(doc_id, plain_ids(text, name)) for doc_id, text in rows]
    expected = [
        (doc_id, ids, plain_tokenizer(name).decode(ids, False))
        for doc_id, ids in encoded
    ]
    assert result_df.columns == docs_df.columns
    assert_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_rows(
        decode_documents(encode_documents(docs_df.limit(0), vocabulary), vocabulary), []
    )
    if name == "byte_bpe_50k":
        assert result_df.filter("decoded != coalesce(text, '')").isEmpty()


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_decoding_skips_null_and_unknown_ids(spark, name):
    id_lists = [None, [], [None], [300, None, -1, 70_000, 301], [158, 224], [49406, 5]]
    tokens_df = make_df(
        spark, "doc_id bigint, token_ids array<int>", enumerate(id_lists)
    )
    valid_id_lists = (
        [i for i in ids or [] if i is not None and i >= 0] for ids in id_lists
    )
    expected = [plain_tokenizer(name).decode(ids, False) for ids in valid_id_lists]
    result_df = decode_documents(tokens_df, Vocabulary.named(name))
    assert_rows(result_df.drop("token_ids"), enumerate(expected))


def test_rejects_unsupported_vocabularies(spark, tmp_path, vocabulary):
    config = json.loads(plain_tokenizer().to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    dropout_vocab = replace(vocabulary, path=str(tmp_path / "dropout.json"))
    for unsupported_vocab in (Vocabulary.named("piece_bpe_32k"), dropout_vocab):
        with pytest.raises(ValueError, match="byte-level BPE"):
            encode_documents(documents(spark, []), unsupported_vocab)


def test_round_trip_query_matches_reference_and_encodes_once(spark):
    input_dir = data_dir("sf0.01")
    name = "word_bpe_49k"
    expected = []
    for doc_id, text in collect_sorted(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ):
        ids = plain_ids(text, name)
        hash_inputs = " ".join(map(str, ids)), plain_tokenizer(name).decode(ids, False)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
            )
        )
    result_df = bpe_round_trip(spark, input_dir)
    assert physical_plan(result_df).count(
        "[encode("
    ) == 1 and "(encode(" not in physical_plan(result_df)
    assert_rows(result_df, expected)
