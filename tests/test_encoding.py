from __future__ import annotations

import json
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lmfeed.functions.encoding import load_encoder
from lmfeed.operators.examples import ensure_tokenized, tokenize
from lmfeed.vocabulary import INSTALLED_VOCABULARIES, Vocabulary
from tests.awkward_tables import TEXTS
from tests.helpers import (
    assert_rows,
    make_df,
    plain_ids,
    plain_tokenizer,
    tokenizer_path,
)

BYTE_LEVEL_FILE = Path(tokenizer_path("byte_bpe_50k.json")).read_bytes()
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    "'s",
    "'",
    "a",
    "The",
    "1",
    "=",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(BYTE_LEVEL_FILE)


@settings(max_examples=500, deadline=None, database=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)))
def test_fast_encoder_matches_reference_tokenizer(encoder, parts):
    text = "".join(parts)
    assert list(encoder(text)) == plain_ids(text)


def test_fast_encoder_matches_reference_on_full_vocabulary(encoder):
    text = "".join(
        plain_tokenizer().decode([token_id]) + "\n" for token_id in range(50256)
    )
    assert list(encoder(text)) == plain_ids(text)


def test_encodes_over_a_million_consecutive_spaces(encoder):
    text = " " * 1_100_000 + "x"
    assert list(encoder(text)) == plain_ids(text)


def test_encoder_applies_normalizer_and_ignores_truncation():
    tokenizer_config = json.loads(BYTE_LEVEL_FILE) | {
        "normalizer": {"type": "Lowercase"}
    }
    tokenizer_config["truncation"] = {
        "max_length": 1,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    encoder = load_encoder(json.dumps(tokenizer_config).encode())
    assert list(encoder("Hello World")) == plain_ids("hello world")


@pytest.mark.parametrize("name", INSTALLED_VOCABULARIES)
def test_installed_vocabularies_encode_without_truncation(spark, name):
    def reference_encode(text):
        if name != "piece_bpe_32k":
            return plain_ids(text, name)
        tokenizer = sentencepiece.SentencePieceProcessor(
            tokenizer_path(f"{name}.model")
        )
        return tokenizer.encode(text or "")

    texts = [*TEXTS, "<s> </s> <|startoftext|>", "word " * 20_000]
    tokenized_df = tokenize(
        make_df(spark, "id int, text string", enumerate(texts)),
        "text",
        Vocabulary.named(name),
    )
    assert_rows(
        tokenized_df,
        [(n, ids, len(ids)) for n, ids in enumerate(map(reference_encode, texts))],
    )


def test_invalid_utf8_is_replaced_without_error(spark, vocabulary):
    # Synthetic test data containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert tokenize(malformed_df, "text", vocabulary).first().token_ids == plain_ids(
        "a\ufffdb"
    )


@pytest.mark.parametrize("name", INSTALLED_VOCABULARIES)
def test_vocabulary_from_file_matches_installed_metadata(spark, name):
    installed = Vocabulary.named(name)
    assert Vocabulary.from_file(spark, installed.path) == installed


def test_examples_match_tokenizer_with_special_tokens_and_padding(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_buffer(BYTE_LEVEL_FILE)
    tokenizer.add_special_tokens(["<s>", "<pad>"])
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "<s> $A <|endoftext|>",
        special_tokens=[("<s>", 50257), ("<|endoftext|>", 50256)],
    )
    tokenizer.enable_truncation(8)
    tokenizer.enable_padding(direction="left", pad_id=50258, length=8)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    vocabulary = Vocabulary.from_file(spark, str(tmp_path / "tokenizer.json"))
    texts = [*filter(None, TEXTS), "", "a <pad> b"]
    corpus_df = make_df(spark, "example_id int, text string", enumerate(texts))
    encodings = enumerate(map(tokenizer.encode, texts))
    expected = [
        (n, encoding.ids, encoding.attention_mask, encoding.ids)
        for n, encoding in encodings
    ]
    assert_rows(ensure_tokenized(corpus_df, vocabulary, 8), expected)


def test_rejects_invalid_vocabulary_arguments(spark, vocabulary):
    with pytest.raises(ValueError, match="unknown vocabulary"):
        Vocabulary.named("other")
    with pytest.raises(ValueError, match="padding_side"):
        Vocabulary.named(padding_side="top")
    with pytest.raises(ValueError, match="no end token"):
        Vocabulary.from_file(spark, vocabulary.path, end_token="<stop>")
