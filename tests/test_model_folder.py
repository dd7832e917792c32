from __future__ import annotations

import json
from pathlib import Path

import pytest

from lmfeed.operators.examples import tokenize
from lmfeed.plans.feed import build_training_feed
from lmfeed.plans.prepare import CorpusSource
from lmfeed.settings import RunSettings
from lmfeed.sources.model_folder import serialize_model_folder, read_model_folder
from lmfeed.vocabulary import Vocabulary
from tests.awkward_tables import TEXTS
from tests.helpers import END, assert_rows, make_df, plain_ids, plain_tokenizer
from tests.test_examples import TOKENIZED_SCHEMA


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("byte_bpe_50k", {}),
        ("byte_bpe_50k", {"pad_id": 0, "start_id": END, "padding_side": "left"}),
        ("word_bpe_49k", {"append_end": True}),
        ("piece_bpe_32k", {}),
        ("piece_bpe_32k", {"pad_id": 0, "start_id": 1}),
    ],
)
def test_vocabulary_serialization_round_trip(spark, tmp_path, name, options):
    vocabulary = Vocabulary.named(name, **options)
    for file_name, content in serialize_model_folder(spark, vocabulary).items():
        (tmp_path / file_name).write_bytes(content)
    assert read_model_folder(spark, str(tmp_path)).identity(
        spark
    ) == vocabulary.identity(spark)


def test_feed_loads_and_saves_vocabulary_as_model_folder(spark, tmp_path, vocabulary):
    with pytest.raises(ValueError, match="no vocabulary"):
        read_model_folder(spark, str(tmp_path))
    (tmp_path / "tokenizer.json").write_bytes(vocabulary.read(spark))
    with pytest.raises(ValueError, match="no end token"):
        read_model_folder(spark, str(tmp_path))
    special_tokens = {
        "bos_token": "<|endoftext|>",
        "eos_token": {"content": "<|endoftext|>"},
    }
    (tmp_path / "special_tokens_map.json").write_text(json.dumps(special_tokens))
    (tmp_path / "tokenizer_config.json").write_text('{"padding_side": "left"}')

    corpus_dir, cache_dir, output_dir = (
        str(tmp_path / name) for name in ("rows", "cache", "out")
    )
    make_df(
        spark, TOKENIZED_SCHEMA, [(1, [4], [1], None), (2, [5, 6], [1, 1], None)]
    ).write.parquet(corpus_dir)
    settings = RunSettings(batch_size=2, epochs=1)
    feed = build_training_feed(
        spark, CorpusSource(corpus_dir), str(tmp_path), cache_dir, output_dir, settings
    )
    exploded_df = feed.batches.selectExpr(
        "inline(arrays_zip(input_ids, attention_mask, labels))"
    )
    assert_rows(exploded_df, [([END, 4], [0, 1], [-100, 4]), ([5, 6], [1, 1], [5, 6])])
    saved_vocab = read_model_folder(spark, f"{output_dir}/manual-final")
    assert saved_vocab.options() == Vocabulary.named(padding_side="left").options()


def write_legacy_model_folder(folder: Path, **config) -> str:
    folder.mkdir(exist_ok=True)
    plain_tokenizer().model.save(str(folder))
    (folder / "added_tokens.json").write_text(json.dumps({"<|endoftext|>": END}))
    (folder / "config.json").write_text(json.dumps({"eos_token_id": END} | config))
    return str(folder)


def test_legacy_folder_matches_single_file_tokenizer_and_round_trips(spark, tmp_path):
    legacy_vocab = read_model_folder(
        spark, write_legacy_model_folder(tmp_path / "older", bos_token_id=END)
    )
    assert legacy_vocab.options() == Vocabulary.named().options()
    tokenized_df = tokenize(
        make_df(spark, "id int, text string", enumerate(TEXTS)), "text", legacy_vocab
    )
    assert_rows(tokenized_df.drop("token_count"), enumerate(map(plain_ids, TEXTS)))
    for file_name, content in serialize_model_folder(spark, legacy_vocab).items():
        (tmp_path / file_name).write_bytes(content)
    assert read_model_folder(spark, str(tmp_path)).identity(
        spark
    ) == legacy_vocab.identity(spark)


def test_special_token_ids_fall_back_to_model_config(spark, tmp_path):
    def load_special_ids(**config) -> tuple:
        vocabulary = read_model_folder(
            spark, write_legacy_model_folder(tmp_path, **config)
        )
        return vocabulary.end_id, vocabulary.pad_id

    assert load_special_ids(eos_token_id=[7, 8], pad_token_id=0) == (7, 0)
    assert load_special_ids(pad_token_id=-1) == (END, None)
    for invalid_id, message in ((None, "no end token"), (END + 1, "no id")):
        with pytest.raises(ValueError, match=message):
            load_special_ids(eos_token_id=invalid_id)
    (tmp_path / "special_tokens_map.json").write_text('{"eos_token": "<|endoftext|>"}')
    assert load_special_ids(eos_token_id=7) == (END, None)


def test_rejects_legacy_folder_with_unsupported_tokenizer(spark, tmp_path):
    plain_tokenizer("word_bpe_49k").model.save(str(tmp_path))
    with pytest.raises(ValueError, match="no plain byte-level"):
        read_model_folder(spark, str(tmp_path))


@pytest.mark.parametrize("batch_size", [1, 3, 1000])
def test_tokenization_is_independent_of_batch_size(spark, vocabulary, batch_size):
    texts = [None, *(f"x = {n % 7}" for n in range(10))]
    texts_df = make_df(spark, "id int, text string", enumerate(texts)).coalesce(1)
    tokenized_df = tokenize(texts_df, "text", vocabulary, batch_size=batch_size)
    assert_rows(tokenized_df.drop("token_count"), enumerate(map(plain_ids, texts)))
