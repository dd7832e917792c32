"""Tests that shards with different schemas load intact or raise an error identifying the shard."""

from __future__ import annotations

import pytest

from lmfeed.plans.prepare import CorpusSource, prepare_corpus
from lmfeed.sources.corpus import load_corpus
from lmfeed.sources.layout import LayoutError
from tests.helpers import assert_rows, reference_example, write_shard

FILE_EXTENSIONS = ["parquet", "csv", "csv.gz", "jsonl"]


@pytest.fixture
def write(tmp_path):
    def write_shards(extension: str, *shards: list[dict]) -> str:
        for index, rows in enumerate(shards):
            write_shard(tmp_path / "rows" / f"{index:03}.{extension}", rows)
        return str(tmp_path / "rows")

    return write_shards


@pytest.mark.parametrize("ending", FILE_EXTENSIONS)
def test_columns_match_by_name(spark, write, ending):
    corpus_dir = write(
        ending,
        [{"key": "k1", "content": "a,\r\n"}],
        [{"content": "b", "key": "k2"}],
        [{"meta.lang": "go", "content": "c"}],
    )
    expected = [("k1", "a,\r\n", None), ("k2", "b", None), (None, "c", "go")]
    assert_rows(
        load_corpus(spark, corpus_dir).select("key", "content", "`meta.lang`"), expected
    )
    projected_df = load_corpus(spark, corpus_dir, schema="content string, key string")
    assert_rows(projected_df, [(content, key) for key, content, _ in expected])


def test_distributed_header_read_handles_mixed_line_endings(spark, tmp_path):
    templates = [
        "n,text\n{0},t{0}\n",
        "text,n\r\nt{0},{0}\r\n",
        '\ufeff"n",text\n{0},t{0}',
    ]
    templates += ["n,text\n", ""]
    for n in range(40):
        (tmp_path / f"{n}.csv").write_bytes(templates[n % 5].format(n).encode())
    corpus_df = load_corpus(spark, str(tmp_path), schema="n int, text string")
    assert_rows(corpus_df, [(n, f"t{n}") for n in range(40) if n % 5 < 3])


@pytest.mark.parametrize("ending", ["parquet", "csv.gz"])
def test_infers_schemas_on_jvm_only_filesystem(spark, write, jvm_only_folder, ending):
    write(ending, [{"key": "k", "content": "a"}], [{"code": "b", "key": "j"}])
    assert_rows(
        load_corpus(spark, f"{jvm_only_folder}/rows"),
        [("k", "a", None), ("j", None, "b")],
    )


def test_widens_numeric_types_without_casting_strings_to_numbers(spark, write):
    corpus_dir = write("parquet", [{"n": 1, "tag": 7}], [{"n": 0.5, "tag": "007"}])
    assert_rows(load_corpus(spark, corpus_dir), [(1.0, "7"), (0.5, "007")])


def test_rejects_column_case_conflict_and_corrupt_footer(spark, write, tmp_path):
    corpus_dir = write("parquet", [{"code": "a"}], [{"Code": "b"}])
    with pytest.raises(LayoutError, match="differ only in case"):
        load_corpus(spark, corpus_dir)
    (tmp_path / "rows" / "001.parquet").write_text("damaged for the test")
    with pytest.raises(LayoutError, match="001.parquet"):
        load_corpus(spark, corpus_dir)


@pytest.mark.parametrize(
    ("ending", "split"),
    [*((ext, "train") for ext in FILE_EXTENSIONS), ("parquet", "train[:]")],
)
def test_resolves_text_column_per_shard(
    spark, write, vocabulary, folder, ending, split
):
    shards = (
        [{"path": "p", "code": "one"}],
        [{"content": "two", "path": "q"}],
        [{"code": "three"}],
    )
    source = CorpusSource(write(ending, *shards), split)
    examples_df = prepare_corpus(
        spark, source, vocabulary, f"{folder}/cache", 4
    ).examples
    texts = ["one", "two", "three"]
    assert_rows(
        examples_df, [(n, *reference_example(text, 4)) for n, text in enumerate(texts)]
    )


def test_json_with_omitted_null_text_yields_empty_examples(
    spark, write, vocabulary, folder
):
    corpus_dir = write(
        "jsonl", [{"example_id": 5}], [], [{"example_id": 7, "content": "x"}]
    )
    examples_df = prepare_corpus(
        spark, corpus_dir, vocabulary, f"{folder}/cache", 4
    ).examples
    assert_rows(
        examples_df, [(5, *reference_example(None, 4)), (7, *reference_example("x", 4))]
    )


@pytest.mark.parametrize("ending", ["parquet", "jsonl"])
@pytest.mark.parametrize(
    "other",
    [
        {"path": "p", "body": "text"},
        {"stars": 3},
        {"content": "text", "example_id": 1},
        {"input_ids": [1], "attention_mask": [1], "labels": [1]},
    ],
    ids=["other text", "no text", "ids", "tokenized"],
)
def test_error_identifies_incompatible_shard(
    spark, write, vocabulary, folder, ending, other
):
    corpus_dir = write(ending, [{"content": "text"}], [other])
    with pytest.raises(LayoutError, match=f"001.{ending}"):
        prepare_corpus(spark, corpus_dir, vocabulary, f"{folder}/cache")
