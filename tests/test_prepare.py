from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lmfeed.operators import examples
from lmfeed.plans.prepare import (
    CorpusSource,
    prepare_corpus,
    prepare_json_lines,
    refresh_token_cache,
    quarantine_table,
    validate_token_rows,
)
from lmfeed.sources.tables import read_table, table_path
from lmfeed.sources.token_cache import live_cache
from lmfeed.vocabulary import Vocabulary
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    make_df,
    reference_example,
    collect_sorted,
)

CORPUS_ROWS = [
    (1, "train", "first file"),
    (2, "train", None),
    (3, "test", "third"),
    (4, "train", "last"),
]


def write_corpus_file(path: Path, rows: list[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("example_id bigint, split string, content string", rows), path
    )


def reference_examples(texts: dict[int, str | None], length: int = 4) -> list[tuple]:
    return [
        (example_id, *reference_example(text, length))
        for example_id, text in texts.items()
    ]


@pytest.fixture
def source(spark, tmp_path) -> CorpusSource:
    write_corpus_file(tmp_path / "corpus" / "a.parquet", CORPUS_ROWS)
    return CorpusSource(str(tmp_path / "corpus"))


@pytest.fixture
def cache_dir(tmp_path) -> str:
    return str(tmp_path / "not" / "there" / "yet")


def test_new_session_reuses_cache_without_retokenizing(
    spark, source, vocabulary, cache_dir, monkeypatch
):
    first = prepare_corpus(spark, source, vocabulary, cache_dir, 4)
    monkeypatch.setattr(examples, "encode", lambda *_: pytest.fail("encoded again"))
    second = prepare_corpus(spark.newSession(), source, vocabulary, cache_dir, 4)
    assert (first.cache_hit, second.cache_hit) == (False, True)
    assert_rows(
        second.examples, reference_examples({1: "first file", 2: None, 4: "last"})
    )


def test_cache_misses_when_input_vocabulary_or_length_changes(
    spark, source, vocabulary, cache_dir
):
    def is_cache_hit(source=source, vocabulary=vocabulary, length=4) -> bool:
        return prepare_corpus(spark, source, vocabulary, cache_dir, length).cache_hit

    assert not is_cache_hit()
    assert not is_cache_hit(length=5)
    assert not is_cache_hit(vocabulary=Vocabulary.named("word_bpe_49k"))
    assert not is_cache_hit(vocabulary=replace(vocabulary, padding_side="left"))
    assert not is_cache_hit(replace(source, split="test"))
    assert is_cache_hit()
    assert is_cache_hit(replace(source, allow_empty=True))
    write_corpus_file(Path(source.location, "b.parquet"), [(9, "train", "added")])
    assert not is_cache_hit()
    write_corpus_file(Path(source.location, "b.parquet"), [(9, "train", "rewritten")])
    assert not is_cache_hit()


def test_catalog_table_cache_key_depends_on_content(spark, vocabulary, cache_dir):
    def is_cache_hit(text: str) -> bool:
        spark.sql(f"SELECT 1L AS example_id, '{text}' AS code").createOrReplaceTempView(
            "texts"
        )
        return prepare_corpus(
            spark, CorpusSource("texts", format="table"), vocabulary, cache_dir
        ).cache_hit

    assert [is_cache_hit("a"), is_cache_hit("a"), is_cache_hit("b")] == [
        False,
        True,
        False,
    ]


def test_rebuilds_incomplete_cache_entry(spark, source, vocabulary, cache_dir):
    first = prepare_corpus(spark, source, vocabulary, cache_dir, 4)
    Path(first.entry.current().parts[0], "_SUCCESS").unlink()
    second = prepare_corpus(spark, source, vocabulary, cache_dir, 4)
    assert not second.cache_hit
    assert_rows(second.examples, collect_sorted(first.examples))


def test_split_expression_assigns_sequential_ids(spark, source, vocabulary, cache_dir):
    prepared = prepare_corpus(
        spark, replace(source, split="test+train[-1:]+test"), vocabulary, cache_dir, 4
    )
    assert_rows(
        prepared.examples, reference_examples({0: "third", 1: "last", 2: "third"})
    )


def test_assigns_sequential_ids_when_missing(spark, tmp_path, vocabulary, cache_dir):
    (tmp_path / "lines.txt").write_text("one\n\nthree\n")
    source = CorpusSource(str(tmp_path / "lines.txt"), format="text")
    prepared = prepare_corpus(spark, source, vocabulary, cache_dir, 4)
    assert_rows(prepared.examples, reference_examples({0: "one", 1: "", 2: "three"}))


def test_invalid_arguments_do_not_create_cache(spark, source, vocabulary, cache_dir):
    with pytest.raises(ValueError, match="no split 'other'"):
        prepare_corpus(spark, replace(source, split="other"), vocabulary, cache_dir)
    with pytest.raises(ValueError, match="max_length"):
        prepare_corpus(spark, source, vocabulary, cache_dir, 0)
    assert not Path(cache_dir).exists()


def test_pretokenized_corpus_is_not_cached(spark, awkward_dir, vocabulary, cache_dir):
    source = CorpusSource(table_path(awkward_dir, "token_rows"))
    assert prepare_corpus(spark, source, vocabulary, cache_dir).entry is None
    assert not Path(cache_dir).exists()


def test_merges_changes_without_rewriting_unchanged_examples(
    spark, source, vocabulary, cache_dir
):
    def refresh(*changes):
        rows = [
            (id, file_id, datetime(2025, 1, day), *state)
            for id, file_id, day, *state in changes
        ]
        return refresh_token_cache(
            spark,
            source,
            make_df(spark, "code_changes", rows),
            vocabulary,
            cache_dir,
            4,
        )

    latest_changes = [
        (10, 1, 5, False, "train", "edited"),
        (11, 2, 5, True, "train", None),
        (12, 3, 5, False, "train", "moved in"),
    ]
    late_arrivals = [
        (20, 1, 4, False, "train", "stale"),
        (21, 2, 4, False, "train", "stale"),
    ]
    expected = reference_examples({1: "edited", 3: "moved in", 4: "last"})
    for changes in (latest_changes, late_arrivals, latest_changes):
        assert_rows(
            refresh(*changes), [(*row, id) for row, id in zip(expected, (10, 12, None))]
        )

    original = prepare_corpus(spark, source, vocabulary, cache_dir, 4)
    assert_rows(
        original.examples, reference_examples({1: "first file", 2: None, 4: "last"})
    )
    incremental_df = spark.read.parquet(*live_cache(original.entry).current().parts[1:])
    assert incremental_df.filter("example_id = 4").isEmpty()


def test_json_lines_from_directory_and_dataframe_match(
    spark, tmp_path, vocabulary, cache_dir
):
    # The truncated JSON line is synthetic test data.
    shards = {
        "train/b.jsonl": ['{"code": "later"}'],
        "train/a.jsonl": [
            '{"code": "early"}',
            "",
            '{"code": "cut',
            '{"content": "no code"}',
        ],
        "test/a.jsonl": ['{"code": "other split"}'],
    }
    for name, lines in shards.items():
        (tmp_path / "shards" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "shards" / name).write_text("\n".join(lines), encoding="utf-8-sig")
    rows = [
        (name, n, line)
        for name, lines in shards.items()
        for n, line in enumerate(lines, 1)
    ]
    expected = [
        (0, "train/a.jsonl", 1, *reference_example("early", 4)),
        (1, "train/a.jsonl", 4, *reference_example(None, 4)),
        (2, "train/b.jsonl", 1, *reference_example("later", 4)),
    ]
    for lines in (str(tmp_path / "shards"), make_df(spark, "shard_lines", rows + rows)):
        for cache_hit in (False, True):
            prepared = prepare_json_lines(spark, lines, vocabulary, cache_dir, 4)
            assert prepared.cache_hit == cache_hit
            assert_rows(prepared.examples, expected)
        assert_rows(
            quarantine_table(prepared.entry).read(),
            [("train/a.jsonl", 3, '{"code": "cut')],
        )


def test_every_token_row_is_either_valid_or_quarantined(spark, awkward_dir, folder):
    tokens_df = read_table(spark, awkward_dir, "token_rows")
    valid_df, quarantine_df = validate_token_rows(tokens_df, folder, 50257, 1024)
    assert (
        not valid_df.isEmpty()
        and quarantine_df.selectExpr("min(size(problems))").first()[0] == 1
    )
    assert_rows(
        valid_df.unionByName(quarantine_df.drop("problems")), collect_sorted(tokens_df)
    )
