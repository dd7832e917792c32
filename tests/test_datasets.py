"""Tests for importing datasets with all columns and publishing them, both using dataset cards."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lmfeed.operators import examples
from lmfeed.operators.split_names import matches_any_glob
from lmfeed.operators.splits import UnknownSplitError
from lmfeed.plans.datasets import import_all_columns, load_all_columns
from lmfeed.plans.prepare import CorpusSource, prepare_corpus
from lmfeed.plans.publish import publish_dataset
from lmfeed.sources import files
from lmfeed.sources.cards import DatasetCard, parse_card
from lmfeed.sources.corpus import load_corpus
from lmfeed.sources.layout import LayoutError
from lmfeed.sources.store import Table
from tests.awkward_tables import TEXTS
from tests.helpers import (
    assert_rows,
    make_df,
    reference_example,
    collect_sorted,
    write_shard,
)
from tests.test_model_folder import write_legacy_model_folder

DATASET_CARD = DatasetCard({"train": ["tests/*", "src/**"], "holdout": ["held/*"]})
ROWS = [
    *((40 - 3 * n, "train", text) for n, text in enumerate(TEXTS)),
    *((100 + n, "test", "same") for n in range(2)),
    (200, "Train", "another split"),
]


@pytest.fixture
def dataset(tmp_path):
    def write_dataset(extension: str, stars: object = 7) -> str:
        dataset_dir = tmp_path / extension
        shards = {
            "tests/a": {"n": 1, "stars": stars, "content": "null"},
            "tests/deeper/b": {"n": 2, "content": "too deep for one star"},
            "src/old/v1/c": {"code": "old", "n": 3},
            "held/d": {"n": 4, "content": "held", "split": "stated"},
            "train/e": {"n": 5, "content": "undeclared"},
        }
        for name, row in shards.items():
            write_shard(dataset_dir / f"{name}.{extension}", [row])
        (dataset_dir / "README.md").write_bytes(DATASET_CARD.text("About"))
        return str(dataset_dir)

    return write_dataset


@pytest.fixture
def corpus(spark):
    return make_df(spark, "example_id bigint, split string, content string", ROWS)


@pytest.mark.parametrize(
    ("header", "config", "patterns"),
    [
        ("license: mit", None, None),
        ("configs: [{config_name: default}]", None, None),
        ("configs: [{config_name: en, data_files: a.csv}]", None, {"train": ["a.csv"]}),
        (
            "configs: [{data_files: {no: [a, b], 2024: c}}]",
            None,
            {"no": ["a", "b"], "2024": ["c"]},
        ),
        (
            "configs: [{data_dir: d, data_files: [{split: x, path: '*'}]}]",
            None,
            {"x": ["d/*"]},
        ),
        (
            "configs: [{config_name: a}, {config_name: b, data_files: f}]",
            "b",
            {"train": ["f"]},
        ),
        (
            "configs: [{config_name: a, data_files: f, default: true}, {}]",
            None,
            {"train": ["f"]},
        ),
    ],
)
def test_parses_supported_card_formats(header, config, patterns):
    card = parse_card(f"---\r\n{header}\r\n---\r\n\n# Title\n---\n", config)
    assert (card and card.patterns) == patterns


@pytest.mark.parametrize(
    "header",
    [
        "configs: [",
        "configs: [{config_name: a}, {config_name: b}]",
        "configs: [{data_dir: d}]",
    ],
)
def test_rejects_malformed_or_ambiguous_card(header):
    with pytest.raises(ValueError, match="YAML|configuration"):
        parse_card(f"---\n{header}\n---\n")


def test_glob_patterns_match_expected_paths(spark):
    paths = ["a.csv", "ab.csv", "aXcsv", "d/a.csv", "d/e/b.csv", "dd/a.csv", "(é)+.csv"]
    expected = {
        "*.csv": [0, 1, 6],
        "./d/*": [3],
        "d/**": [3, 4],
        "**/?.csv": [0, 3, 4, 5],
        "d[!x]a.csv": [],
        "{a,d*/[a-c]}.csv": [0, 3, 5],
        "(é)+.csv": [6],
    }
    paths_df = make_df(spark, "n int, path string", enumerate(paths))
    match_exprs = (
        F.collect_list(F.when(matches_any_glob(F.col("path"), [p]), F.col("n")))
        for p in expected
    )
    assert list(map(sorted, paths_df.agg(*match_exprs).first())) == list(
        expected.values()
    )


def test_imports_only_declared_files_and_keeps_all_columns(spark, dataset, folder):
    formats = ["parquet", "csv", "jsonl"]
    result = import_all_columns(spark, list(map(dataset, formats)), f"{folder}/out")
    columns = ["dataset", "split", "n", "stars", "content", "code", "source_split"]
    rows = [
        ("train", 1, 7, "null", None, None),
        ("train", 3, None, None, "old", None),
        ("holdout", 4, None, "held", None, "stated"),
    ]
    expected = [(fmt, *row) for fmt in formats for row in rows]
    assert_rows(Table(spark, f"{folder}/out").read().select(columns), expected)
    expected_undeclared = [
        (fmt, f"{path}.{fmt}")
        for fmt in formats
        for path in ("tests/deeper/b", "train/e")
    ]
    assert_rows(result.undeclared_files, expected_undeclared)
    missing_by_path = {"tests/a": ["code"], "src/old/v1/c": ["content", "stars"]}
    expected_missing = [
        (fmt, "train", f"{path}.{fmt}", cols)
        for fmt in formats
        for path, cols in missing_by_path.items()
    ]
    assert_rows(result.missing_columns, expected_missing)


def test_load_corpus_reads_current_version_of_imported_table(spark, dataset, folder):
    for _ in range(2):
        import_all_columns(spark, [dataset("parquet")], f"{folder}/out")
    assert_rows(
        load_corpus(spark, f"{folder}/out", "holdout").select("content"), [("held",)]
    )


def test_csv_values_are_cast_only_when_lossless(spark, dataset):
    loaded_df = load_all_columns(
        spark, [dataset("parquet"), dataset("csv", "007")], "train"
    ).rows
    assert_rows(
        loaded_df.filter("n = 1").select("dataset", "stars"),
        [("parquet", "7"), ("csv", "007")],
    )


def test_split_files_mapping_overrides_card_and_is_validated(
    spark, dataset, vocabulary, folder
):
    corpus_dir = dataset("jsonl")
    assert_rows(
        load_corpus(spark, corpus_dir, split_files={"train": "train/*"}),
        [(5, "undeclared")],
    )
    invalid_cases = [
        ({"a": "**", "b": "held/*"}, "held/d.jsonl"),
        ({"a": "**", "b": "none/*"}, "'b'"),
    ]
    for split_files, message in invalid_cases:
        with pytest.raises(LayoutError, match=message):
            load_all_columns(spark, [corpus_dir], split_files=split_files)
    for unknown_split in ("test", "training"):
        with pytest.raises(UnknownSplitError):
            load_all_columns(spark, [corpus_dir], unknown_split)
    examples_df = prepare_corpus(
        spark, corpus_dir, vocabulary, f"{folder}/cache", 4
    ).examples
    assert_rows(
        examples_df,
        [(0, *reference_example("old", 4)), (1, *reference_example("null", 4))],
    )


def test_published_dataset_is_sorted_and_pretokenized(
    spark, corpus, tmp_path, vocabulary, monkeypatch
):
    output_dir = tmp_path / "published"
    model = write_legacy_model_folder(tmp_path / "model")
    published_df = publish_dataset(
        corpus, model, str(output_dir), max_length=8, rows_per_file=3
    )
    monkeypatch.setattr(examples, "encode", lambda *_: pytest.fail("encoded again"))
    for split in ("train", "test"):
        expected = sorted(
            (id, *reference_example(text, 8))
            for id, row_split, text in ROWS
            if row_split == split
        )
        split_df = published_df.filter(F.col("split") == split)
        assert_rows(
            split_df.drop("split", "shard"),
            [(r[0], n, *r[1:]) for n, r in enumerate(expected)],
        )
        paths = (
            output_dir / path
            for (path,) in collect_sorted(split_df.select("shard").distinct())
        )
        ids_by_shard = [pq.read_table(path)["example_id"].to_pylist() for path in paths]
        assert max(map(len, ids_by_shard)) <= 3 and sum(ids_by_shard, []) == [
            row[0] for row in expected
        ]
        source = CorpusSource(str(output_dir), split)
        cache_dir = str(tmp_path / "cache")
        assert_rows(
            prepare_corpus(spark, source, vocabulary, cache_dir).examples, expected
        )
    assert parse_card((output_dir / "README.md").read_text()).rows == {
        "test": 2,
        "train": len(TEXTS),
    }
    assert_rows(
        publish_dataset(corpus, model, str(output_dir), 8, 3),
        collect_sorted(published_df),
    )
    with pytest.raises(FileExistsError):
        publish_dataset(
            corpus.filter("example_id != 100"), model, str(output_dir), 8, 3
        )


def test_incomplete_published_dataset_fails_to_load(
    spark, corpus, vocabulary, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_whole", lambda *_: 1 / 0)
        publish_dataset(corpus, vocabulary, folder, 8, 3)
    with pytest.raises(LayoutError, match="cut short"):
        load_corpus(spark, folder)
    published_df = publish_dataset(corpus, vocabulary, folder, 8, 3)
    assert_rows(
        published_df.select("example_id", "split"), [row[:2] for row in ROWS[:-1]]
    )
    Path(folder, published_df.filter("split = 'train'").first().shard).unlink()
    with pytest.raises(LayoutError, match="its card states"):
        load_corpus(spark, folder)


def test_empty_corpus_is_published_without_splits(spark, corpus, vocabulary, folder):
    published_df = publish_dataset(corpus.limit(0), vocabulary, folder)
    assert (
        dict(published_df.dtypes)["labels"] == "array<int>" and published_df.isEmpty()
    )
    with pytest.raises(UnknownSplitError):
        load_corpus(spark, folder)
