"""Tests that loading a directory returns exactly the requested split or raises an error."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lmfeed.operators.split_names import SPLIT_KEYWORDS, build_split_manifest
from lmfeed.operators.splits import UnknownSplitError
from lmfeed.plans.datasets import import_datasets, write_split_manifest
from lmfeed.plans.prepare import CorpusSource, prepare_corpus
from lmfeed.sources.corpus import load_by_manifest, load_corpus
from lmfeed.sources.file_order import read_lines
from lmfeed.sources.layout import LayoutError, find_layout
from lmfeed.sources.source import OpenCorpus
from tests.helpers import assert_rows, make_df, reference_example, collect_sorted


def publish(base_dir: Path, *names: str) -> str:
    """Write one file per name, using the name as its content and the extension as its format."""
    for name in names:
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if path.suffix == ".parquet":
            pq.write_table(pa.table({"content": [name], "stars": [1]}), path)
        else:
            contents = {
                ".jsonl": json.dumps({"content": name}),
                ".csv": f"content\n{name}\n",
            }
            path.write_text(contents.get(path.suffix, name))
    return str(base_dir)


@pytest.mark.parametrize(
    ("train", "others"),
    [
        (
            ["train-00000-of-00002-0a1b.jsonl", "train_2.jsonl"],
            ["dev-0-of-1.jsonl", "load.py"],
        ),
        (
            ["en/train.csv", "fr/train.csv"],
            ["en/test.csv", "en/train_2x.csv", ".git/train.csv"],
        ),
        (
            ["data/train/a.csv"],
            ["data/train/README.md", "data/eval/a.csv", "LICENSE.txt"],
        ),
        (["lang=go/split=train/a.parquet"], ["lang=go/split=extra/a.parquet"]),
        (["a.txt", "deep/b.txt"], ["README.md", "README.txt", "_SUCCESS"]),
        (["code/python/train/b.jsonl", "en/train/a.jsonl"], ["en/test/c.jsonl"]),
        (
            ["go/train-0.jsonl", "web/train-0.jsonl"],
            ["go/test-0.jsonl", "web/test-0.jsonl"],
        ),
        (["Train.csv"], ["Test.csv"]),
        (["train0.jsonl"], ["test0.jsonl"]),
        (["training/a.jsonl"], ["testing/b.jsonl"]),
        (
            ["go_train_0.jsonl", "old_go_train.jsonl"],
            ["go_test_0.jsonl", "go_valid.jsonl"],
        ),
        (
            ["train/.b.parquet", "train/_a.parquet", "train/_deep/c.parquet"],
            ["test/_d.parquet"],
        ),
        (
            ["train/50% [a+b] {c}*?.csv", "train/license.csv"],
            ["train/_temporary/0/a.csv"],
        ),
    ],
)
def test_infers_format_and_split_at_any_depth(spark, tmp_path, train, others):
    rows = collect_sorted(load_corpus(spark, publish(tmp_path, *train, *others)))
    assert [row[0] for row in rows] == train


@pytest.mark.parametrize(
    ("train", "other"),
    [
        ("data/train-00000-of-00001", "data/test-00000-of-00001"),
        ("train-00000", "train_extra-00000"),
    ],
)
def test_excludes_other_splits_from_examples_and_cache(
    spark, tmp_path, vocabulary, train, other
):
    def prepare(*stems: str):
        source = CorpusSource(
            publish(tmp_path / "rows", *(f"{name}.parquet" for name in stems))
        )
        return prepare_corpus(spark, source, vocabulary, str(tmp_path / "cache"), 16)

    assert_rows(
        prepare(train, other).examples,
        [(0, *reference_example(f"{train}.parquet", 16))],
    )
    assert prepare(other.replace("00000", "00007")).cache_hit
    assert not prepare(train.replace("00000", "00007")).cache_hit
    lines_df = read_lines(
        spark, publish(tmp_path / "lines", f"{train}.txt", f"{other}.txt")
    )
    assert_rows(lines_df.select("text"), [(f"{train}.txt",)])


def test_train_script_is_not_treated_as_split(spark, tmp_path, vocabulary):
    names = [".env", "__init__.py", "_util.py", "main.py", "train.py", "x/__init__.py"]
    corpus_dir = publish(tmp_path / "code", *names)
    assert_rows(
        read_lines(spark, corpus_dir).select("example_id", "text"), enumerate(names)
    )
    source = CorpusSource(corpus_dir, format="text")
    assert (
        prepare_corpus(
            spark, source, vocabulary, str(tmp_path / "cache")
        ).examples.count()
        == 6
    )


@pytest.mark.parametrize(
    ("names", "error"),
    [
        (["train_sft-00000.jsonl", "train_gen-00000.jsonl"], UnknownSplitError),
        (["train.jsonl", "trainer.jsonl"], LayoutError),
        (["train/a.jsonl", "b.jsonl"], LayoutError),
        (["train-0-of-1.jsonl", "other-0-of-1.jsonl"], LayoutError),
        (["train/train-00000.jsonl", "train/test-00000.jsonl"], LayoutError),
        (
            ["python/train-0.jsonl", "web-dev/train-0.jsonl", "web-dev/test-0.jsonl"],
            LayoutError,
        ),
    ],
)
def test_rejects_ambiguous_layouts(spark, tmp_path, vocabulary, names, error):
    corpus_dir = publish(tmp_path / "rows", *names)
    with pytest.raises(error):
        prepare_corpus(
            spark, CorpusSource(corpus_dir), vocabulary, str(tmp_path / "cache")
        )
    with pytest.raises(error):
        read_lines(spark, corpus_dir)


@pytest.mark.parametrize("other", ["b.csv", "b.bin"])
def test_rejects_mixed_formats(spark, tmp_path, other):
    with pytest.raises(LayoutError, match="name the format"):
        load_corpus(spark, publish(tmp_path, "a.jsonl", other))


def test_raises_on_missing_data_files_or_directory(spark, tmp_path):
    with pytest.raises(LayoutError, match="no data files"):
        load_corpus(spark, publish(tmp_path, "README.md", "load.py"))
    with pytest.raises(FileNotFoundError):
        load_corpus(spark, str(tmp_path / "missing"))


def test_only_read_lines_treats_any_top_level_directory_as_split(spark, tmp_path):
    corpus_dir = publish(tmp_path, "train/a.txt", "extra/b.txt")
    assert_rows(
        read_lines(spark, corpus_dir, "extra").select("text"), [("extra/b.txt",)]
    )
    assert_rows(read_lines(spark, corpus_dir).select("text"), [("train/a.txt",)])
    with pytest.raises(LayoutError, match="extra/b.txt"):
        load_corpus(spark, corpus_dir)


def test_glob_filters_by_split_and_accepts_split_aliases(spark, tmp_path):
    root = publish(
        tmp_path, "a/train.csv", "a/dev.csv", "b/dev.csv", "c/dev.csv", "a/dev.txt"
    )
    for alias in ("validation", "val", "Dev"):
        corpus_df = load_corpus(spark, f"{root}/[ab]/*.csv", alias)
        assert_rows(corpus_df, [("a/dev.csv",), ("b/dev.csv",)])


def test_partition_directories_become_columns(spark, tmp_path):
    names = [
        "lang=c%2F++/split=train/a.csv",
        "lang=__HIVE_DEFAULT_PARTITION__/split=x/a.csv",
    ]
    corpus_dir = publish(tmp_path, *names)
    assert_rows(load_corpus(spark, corpus_dir), [(names[0], "c/++")])
    assert_rows(
        load_corpus(spark, corpus_dir, None), zip(names, ["c/++", None], ["train", "x"])
    )


@pytest.mark.parametrize("seed", range(3))
def test_assigns_each_file_in_random_layout_to_correct_split(spark, tmp_path, seed):
    rng, expected = Random(seed), {}
    non_split_dirs = [
        "data",
        "en",
        "latest",
        "contest",
        "pretrained",
        "_raw",
        "device",
        "v2.1",
        "été",
    ]
    for number in range(150):
        split = rng.choice(list(SPLIT_KEYWORDS))
        parts = [*rng.choices(non_split_dirs, k=rng.randint(0, 4)), f"part{number}"]
        for index in rng.choices(range(len(parts)), k=rng.randint(1, 2)):
            case_fn = rng.choice([str.lower, str.upper, str.title])
            template = rng.choice(
                ["{0}-{1}", "{1}.{0}", "{1}_{0}", "{0}7 {1}", "{0}_003-{1}"]
            )
            parts[index] = template.format(
                case_fn(rng.choice(SPLIT_KEYWORDS[split])), f"n{number}"
            )
        expected["/".join(parts) + ".txt"] = split
    corpus_dir = publish(tmp_path, *expected)
    assert_rows(
        find_layout(spark, corpus_dir).manifest.select("path", "split"),
        expected.items(),
    )
    expected_test_rows = [
        (path,) for path, split in expected.items() if split == "test"
    ]
    assert_rows(load_corpus(spark, corpus_dir, "test"), expected_test_rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_builds_manifest_for_multiple_datasets(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        *[("a", "TRAINING/x/train07.csv", "train", "named")] * 2,
        ("a", "é/Valid.x", "validation", "named"),
        ("a", "Train_Extra2-1.csv", "train_extra", "named"),
        ("a", "train/evaluation-1.csv", None, "conflict"),
        ("a", "pretrain/train1_x/latest.csv", None, "unassigned"),
        ("b", "devices.csv", "train", "default"),
        ("b", None, "train", "default"),
        (None, "dev/test", None, "conflict"),
        (None, "", None, "unassigned"),
    ]
    assert_rows(
        build_split_manifest(make_df(spark, "dataset string, path string", rows)), rows
    )


def test_load_by_manifest_rejects_ambiguous_entries_until_corrected(spark, tmp_path):
    paths = [
        "setup.py",
        "test/b.py",
        "train/a/__init__.py",
        "train/c.py",
        "train/test.py",
    ]
    corpus_dir = publish(tmp_path / "code", *paths, "README.md", "train/_SUCCESS")
    manifest = write_split_manifest(spark, corpus_dir, str(tmp_path / "manifest"))
    statuses = ["unassigned", "named", "named", "named", "conflict"]
    assert_rows(
        manifest.filter("dataset = 'code'").select("path", "status"),
        zip(paths, statuses),
    )
    for status, path in (("conflict", "setup.py"), ("unassigned", "train/test.py")):
        with pytest.raises(LayoutError, match=path):
            load_by_manifest(
                manifest.filter(f"status != '{status}'"), corpus_dir, format="text"
            )
    corrected_df = manifest.filter("status = 'named'")
    corpus_df = load_by_manifest(
        corrected_df.union(corrected_df), corpus_dir, format="text"
    )
    assert_rows(corpus_df, zip(paths[2:4]))


def test_row_numbering_stages_only_text_and_skips_staging_for_parquet(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"content": "text", "stars": 1}')
    publish(tmp_path, "a.parquet")
    for name, is_staged in (("a.jsonl", True), ("a.parquet", False)):
        numbered_df = OpenCorpus(
            spark, CorpusSource(str(tmp_path / name))
        ).training_input()
        staged_files = [
            path for path in numbered_df.inputFiles() if not path.endswith(name)
        ]
        staged_columns = {
            column for path in staged_files for column in pq.read_schema(path).names
        }
        assert staged_columns & {"text", "content", "stars"} == (
            {"text"} if is_staged else set()
        )


def test_imports_datasets_with_hash_keys(spark, tmp_path):
    def hash_key(path: str) -> str:
        return hashlib.sha256(f"{path}:0".encode()).hexdigest()

    names = [f"train-{n}.jsonl" for n in range(4)]
    dataset_dirs = [
        publish(tmp_path / "a", *names, "test.jsonl"),
        publish(tmp_path / "b", "x.csv"),
    ]
    keyed_rows = sorted((hash_key(f"a/{name}"), name) for name in names)
    expected = [
        ("a", "jsonl", "train", position, *keyed_rows[position]) for position in (2, 3)
    ]
    expected += [("b", "csv", "train", 0, hash_key("b/x.csv"), "x.csv")]
    assert_rows(
        import_datasets(spark, dataset_dirs, str(tmp_path / "out"), "train[-2:]"),
        expected,
    )


def test_import_preserves_null_key_rows_and_respects_split_column(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = ["file_key,content,split", "k,one,test", ",same,train", ",same,"]
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "b.csv").write_text("content,file_key\ntwo,j\n")
    imported_df = import_datasets(spark, [str(tmp_path / "in")], str(tmp_path / "out"))
    assert imported_df.select("file_key").distinct().count() == 4
    expected = [
        ("test", 0, "one"),
        ("train", 0, "same"),
        ("train", 1, "same"),
        ("train", 2, "two"),
    ]
    assert_rows(imported_df.select("split", "position", "content"), expected)
