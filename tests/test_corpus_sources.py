from __future__ import annotations

import csv
import gzip
import itertools
import json
import re

import pyarrow.parquet as pq
import pytest

from lmfeed.operators.json_lines import parse_json_lines, shard_schemas
from lmfeed.operators.splits import UnknownSplitError, select_splits
from lmfeed.plans.prepare import CorpusSource
from lmfeed.sources.corpus import load_corpus, write_corpus
from lmfeed.sources.file_order import number_in_file_order, read_lines
from tests.awkward_tables import TEXTS
from tests.helpers import make_arrow_table, assert_rows, make_df, shuffles_with_column

CORPUS_SCHEMA = "example_id bigint, content string"
CORPUS_WITH_SPLIT_SCHEMA = f"{CORPUS_SCHEMA}, split string"


@pytest.mark.parametrize("format", ["parquet", "jsonl", "csv"])
def test_text_round_trips_in_every_format(spark, folder, format):
    edge_case_chars = ['"', "\\", ",", "\n", "\r", " ", "\x00", "\ufeff", "#", "a"]
    combinations = (
        itertools.product(edge_case_chars, repeat=length) for length in (1, 2, 3, 4)
    )
    texts = [
        *filter(None, TEXTS),
        "\\N",
        "x" * 2_000_000,
        *map("".join, itertools.chain(*combinations)),
    ]
    rows = [(n, text, "train") for n, text in enumerate(texts)] + [
        (-1, "other", "test")
    ]
    write_corpus(
        make_df(spark, CORPUS_WITH_SPLIT_SCHEMA, rows), f"{folder}/corpus", format
    )
    loaded_df = load_corpus(spark, f"{folder}/corpus", "train", format, CORPUS_SCHEMA)
    assert_rows(loaded_df, enumerate(texts))
    assert all("split=train" in path for path in loaded_df.inputFiles())
    with pytest.raises(UnknownSplitError):
        load_corpus(spark, f"{folder}/corpus", "validation", format, CORPUS_SCHEMA)


@pytest.mark.parametrize("record_end", ["\r\n", "\n"])
def test_preserves_text_from_externally_written_csv(spark, tmp_path, record_end):
    texts = ["plain", "a\r\nb", "a\nb\rc", " padded ", 'a "quote"', "ends\r"]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=record_end).writerows(
            [("id", "content"), *enumerate(texts)]
        )
    loaded_df = load_corpus(spark, str(tmp_path), format="csv")
    assert_rows(loaded_df.selectExpr("int(id)", "content"), enumerate(texts))


def test_resolves_split_from_column_directory_or_whole_corpus(spark, folder):
    df = make_df(spark, CORPUS_WITH_SPLIT_SCHEMA, [(1, "a", "train"), (2, "b", "test")])
    df.write.parquet(f"{folder}/column")
    df.createOrReplaceTempView("corpus_table")
    df.filter("split = 'test'").drop("split").write.parquet(f"{folder}/folders/test")
    df.drop("split").write.parquet(f"{folder}/whole")
    assert_rows(load_corpus(spark, f"{folder}/column", "test"), [(2, "b", "test")])
    assert_rows(
        load_corpus(spark, f"{folder}/column", schema=CORPUS_SCHEMA), [(1, "a")]
    )
    assert_rows(load_corpus(spark, "corpus_table", "test", "table"), [(2, "b", "test")])
    assert_rows(load_corpus(spark, f"{folder}/folders", "test"), [(2, "b")])
    assert_rows(load_corpus(spark, f"{folder}/whole"), [(1, "a"), (2, "b")])
    assert_rows(load_corpus(spark, f"{folder}/column", "Test", allow_empty=True), [])
    for source, split in [("column", "Test"), ("folders", "train"), ("whole", "test")]:
        with pytest.raises(UnknownSplitError):
            load_corpus(spark, f"{folder}/{source}", split)
    with pytest.raises(ValueError, match="unknown format"):
        load_corpus(spark, f"{folder}/whole", format="xml")


@pytest.mark.parametrize(
    ("train", "others"),
    [
        (
            ["train-00000-of-00001.jsonl", "train_2.jsonl"],
            ["test.jsonl", "train_b.jsonl"],
        ),
        (["train/go/data.jsonl", "train/rust/data.jsonl"], ["test/go/data.jsonl"]),
        (["data/go/data.jsonl", "data/rust/data.jsonl"], []),
    ],
)
def test_loads_only_train_files_from_published_layouts(spark, tmp_path, train, others):
    for name in train + others:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps({"content": name}))
    source = CorpusSource(str(tmp_path), format="jsonl")
    assert_rows(source.load(spark), enumerate(train))
    original_identity = source.identity(spark)
    (tmp_path / train[0]).write_text("{}")
    assert source.identity(spark) != original_identity
    with pytest.raises(UnknownSplitError):
        load_corpus(spark, str(tmp_path), "validation", "jsonl")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_line_order_is_independent_of_input_partitioning(
    spark, tmp_path, configure, as_if_large, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.files.maxPartitionBytes", 150)
    contents = {
        "train/long.txt": "".join(f"line {n % 7}\r\n" for n in range(100)),
        "train/Z 100%+é.txt": "one\rtwo\r\n\n three  still three\x0c \nlast",
        "train/deep/marked.txt": "\ufeffmarked\n\ufeffalso marked\n",
        "train/empty.txt": "",
        "train/packed.txt.gz": "\ufeffpacked\n",
        "test/other.txt": "other\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        maybe_compress = gzip.compress if name.endswith(".gz") else bytes
        (tmp_path / name).write_bytes(maybe_compress(content.encode()))
    expected_lines = [
        (name, line_no, text)
        for name, content in sorted(contents.items())
        if name.startswith("train/") and content
        for line_no, text in enumerate(
            re.sub("\r\n?", "\n", content).removesuffix("\n").split("\n"), 1
        )
    ]
    assert_rows(
        read_lines(spark, str(tmp_path)),
        [(n, *line) for n, line in enumerate(expected_lines)],
    )


def test_preserves_byte_order_mark_on_jvm_only_filesystem(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\ufeffmarked\nsecond\n")
    (tmp_path / "b.txt").write_text("plain\n")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./lines", tmp_path.as_uri()
    )
    lines_df = read_lines(spark, "viewfs://test/lines").select("example_id", "text")
    assert_rows(lines_df, enumerate(["\ufeffmarked", "second", "plain"]))


def test_preserves_json_column_order(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('\n{"text": "t", "author": "a"}\n{"extra": 1}\n')
    assert load_corpus(spark, str(tmp_path), format="jsonl").columns == [
        "text",
        "author",
        "extra",
    ]


def test_rows_without_ids_are_numbered_in_file_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    for name, values in [("b.jsonl", range(40, 60)), ("a.jsonl", range(40))]:
        (tmp_path / name).write_text(
            "".join(json.dumps({"n": n}) + "\n" for n in values)
        )
    numbered_df = number_in_file_order(
        load_corpus(spark, str(tmp_path), format="jsonl")
    )
    assert_rows(numbered_df, [(n, n) for n in range(60)])


@pytest.mark.parametrize("condition", ["true", "n % 3 = 0"])
def test_parquet_rows_are_numbered_in_file_order(
    spark, tmp_path, monkeypatch, as_if_large, condition
):
    monkeypatch.setattr("lmfeed.sources.file_order.ROWS_PER_PIECE", 16)
    for name, values in [("b", range(70, 90)), ("a+ é", range(70)), ("c", range(0))]:
        pq.write_table(
            make_arrow_table("n int", zip(values)), tmp_path / name, row_group_size=9
        )
    numbered_df = number_in_file_order(
        spark.read.parquet(str(tmp_path)).filter(condition)
    )
    assert_rows(numbered_df, enumerate(range(0, 90, 1 if condition == "true" else 3)))


TRAIN_IDS = [-7, *range(0, 220, 10), 1 << 60, (1 << 60) + 1]
TEST_IDS = [5, 15]


@pytest.fixture
def two_splits(spark):
    rows = [(n, None, "train") for n in TRAIN_IDS] + [(n, "", "test") for n in TEST_IDS]
    return make_df(spark, CORPUS_WITH_SPLIT_SCHEMA, reversed(rows))


@pytest.mark.parametrize(
    ("setting", "ids"),
    [
        ("test + train", TEST_IDS + TRAIN_IDS),
        ("train[:10%]", TRAIN_IDS[:2]),  # Round half to even: 2.5 rows -> 2
        ("train[:30%]", TRAIN_IDS[:8]),  # Round half to even: 7.5 rows -> 8
        ("train[10%:]+train[:10%]", TRAIN_IDS[2:] + TRAIN_IDS[:2]),
        ("train[3:-4]+train[-20%:]", TRAIN_IDS[3:-4] + TRAIN_IDS[-5:]),
        ("train[9:3]+test[:99]+test[0:1]", TEST_IDS + TEST_IDS[:1]),
    ],
)
def test_split_expressions_slice_and_concatenate(two_splits, setting, ids):
    assert_rows(
        select_splits(two_splits, setting).select("position", "example_id"),
        enumerate(ids),
    )


def test_string_ids_are_sliced_in_code_point_order(spark, as_if_large):
    keys = sorted(f"repo/{char}{n}" for char in "aZé😀\uffee" for n in range(60))
    corpus_df = make_df(
        spark, "key string, split string", [(key, "train") for key in reversed(keys)]
    )
    selected_df = select_splits(corpus_df, "train[10%:-7]", "key")
    assert_rows(selected_df.select("position", "key"), enumerate(keys[30:-7]))


@pytest.mark.parametrize(
    "setting", ["", "train+", "train[5]", "train[:101%]", "train[a:]", "other"]
)
def test_rejects_invalid_split_expressions(two_splits, setting):
    with pytest.raises(ValueError, match="malformed|no split"):
        select_splits(two_splits, setting)


def test_null_id_raises_instead_of_dropping_row(spark):
    corpus_df = make_df(
        spark, CORPUS_WITH_SPLIT_SCHEMA, [(1, "a", "train"), (None, "b", "train")]
    )
    with pytest.raises(ValueError, match="without a value in 'example_id'"):
        select_splits(corpus_df, "train[:100%]")


def test_json_lines_are_parsed_as_strict_json(spark):
    # Synthetic test data; the last five lines are deliberately malformed.
    lines = [
        '{"code": "first", "n": {"a": 1, "a": 2}, "code": "last"}',
        '{"code": "half \\ud800 a pair"}',
        '{"code": "long number", "n": ' + "9" * 5000 + "}",
        '{"code": "x", "n": NaN}',
        '{"code": "x",}',
        '{"code": "raw\ttab"}',
        '\ufeff{"code": "x"}',
        "\x0c",
    ]
    lines_df = make_df(
        spark, "shard_lines", [("train/a", n, line) for n, line in enumerate(lines)]
    )
    parsed = parse_json_lines(lines_df)
    expected_texts = ["last", "half \ufffd a pair", "long number"]
    assert_rows(parsed.texts.select("example_id", "text"), enumerate(expected_texts))
    assert_rows(parsed.rejected.drop("shard"), enumerate(lines[3:], 3))
    assert_rows(
        shard_schemas(lines_df), [("train/a", 8, 3, ["code", "n"], False, "code", True)]
    )


def test_json_lines_support_arbitrary_nesting_depth(spark):
    # Synthetic test data; all but the first line are deliberately malformed at the deepest level.
    leaves = ['"]\\"}"', "1,", "NaN", "["]
    lines = [
        '{"code": "x", "n": ' + '[{"a": ' * 20_000 + leaf + "}]" * 20_000 + "}"
        for leaf in leaves
    ]
    lines_df = make_df(
        spark, "shard_lines", [("train/a", n, line) for n, line in enumerate(lines)]
    )
    assert_rows(parse_json_lines(lines_df).texts.select("line_no", "text"), [(0, "x")])


def test_text_column_is_shuffled_once_for_large_shards(spark, as_if_large):
    lines_df = make_df(
        spark, "shard_lines", [("train/a", n % 3, '{"code": "x"}') for n in range(6)]
    )
    texts_df = parse_json_lines(lines_df).texts
    assert len(shuffles_with_column(texts_df, "text")) == 1
    assert_rows(texts_df.select("example_id", "line_no"), enumerate(range(3)))


@pytest.mark.parametrize(
    ("other_line", "member", "text"),
    [('{"code": 17}', "content", "text"), ('{"code": null}', "code", None)],
)
def test_text_field_is_inferred_once_from_valid_lines(spark, other_line, member, text):
    rows = [("train/a", 1, '{"content": "text"}'), ("train/b", 1, other_line)]
    parsed = parse_json_lines(make_df(spark, "shard_lines", rows))
    assert (parsed.text_member, parsed.texts.filter("example_id = 0").first().text) == (
        member,
        text,
    )
