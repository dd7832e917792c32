"""Test that files are encoded once, in parallel and in bounded batches, matching a full rebuild."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lmfeed.functions.encoding import BATCH_BYTES_PER_TEXT
from lmfeed.operators import examples
from lmfeed.operators.partitioning import plan_repartitioning
from lmfeed.plans import prepare
from lmfeed.plans.prepare import CorpusSource, prepare_corpus, refresh_token_cache
from lmfeed.sources.corpus import load_corpus
from lmfeed.sources.shard_cache import ShardCache
from lmfeed.sources.store import KeyedTable, Table
from tests.helpers import (
    assert_rows,
    make_df,
    reference_example,
    record_written_plans,
    collect_sorted,
    shuffles_with_column,
    write_shard,
)


@pytest.fixture
def corpus(tmp_path) -> Path:
    return tmp_path / "corpus"


@pytest.fixture
def run(spark, corpus, vocabulary, tmp_path):
    def run_prepare_corpus(length: int = 4, **options):
        cache_dir = str(tmp_path / "cache")
        return prepare_corpus(
            spark, str(corpus), vocabulary, cache_dir, length, **options
        )

    return run_prepare_corpus


@pytest.fixture
def stored(monkeypatch) -> list[str]:
    """Record the path of each source file whose tokens are written to the cache."""
    paths, original_store = [], ShardCache.store

    def store_spy(cache, chunk, *args):
        original_store(cache, chunk, *args)
        paths.extend(row.path for row in chunk.files.collect())

    monkeypatch.setattr(ShardCache, "store", store_spy)
    return paths


def reference_indexed_examples(
    shards: dict[str, list[str]], length: int = 4
) -> list[tuple]:
    texts = (text for name in sorted(shards) for text in shards[name])
    return [(n, *reference_example(text, length)) for n, text in enumerate(texts)]


def make_random_texts(count: int, size: int) -> list[str]:
    return [Random(n).randbytes(size // 2).hex(" ", 3) for n in range(count)]


@pytest.mark.parametrize("ending", ["parquet", "jsonl.gz", "csv"])
def test_only_new_and_modified_files_are_encoded(spark, corpus, run, stored, ending):
    def write_shards(**updates: list[str]) -> None:
        shards.update(updates)
        for name, texts in updates.items():
            write_shard(
                corpus / f"{name}.{ending}", [{"content": text} for text in texts]
            )

    shards = {}
    write_shards(
        a=["first", "same", "same"], c=["withdrawn"], d=["moves", "up"], e=["old"]
    )
    assert_rows(run().examples, reference_indexed_examples(shards))
    write_shards(b=["added", "x\r\ny", "z"], e=["new"])
    (corpus / f"c.{ending}").rename(corpus.parent / "withdrawn")
    removed_texts = shards.pop("c")
    stored.clear()
    second_run = run()
    assert sorted(stored) == [f"b.{ending}", f"e.{ending}"] and not second_run.cache_hit
    assert_rows(second_run.examples, reference_indexed_examples(shards))
    assert_rows(
        Table(spark.newSession(), second_run.entry.path).read(),
        reference_indexed_examples(shards),
    )
    assert shuffles_with_column(second_run.examples, "input_ids") == []
    statuses = ["reused", "encoded", "dropped", "reused", "encoded"]
    assert_rows(
        second_run.files, zip((f"{name}.{ending}" for name in "abcde"), statuses)
    )
    initials_expr = "left(path, 1) || left(status, 1)"
    provenance_df = second_run.examples_with_files().selectExpr(
        "example_id", initials_expr
    )
    assert_rows(provenance_df, enumerate(["ar"] * 3 + ["be"] * 3 + ["dr"] * 2 + ["ee"]))

    third_run = run()
    assert third_run.cache_hit and {
        row.status for row in third_run.files.collect()
    } == {"reused"}
    (corpus.parent / "withdrawn").rename(corpus / f"c.{ending}")
    assert_rows(
        run().examples, reference_indexed_examples(shards | {"c": removed_texts})
    )
    assert len(stored) == 2
    assert {row.status for row in run(length=5).files.collect()} == {"encoded"}


@pytest.mark.parametrize("has_ids", [False, True])
def test_retry_skips_files_cached_before_failure(
    spark, corpus, run, stored, monkeypatch, has_ids
):
    shards = {f"{n}.jsonl": [f"file {n}", None][: 1 + n % 2] for n in range(8)}
    expected = reference_indexed_examples(shards)
    ids = iter(range(len(expected)))
    for name, texts in shards.items():
        keys = ({"example_id": next(ids)} if has_ids else {} for _ in texts)
        write_shard(
            corpus / name, [key | {"content": text} for key, text in zip(keys, texts)]
        )
    monkeypatch.setattr(prepare, "FILES_PER_PIECE", 3)
    original_merge = KeyedTable.merge

    def merge_or_fail(*args):
        if stored:
            raise RuntimeError("stopped with a part written but not listed")
        original_merge(*args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "merge", merge_or_fail)
        run()
    num_cached = len(stored)
    prepared = run()
    assert 0 < num_cached < 8 and sorted(stored) == sorted(shards)
    assert prepared.files.filter("status = 'reused'").count() == num_cached
    assert_rows(prepared.examples, expected)


def test_changes_merge_into_shard_cache(spark, corpus, vocabulary, folder):
    for n in range(3):
        write_shard(
            corpus / f"{n}.parquet", [{"example_id": n, "content": f"file {n}"}]
        )
    change_rows = [
        (n, n, datetime(2025, 1, 1), n == 0, "train", "edited") for n in range(2)
    ]
    job_args = (
        CorpusSource(str(corpus)),
        make_df(spark, "code_changes", change_rows),
        vocabulary,
    )
    expected = [
        (1, *reference_example("edited", 4), 1),
        (2, *reference_example("file 2", 4), None),
    ]
    assert_rows(refresh_token_cache(spark, *job_args, f"{folder}/cache", 4), expected)


@pytest.mark.parametrize("ending", ["parquet", "jsonl"])
def test_splittable_files_are_indexed_without_copying_or_shuffling_text(
    corpus, run, configure, monkeypatch, ending
):
    configure("spark.sql.files.maxPartitionBytes", 16 << 10)
    monkeypatch.setattr("lmfeed.sources.store.MAX_BROADCAST_STRETCHES", 0)
    texts = make_random_texts(6000, 100)
    rows = [
        {"split": "train" if n % 7 else "test", "content": t}
        for n, t in enumerate(texts)
    ]
    write_shard(corpus / f"a.{ending}", rows)
    plans = record_written_plans(monkeypatch)
    assert_rows(
        run().examples,
        reference_indexed_examples({"a": [t for n, t in enumerate(texts) if n % 7]}),
    )
    (scan_plan,) = (plan for plan in plans if "content#" in plan)
    assert "ArrowEvalPython" in scan_plan and "Exchange" not in scan_plan


@pytest.mark.parametrize("ending", ["csv", "jsonl.gz", "parquet"])
def test_large_unsplittable_file_is_encoded_in_parallel(
    spark, corpus, run, configure, ending
):
    configure("spark.sql.files.maxPartitionBytes", 4 << 10)
    shards = {"large": make_random_texts(2000, 300), "small": ["stays", "in place"]}
    for name, texts in shards.items():
        write_shard(
            path := corpus / f"{name}.{ending}", [{"content": text} for text in texts]
        )
        if ending == "parquet":
            pq.write_table(pq.read_table(path), path)  # Rewrite as a single row group.
    subsets = plan_repartitioning(load_corpus(spark, str(corpus)))
    assert [(df.count(), num_tasks > 1) for df, num_tasks in subsets] == [
        (2, False),
        (2000, True),
    ]
    prepared = run()
    assert_rows(prepared.examples, reference_indexed_examples(shards))
    (part_dir,) = prepared.entry.current().parts
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(part_dir).glob("part-*"))
        < 500
    )


@pytest.mark.parametrize(
    ("text_bytes", "batch_size"), [(10, 5), (10, 128), (100_000, 16)]
)
def test_batch_size_limits_rows_and_bytes_per_arrow_batch(
    corpus, run, monkeypatch, text_bytes, batch_size
):
    @F.arrow_udf("token_ids array<int>, token_count int")
    def measure_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"token_ids": pa.list_(pa.int32()), "token_count": pa.int32()}
        )
        return pa.array([([len(texts), texts.nbytes], 2)] * len(texts), result_type)

    monkeypatch.setattr(
        examples, "encode", lambda _spark, text, *_: measure_batch(text)
    )
    rows = [{"example_id": n, "code": "x" * text_bytes} for n in range(300)]
    write_shard(corpus / "a.parquet", rows)
    max_rows, max_bytes = max(
        row[1] for row in collect_sorted(run(2, batch_size=batch_size).examples)
    )
    assert max_rows == batch_size or text_bytes > BATCH_BYTES_PER_TEXT
    assert max_bytes <= batch_size * BATCH_BYTES_PER_TEXT + text_bytes + 100
