"""Tests that compaction keeps one record per key without changing read results."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from lmfeed.operators import examples
from lmfeed.plans.prepare import CorpusSource, refresh_token_cache
from lmfeed.sources import compaction
from lmfeed.sources.compaction import compact
from lmfeed.sources.store import KeyedTable, Table
from lmfeed.sources.tables import read_stream
from lmfeed.sources.token_cache import compact_token_cache
from lmfeed.streaming.token_cache import stream_token_cache
from tests.helpers import (
    assert_rows,
    make_df,
    reference_example,
    shuffles_with_column,
    write_shard,
)
from tests.test_store import CHANGES_SCHEMA, inject_write_failure


@pytest.fixture
def table(spark, folder, monkeypatch) -> KeyedTable:
    """Return a table with 20 keys compacted into four segments."""
    monkeypatch.setattr(compaction, "SEGMENT_BYTES", 500)
    table = KeyedTable(spark, folder, key=["id"], precedence=["revision"], max_parts=2)
    table.merge(make_revision_df(spark, 0, range(20)))
    compact(table)
    monkeypatch.setattr(compaction, "SEGMENT_BYTES", 1 << 30)
    assert len(table.current().segments) == 4
    return table


def make_revision_df(spark, revision: int, ids):
    return make_df(
        spark, CHANGES_SCHEMA, [(id, revision, "value", False) for id in ids]
    ).coalesce(1)


def make_change_row(change_id: int, file_id: int, day: int, text: str | None) -> tuple:
    return change_id, file_id, datetime(2025, 1, day), text is None, "train", text


def test_out_of_order_merges_and_compactions_match_reference(spark, table, folder):
    rng, expected = Random(2), {id: (id, 0, "value", False) for id in range(20)}
    for batch_index, revision in enumerate(rng.sample(range(1, 8), 7)):
        rows = [
            (id, revision, "new", rng.random() < 0.4) for id in rng.sample(range(24), 6)
        ]
        table.merge(make_df(spark, CHANGES_SCHEMA, rows).coalesce(1))
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
        if batch_index in (1, 5):
            assert_rows(compact(Table(spark, folder)).records, expected.values())
        assert_rows(table.read(), [row[:3] for row in expected.values() if not row[3]])


def test_compaction_rewrites_only_changed_segments_and_is_idempotent(spark, table):
    initial_segments = table.current().segments
    table.merge(make_revision_df(spark, 1, [7]), delivery=3)
    result = compact(table)
    assert (result.before.records, result.after.records) == (
        21,
        20,
    ) and result.after.bytes > 0
    assert (
        sum(old != new for old, new in zip(initial_segments, table.current().segments))
        == 1
    )
    superseded_dirs = tuple(f"{folder}/" for folder in table.superseded())
    assert superseded_dirs and not any(
        path.startswith(superseded_dirs) for path in table.current().folders
    )
    version = table.current()
    rerun_result = compact(table)
    table.merge(make_revision_df(spark, 1, [7]), delivery=3)
    assert (
        table.current() == version
        and rerun_result.before == rerun_result.after == result.after
    )


def test_compaction_splits_oversized_segments(spark, table, monkeypatch):
    monkeypatch.setattr(compaction, "SEGMENT_BYTES", 1000)
    assert_rows(compact(table).records.select("id"), zip(range(20)))
    assert len(table.current().segments) == 8


@pytest.mark.parametrize("commits", [0, 3])
def test_failed_compaction_preserves_rows_and_resumes_on_retry(
    spark, table, monkeypatch, commits
):
    table.merge(make_revision_df(spark, 1, range(30)))
    original_commit, calls = Table.commit, []

    def commit_or_fail(self, version, rows, **options):
        calls.append(version)
        should_fail = len(calls) == commits + 1
        return original_commit(
            self,
            version,
            inject_write_failure(rows) if should_fail else rows,
            **options,
        )

    monkeypatch.setattr(Table, "commit", commit_or_fail)
    with pytest.raises(Exception, match="stopped"):
        compact(table)
    assert_rows(table.read(), [(id, 1, "value") for id in range(30)])
    assert_rows(compact(table).records, [(id, 1, "value", False) for id in range(30)])
    assert (
        len(calls) == 1 + 4 + 1
    )  # One commit for the changes, one per segment, one failed.


def test_merge_survives_concurrent_compaction(spark, table, folder, monkeypatch):
    table.merge(make_revision_df(spark, 1, [1]))
    original_commit = KeyedTable.commit

    def compact_before_commit(self, *args):
        compact(Table(spark, folder))
        return original_commit(self, *args)

    monkeypatch.setattr(KeyedTable, "commit", compact_before_commit)
    table.merge(make_revision_df(spark, 2, [2]))
    assert_rows(table.read().filter("revision > 0"), [(1, 1, "value"), (2, 2, "value")])


def test_token_cache_compaction_preserves_tombstones(
    spark, tmp_path, vocabulary, monkeypatch
):
    def refresh(*changes):
        changes_df = make_df(spark, "code_changes", changes)
        return refresh_token_cache(spark, source, changes_df, vocabulary, cache_dir, 4)

    source = CorpusSource(str(tmp_path / "a.parquet"))
    cache_dir = str(tmp_path / "cache")
    write_shard(
        tmp_path / "a.parquet", [{"example_id": n, "content": "old"} for n in (1, 2, 3)]
    )
    refresh(make_change_row(10, 1, 3, "edited"), make_change_row(11, 2, 5, None))
    refresh(make_change_row(12, 1, 5, "again"))
    with monkeypatch.context() as patch:
        patch.setattr(examples, "encode", lambda *_: pytest.fail("encoded again"))
        (result,) = compact_token_cache(spark.newSession(), cache_dir)
    assert (result.before.records, result.after.records) == (6, 3)
    assert result.after.files < result.before.files
    updated = reference_example("again", 4)
    original = reference_example("old", 4)
    stored_df = result.records.select(
        "example_id", "change_id", "is_deleted", "input_ids"
    )
    assert_rows(
        stored_df,
        [(1, 12, False, updated[0]), (2, 11, True, None), (3, None, None, original[0])],
    )
    examples_df = refresh(
        make_change_row(13, 2, 4, "late"), make_change_row(14, 1, 4, "late")
    )
    assert_rows(examples_df, [(1, *updated, 12), (3, *original, None)])


def test_read_after_many_changes_does_not_shuffle_tokens(
    spark, tmp_path, vocabulary, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    write_shard(
        tmp_path / "a.parquet",
        [{"example_id": n, "content": "old"} for n in range(300)],
    )
    changes_df = make_df(
        spark,
        "code_changes",
        [make_change_row(n, n, 1, "new") for n in range(100, 400)],
    )
    source = CorpusSource(str(tmp_path / "a.parquet"))
    examples_df = refresh_token_cache(
        spark, source, changes_df, vocabulary, str(tmp_path / "cache"), 4
    )
    assert shuffles_with_column(examples_df, "input_ids") == []
    assert (examples_df.count(), examples_df.filter("change_id IS NULL").count()) == (
        400,
        100,
    )


def test_stream_resumes_after_cache_compaction(spark, folder, vocabulary):
    def ingest_changes(*changes):
        make_df(spark, "code_changes", changes).write.parquet(
            f"{folder}/inbox/{changes[0][0]}"
        )
        stream_df = read_stream(spark, f"{folder}/inbox", "code_changes")
        return stream_token_cache(
            stream_df, "feed", vocabulary, f"{folder}/cache", 4
        ).result()

    ingest_changes(make_change_row(1, 1, 5, None), make_change_row(2, 2, 5, "kept"))
    assert [
        result.after.records for result in compact_token_cache(spark, f"{folder}/cache")
    ] == [2]
    examples_df = ingest_changes(
        make_change_row(3, 1, 4, "late"), make_change_row(4, 3, 6, "added")
    )
    assert_rows(
        examples_df,
        [(2, 2, *reference_example("kept", 4)), (3, 4, *reference_example("added", 4))],
    )
    assert compact_token_cache(spark, f"{folder}/missing") == []
