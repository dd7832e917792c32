from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

from lmfeed.sources.store import KeyedTable, Table
from tests.helpers import assert_rows, make_df, physical_plan

CHANGES_SCHEMA = "id int, revision int, value string, is_deleted boolean"


def inject_write_failure(df):
    """Add a filter that raises on evaluation, so writing the DataFrame fails."""
    return df.filter("assert_true(rand() > 1, 'stopped') IS NULL")


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, folder):
    table = Table(spark, folder, "numbers")
    assert not table.exists()
    assert_rows(table.read(if_absent="id bigint"), [])
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.replace(spark.range(2))
    first_snapshot_dir = table.current().folder
    table.replace(
        spark.range(5, 6), side_files={"note.txt": b"note"}, properties={"n": 1}
    )
    assert_rows(table.read(), [(5,)])
    assert_rows(first_snapshot, [(0,), (1,)])
    assert Path(table.current().folder, "note.txt").read_bytes() == b"note"
    assert table.current().properties == {"n": 1}
    assert table.superseded() == [first_snapshot_dir]


def test_failed_merge_leaves_table_unchanged_and_retry_succeeds(spark, folder):
    table = KeyedTable(spark, f"file://{folder}", key=["id"], precedence=["revision"])
    table.merge(make_df(spark, CHANGES_SCHEMA, [(1, 1, "old", False)]))
    changes = make_df(
        spark, CHANGES_SCHEMA, [(1, 2, "new", False), (2, 1, "added", False)]
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge(inject_write_failure(changes.repartition(2)), delivery=1)
    assert_rows(table.read(), [(1, 1, "old")])
    table.merge(changes, delivery=1)
    assert_rows(table.read(), [(1, 2, "new"), (2, 1, "added")])


def test_read_by_path_applies_changes_to_base_table(spark, folder):
    base = Table(spark, f"file://{folder}")
    base.replace(
        make_df(spark, "id int, value string", [(1, "kept"), (2, "old"), (3, "gone")])
    )
    overlay = KeyedTable(
        spark, base.path, "live", key=["id"], precedence=["revision"], base=base
    )
    overlay.merge(
        make_df(spark, CHANGES_SCHEMA, [(2, 1, "new", False), (3, 1, None, True)])
    )
    assert_rows(Table(spark, folder, "live").read(), [(1, None, "kept"), (2, 1, "new")])


def test_replayed_batch_is_not_rewritten(spark, folder):
    table = KeyedTable(spark, folder, key=["id"])
    for _ in range(2):
        table.merge(spark.range(3), delivery=0)
    assert len(table.current().parts) == 1


@pytest.mark.parametrize("precedence", [["revision"], []])
def test_repeated_merges_match_reference_dict_and_respect_max_parts(
    spark, folder, precedence
):
    rng, expected = Random(1), {}
    table = KeyedTable(spark, folder, key=["id"], precedence=precedence, max_parts=3)
    for revision in rng.sample(range(9), 9):
        ids = rng.sample(range(12), 5)
        rows = [(id, revision, f"value {revision}", rng.random() < 0.3) for id in ids]
        table.merge(make_df(spark, CHANGES_SCHEMA, rows).coalesce(1))
        for row in rows:
            expected[row[0]] = (
                max(row, expected.get(row[0], row)) if precedence else row
            )
        result = Table(spark, folder).read()
        assert_rows(result, [row[:3] for row in expected.values() if not row[3]])
        assert len(table.current().parts) <= 3


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, folder, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    table = KeyedTable(spark, folder, key=["id"], max_parts=2)
    table.merge(spark.range(20_000).selectExpr("id", "md5(string(id)) AS value"))
    large_part = table.current().parts[0]
    for value in "abc":
        table.merge(spark.sql(f"SELECT 7L AS id, '{value}' AS value"))
    assert table.current().parts[0] == large_part
    assert "LeftAnti, BuildRight" in physical_plan(table.read())
    assert_rows(table.read().filter("length(value) = 1"), [(7, "c")])
    assert table.read().count() == 20_000
