"""Test that listings are complete on every file system backend and never fully held in memory."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lmfeed.sources import storage
from lmfeed.sources.listing import list_run_folders, read_trainer_states
from lmfeed.sources.storage import (
    ENTRY_SCHEMA,
    Folder,
    list_files,
    create_local_df,
    open_folder,
)
from tests.helpers import assert_rows

PATHS = [
    *(f"wide/{n}" for n in range(30)),
    *(f"many/{n}/_hidden" for n in range(12)),
    "a/b/c/d/e/f/g/.deep",
    "odd 100%/é+",
]


@pytest.fixture(params=["mounted", "arrow", "jvm"])
def any_folder(request, spark, tmp_path) -> Folder:
    if request.param == "jvm":
        return open_folder(spark, request.getfixturevalue("jvm_only_folder"))
    mounted = open_folder(spark, str(tmp_path))
    return mounted if request.param == "mounted" else Folder(mounted.root)


@pytest.mark.parametrize(("page_rows", "room"), [(4096, 64), (5, 2)])
def test_every_file_is_listed_once(
    spark, tmp_path, monkeypatch, any_folder, page_rows, room
):
    monkeypatch.setattr(storage, "ROWS_PER_PAGE", page_rows)
    monkeypatch.setattr(storage, "FOLDERS_PER_WALK", room)
    for path in PATHS:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
        os.utime(tmp_path / path, (0, 1000))
    (tmp_path / "empty").mkdir()
    expected = [(path, len(path.encode()), 1000 * 10**9) for path in PATHS]
    assert_rows(list_files(spark, any_folder), expected)


def test_task_paginates_large_listing(spark, tmp_path):
    for n in range(100):
        (tmp_path / str(n)).touch()
    folder = open_folder(spark, str(tmp_path))
    root_df = create_local_df(spark, [("",)], "path string")

    def repeat_entries_forever(path: str):
        while True:
            yield from folder.entries(path)

    assert (
        len(
            folder.visit(
                root_df, repeat_entries_forever, ENTRY_SCHEMA, page_rows=7
            ).take(250)
        )
        == 250
    )


def test_lists_run_folders_on_jvm_only_file_system(spark, tmp_path, jvm_only_folder):
    for step in (1, 2):
        (tmp_path / "run" / f"checkpoint-{step}").mkdir(parents=True)
    (tmp_path / "run" / "checkpoint-2" / "trainer_state.json").write_text("{}")
    for step in (1, 2):
        os.utime(tmp_path / "run" / f"checkpoint-{step}", (0, 86400 * step + 0.5))
    for root in (str(tmp_path), jvm_only_folder):
        listing = list_run_folders(spark, root, with_sizes=True)
        mtimes = [datetime(1970, 1, day, 0, 0, 0, 500_000) for day in (2, 3)]
        result = listing.select(
            F.concat("run_id", F.lit(" "), "name"), "size_bytes", "modified_at"
        )
        assert_rows(
            result, zip(["run checkpoint-1", "run checkpoint-2"], [0, 2], mtimes)
        )
        assert_rows(
            read_trainer_states(spark, root), [("run/checkpoint-2", "run", "{}")]
        )
        assert list_run_folders(spark, f"{root}/missing").isEmpty()
