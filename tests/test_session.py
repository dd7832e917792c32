from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import lmfeed
from lmfeed.session import materialize, shared_folder
from lmfeed.sources import files


def test_materialize_writes_to_configured_checkpoint_dir(spark, folder, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: folder if "checkpoint" in key else original_get(key, *args),
    )
    df = materialize(spark.range(3))
    assert df.count() == 3 and all(folder in path for path in df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_directory_listing_handles_special_characters(spark, tmp_path):
    assert (
        files.names(spark, str(tmp_path))
        == files.names(spark, f"{tmp_path}/missing")
        == []
    )
    names = sorted(["plain", "with space", "a,b", "{braces}", "100%", "é"])
    for name in names:
        (tmp_path / name).mkdir()
    assert (
        files.names(spark, str(tmp_path))
        == files.names(spark, f"file://{tmp_path}/")
        == names
    )


def test_tasks_run_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(lmfeed.__file__).parents[1])!r})
from lmfeed import Vocabulary
from lmfeed.operators.examples import tokenize
from lmfeed.session import build_session

texts = build_session("local[1]").sql("SELECT 'Hello world' AS text")
print(tokenize(texts, "text", Vocabulary.named()).first().token_ids)
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "[15496, 995]" in result.stdout, result.stderr
