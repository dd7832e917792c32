from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from lmfeed.cli import main
from lmfeed.operators.step_log import get_latest_attempts
from lmfeed.plans.run_records import step_log_table
from lmfeed.sources.store import Table
from lmfeed.sources.tables import read_tables
from tests.helpers import assert_rows, data_dir, collect_sorted


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands {data} and {tmp} to directories and returns stdout."""

    def run_command(command: str) -> str:
        main(
            [
                arg.format(data=data_dir("sf0.001"), tmp=tmp_path)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def shards(tmp_path) -> Path:
    (tmp_path / "shards" / "train").mkdir(parents=True)
    (tmp_path / "shards" / "train" / "a.jsonl").write_text('{"code": "x = 1"}\n' * 10)
    return tmp_path / "shards"


def test_prepare_and_resume_feed(run, shards, tmp_path, vocabulary):
    (tmp_path / "runs" / "mine" / "checkpoint-2").mkdir(parents=True)
    job_args = f"{shards} --format jsonl --cache-dir {{tmp}}/cache --vocabulary {vocabulary.path}"
    assert run(f"prepare {job_args}") == "10 examples\n"
    resume_args = (
        "--output-dir {tmp}/out --epochs 3 --run-id mine --runs-root {tmp}/runs"
    )
    assert run(f"feed {job_args} {resume_args}") == "7 of 9 steps over 10 examples\n"
    assert "mine/checkpoint-2" in run("catalog {tmp}/runs --output-dir {tmp}/catalog")
    assert run(f"prepare-shards {shards} --cache-dir {{tmp}}/cache").startswith(
        "10 examples"
    )
    assert (
        run("scan {tmp}/runs --output-dir {tmp}/scan") == "1 entries, 0 state files\n"
    )
    assert (
        run(f"import {shards} --split train[:30%] --output-dir {{tmp}}/corpus")
        == "3 rows\n"
    )


def test_check_import_and_publish_dataset(run, shards):
    assert "| named|train|    1|" in run(
        f"manifest {shards} --output-dir {{tmp}}/manifest"
    )
    split_args = f"{shards} --split-files mine=train/* --split mine"
    assert (
        run(f"import {split_args} --all-columns --output-dir {{tmp}}/corpus")
        == "10 rows\n"
    )
    assert (
        run(f"publish {split_args} --rows-per-file 4 --output-dir {{tmp}}/out")
        == "10 examples\n"
    )
    assert (
        run("prepare {tmp}/out --split mine --cache-dir {tmp}/cache") == "10 examples\n"
    )


def test_refresh_and_compact_cache(run):
    job_args = "{data}/code_files.parquet --changes {data}/code_changes.parquet --cache-dir {tmp}"
    initial_output = run(f"prepare {job_args}")
    records_before, records_after = map(
        int, re.findall("records=([0-9]+)", run("compact {tmp}"))
    )
    assert (
        records_after < records_before and run(f"prepare {job_args}") == initial_output
    )


def test_validate_rows_and_merge_log(run, spark, folder):
    limit_args = "--ids 50257 --positions 1024"
    report = run(
        f"validate {{data}}/token_rows.parquet --output-dir {{tmp}}/rows {limit_args}"
    )
    valid_count, quarantined_count = map(int, re.findall("[0-9]+", report))
    tokens_df, events_df = read_tables(
        spark, data_dir("sf0.001"), "token_rows", "step_log"
    )
    assert (
        valid_count + quarantined_count == tokens_df.count()
        and 0 < quarantined_count < valid_count
    )
    run("merge-log {data}/step_log.parquet --output-dir {tmp}/log")
    assert_rows(
        step_log_table(spark, f"{folder}/log").read(),
        collect_sorted(get_latest_attempts(events_df)),
    )


def test_history_extracts_losses_and_quarantines_corrupt_state_files(
    run, spark, tmp_path
):
    # All state files, including the corrupt ones, are synthetic test data.
    valid_state = '{"global_step": 2,\n "log_history": [{"step": 2, "loss": 0.5}]}'
    states = {
        "a/checkpoint-2": valid_state,
        "a/checkpoint-4": valid_state[:-3],
        "a/checkpoint-6": "",
        "a/checkpoint-8": None,
        "b 100%/checkpoint-2": valid_state,
        "c/manual-final": valid_state,
    }
    for path, text in states.items():
        (tmp_path / "runs" / path).mkdir(parents=True)
        if text is not None:
            (tmp_path / "runs" / path / "trainer_state.json").write_text(text)
    run("history {tmp}/runs --output-dir {tmp}")
    history_df, quarantine_df = (
        Table(spark, str(tmp_path), n).read() for n in ("history", "quarantine")
    )
    assert_rows(
        history_df.select("run_id", "step", "loss"), [("a", 2, 0.5), ("b 100%", 2, 0.5)]
    )
    assert_rows(
        quarantine_df.select("path"), [("a/checkpoint-4",), ("a/checkpoint-6",)]
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("supervise --data-dir {data} --output-dir {tmp}", "status"),
        (
            "restart --data-dir {data} --output-dir {tmp} --save-total-limit 2",
            "restarts",
        ),
        ("query run_plans --data-dir {data} --store-in {tmp}/plans", "plans"),
    ],
)
def test_batch_commands_report_runs_and_write_tables(run, spark, folder, line, table):
    assert "run-main" in run(line)
    assert not Table(spark, folder, table).read().isEmpty()


@pytest.mark.parametrize(
    ("line", "table", "word"),
    [
        (
            "follow-runs progress --data-dir {data} --output-dir {tmp}/out",
            "step_log",
            "last_loss",
        ),
        (
            "follow-runs activity --data-dir {data} --output-dir {tmp}/out",
            "step_log",
            "first_at",
        ),
        ("follow-changes --cache-dir {tmp}/cache", "code_changes", "examples"),
    ],
)
def test_streaming_commands(run, tmp_path, line, table, word):
    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(data_dir("sf0.001"), f"{table}.parquet"), tmp_path / "inbox")
    assert word in run(line + " --inbox {tmp}/inbox")
