"""Tests for report queries using small synthetic inputs and hand-computed expected values."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, log, nan

import pytest

from lmfeed.cli import QUERIES
from lmfeed.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.helpers import END, assert_rows
from tests.test_feed import reference_shuffle_order


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(name: str, **tables: list):
        return QUERIES[name](
            spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        )

    return run_query


def at(seconds: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(seconds=seconds)


def run(run_id: str, **settings) -> dict:
    return {"run_id": run_id, **settings}


def make_attempt_row(
    attempt: int, resumed_from: int, exit_reason: str | None = None, run_id: str = "a"
) -> tuple:
    return run_id, attempt, "host", "cpu", at(attempt), resumed_from, None, exit_reason


def steps(
    losses: dict | range | list, attempt: int = 1, run_id: str = "a"
) -> list[tuple]:
    """Build step log rows at two seconds per step. Loss defaults to 1.0 if only steps are given."""
    losses = losses if isinstance(losses, dict) else dict.fromkeys(losses, 1.0)
    return [
        (run_id, attempt, step, at(2 * step), loss) for step, loss in losses.items()
    ]


def make_resource_sample_rows(free_percent: dict, attempt: int = 1) -> list[tuple]:
    return [
        ("a", attempt, step, 0, at(step), free, 100, 5.0)
        for step, free in free_percent.items()
    ]


def folders(*paths: str, size: int | None = 10) -> list[tuple]:
    return [(*path.split("/"), True, path, size, at(0)) for path in paths]


def file(example_id: int, token_count: int, split: str = "train", **metadata) -> dict:
    return {
        "example_id": example_id,
        "split": split,
        "content": " a" * token_count,
        **metadata,
    }


def test_alert_episodes(report):
    free_percent = {50: 11, 75: 90, 100: None, 150: 5, 200: 12, 250: 1}
    result = report(
        "alert_episodes", resource_samples=make_resource_sample_rows(free_percent) * 2
    )
    assert_rows(
        result, [("a", 1, 50, 150, 2, 0.05, True), ("a", 1, 250, 250, 1, 0.01, False)]
    )


def test_batch_size_sweep(report):
    rows = [
        (id, [7] * size)
        for id, size in zip(reference_shuffle_order([1, 2, 3], 0), (1, 5, 2))
    ]
    single_batch_rows = [(size, 1, 1, 15, 7, 15) for size in (4, 8, 16, 32)]
    result = report("batch_size_sweep", token_rows=[*rows, (4, None)])
    assert_rows(result, [(1, 3, 1, 8, 0, 5), (2, 2, 1, 12, 4, 10), *single_batch_rows])


def test_checkpoint_loss(report):
    history = '[{"loss": 3, "step": 9}, {"loss": 0, "step": 4}, {"train_loss": 1}]'
    states = {
        "whole": f'{{"log_history": {history}}}',
        "cut": f'{{"log_history": {history}',
        "bare": '{"log_history": [{"loss": NaN, "step": 1.0}]}',
        "huge": '{"seed": ' + "9" * 5000 + "}",
    }
    result = report(
        "checkpoint_loss", trainer_states=[(p, "a", text) for p, text in states.items()]
    )
    expected = [
        ("whole", "a", True, 3, 0.0, 4),
        ("cut", "a", False, None, None, None),
        ("bare", "a", True, 1, nan, None),
        ("huge", "a", True, 0, None, None),
    ]
    assert_rows(result, expected)


def test_data_seen_by_repo(report):
    corpus = [
        file(1, 1, repo_name="r"),
        file(2, 0, repo_name="r"),
        file(3, 1),
        file(4, 1, "test"),
    ]
    listing = folders("run-main/checkpoint-1", "other/checkpoint-2")
    result = report("data_seen_by_repo", code_files=corpus, output_listing=listing)
    assert_rows(result, [("r", 2, 2, 2, 1, 1), (None, 1, 1, 1, 1, 1)])


def test_forecast_final_loss(report):
    curve = {step: 8 / step**0.5 for step in range(1, 21)}
    events = (
        steps(range(1, 9))
        + steps(curve | {21: 0.0}, 2)
        + steps(range(1, 20), run_id="short")
    )
    runs = [run("a", trainer_max_steps=400)]
    result = report("forecast_final_loss", step_log=events, train_runs=runs)
    assert_rows(result, [("a", 20, -0.5, log(8), 0.4)])


def test_label_masking_audit(report):
    rows = [
        (1, [5, 6, END, END], [1, 1, 1, 0], [-100, 6, END, -100]),
        (2, [5, END], [1, 0], [5, -100]),
        (3, [5], [1, 1], [5]),
    ]
    assert_rows(
        report("label_masking_audit", token_rows=rows), [(None, 3, 1, 6, 1, 1, 1, 1)]
    )


def test_logged_loss_with_alerts(report):
    result = report(
        "logged_loss_with_alerts",
        step_log=steps({1: 1.0, 2: inf, 3: 2.0, 4: 7.0, 5: None, 8: nan, 9: 1.0}),
        resource_samples=make_resource_sample_rows({3: 1, 6: 50}),
        train_runs=[run("a", logging_steps=4, check_every=3)],
    )
    assert_rows(
        result,
        [("a", 1, 3, True, 1.5), ("a", 1, 4, False, 7.0), ("a", 1, 8, False, None)],
    )


def test_loss_by_language(report):
    order = reference_shuffle_order(range(5), 0)
    languages = ["go", "go", None, None, "go"]
    corpus = [
        file(id, n, lang=lang) for id, n, lang in zip(order, [3, 2, 1, 0, 2], languages)
    ]
    events = steps({1: 2.0, 2: 6.0, 3: nan}, run_id="run-main")
    result = report("loss_by_language", code_files=corpus, step_log=events)
    assert_rows(result, [(0, "go", 3, 4, 3.0), (0, None, 2, 0, None)])


def test_loss_spike_examples(report):
    losses = {1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 6.0, 6: 4.0, 7: 3.4, 13: 99.0}
    result = report(
        "loss_spike_examples",
        code_files=[file(id, 1, repo_name="r", file_path="f") for id in range(24)],
        step_log=steps(losses, run_id="run-main"),
    )
    assert_rows(
        result,
        [
            (6, id, 0, 4.0, 2.0, "r", "f")
            for id in reference_shuffle_order(range(24), 0)[20:]
        ],
    )


def test_lost_work(report):
    result = report(
        "lost_work",
        run_launches=[
            make_attempt_row(1, 0),
            make_attempt_row(2, 8),
            make_attempt_row(3, 5),
        ],
        step_log=steps(range(1, 11)) * 2 + steps([9], 2),
    )
    expected = [
        ("a", 1, 10, 5, 5, 8.0),
        ("a", 2, 1, 5, 1, 0.0),
        ("a", 3, 0, None, 0, 0.0),
    ]
    assert_rows(result, expected)


def test_max_length_sweep(report):
    result = report(
        "max_length_sweep", code_files=[file(1, 0), file(2, 3), file(3, 1030)]
    )
    expected = [(2, 4, 1029, 2, 2), (3, 6, 1027, 3, 1), (1024, 1027, 6, 2045, 1)]
    assert_rows(result.filter("max_length IN (2, 3, 1024)"), expected)


def test_memory_threshold_sweep(report):
    exit_reasons = ["out_of_memory", "out_of_memory", "finished", None]
    result = report(
        "memory_threshold_sweep",
        run_launches=[
            make_attempt_row(n, 0, reason) for n, reason in enumerate(exit_reasons, 1)
        ],
        resource_samples=make_resource_sample_rows({50: 10, 100: 5})
        + make_resource_sample_rows({50: 10}, 3)
        + make_resource_sample_rows({50: 10}, 4),
    )
    expected = [(5, 0, 0, 2, 0), (6, 1, 1, 1, 0), (11, 4, 1, 1, 1)]
    assert_rows(result.filter("threshold_percent IN (5, 6, 11)"), expected)


def test_missed_saves(report):
    events = steps([50, 100, 150, 170]) + steps([100], 2) + steps([49], run_id="b")
    result = report(
        "missed_saves", step_log=events, output_listing=folders("a/checkpoint-60")
    )
    assert_rows(result, [("a", 60, 2, 100, 150, 110)])


def test_rank_runs_by_loss(report):
    curves = {
        "a": {step: float(step) for step in range(1, 13)},
        "b": {1: 0.0, 2: nan},
        "c": {1: nan, 2: 7.5},
    }
    result = report(
        "rank_runs_by_loss",
        step_log=[
            event
            for name, curve in curves.items()
            for event in steps(curve, run_id=name)
        ],
        train_runs=[run(name, dataset_id="d", model_name="m") for name in "abcd"],
    )
    expected = [
        ("a", 12, 7.5, False, 1),
        ("c", 2, 7.5, False, 2),
        ("b", 1, 0.0, True, 3),
    ]
    assert_rows(result.drop("dataset_id", "model_name"), expected)


def test_resumable_checkpoints(report):
    states = {
        10: '{"global_step": 10}',
        20: '{"global_step": 20.0}',
        30: '{"global_step": 30',
    }
    result = report(
        "resumable_checkpoints",
        output_listing=folders(
            *(f"a/checkpoint-{step}" for step in states), "b/checkpoint-5"
        ),
        trainer_states=[
            (f"a/checkpoint-{step}", "a", text) for step, text in states.items()
        ],
    )
    expected = [
        ("a", "a/checkpoint-30", 30, "a/checkpoint-10", 10, 20),
        ("b", "b/checkpoint-5", 5, None, 0, 5),
    ]
    assert_rows(result, expected)


def test_run_outcomes(report):
    listing = folders("a/manual-final", "b/checkpoint-50", "b/manual-step57")
    listing += folders("c/checkpoint-50", "c/manual-step7", "d/checkpoint-final")
    result = report(
        "run_outcomes", output_listing=listing, train_runs=list(map(run, "abcd"))
    )
    expected = [
        ("a", "finished", None, None, 0),
        ("b", "interrupted", 50, 57, 7),
        ("c", "resumable", 50, 7, 0),
        ("d", "nothing_saved", None, None, 0),
    ]
    assert_rows(result, expected)


def test_run_plans(report):
    runs = [
        run("a", total_examples=1001, trainer_max_steps=500),
        run("b", total_examples=0, batch_size=3, trainer_max_steps=0),
        run("c", total_examples=5, epochs=0),
    ]
    expected = [
        ("a", 4, 251, 502, -2),
        ("b", 12, 0, 0, None),
        ("c", None, None, None, None),
    ]
    assert_rows(report("run_plans", train_runs=runs), expected)


def test_run_time_left(report):
    events = steps([1, 40]) + steps([11, 15], 2) + steps([3], run_id="b")
    result = report(
        "run_time_left", step_log=events, train_runs=[run("a", total_examples=97)]
    )
    assert_rows(result, [("a", 2, 15, 50, 2.0, 70.0), ("b", 1, 3, None, None, None)])


def test_save_interval_sweep(report):
    result = report(
        "save_interval_sweep",
        run_launches=[
            make_attempt_row(1, 0, "error"),
            make_attempt_row(2, 50, "preempted"),
            make_attempt_row(3, 50, "finished"),
        ],
        step_log=steps([64]) + steps([77], 2) + steps([105], 3),
    )
    expected = [
        (10, 13, 11, 7, 0),
        (25, 5, 16, 14, 0),
        (50, 2, 41, 27, 1),
        (100, 1, 91, 64, 2),
    ]
    assert_rows(result, [*expected, (250, 0, 91, 64, 2), (500, 0, 91, 64, 2)])


def test_stale_cache_entries(report):
    changes = [
        (1, 1, at(0), False, "train", " a" * 299 + " b"),
        (2, 2, at(0), False, "train", " a" * 255),
        (3, 3, at(9), False, "test", ""),
        (4, 3, at(0), False, "train", ""),
        (5, 4, at(0), False, "train", None),
        (6, 5, at(0), True, "train", None),
    ]
    corpus = [file(id, 300) for id in (1, 2, 3)]
    result = report("stale_cache_entries", code_files=corpus, code_changes=changes)
    assert_rows(result, enumerate(["unaffected", "stale", "orphaned", "missing"], 1))


def test_stale_cache_launches(report):
    base_settings = {"dataset_id": "d", "model_name": "m"}
    runs = [
        run("a", **base_settings),
        run("b", **base_settings, max_length=256, split="train"),
        run("c", **base_settings, max_length=512, split="test"),
        run("d", **base_settings, max_length=512, cache_dir="own"),
    ]
    launches = [make_attempt_row(1, 0, run_id=name) for name in "dcba"]
    result = report("stale_cache_launches", train_runs=runs, run_launches=launches)
    assert_rows(result, [("c", 1, "host", "a", ["max_length", "split"])])


def test_step_log_gaps(report):
    events = steps({13: 1.0, 14: None, 18: 1.0}) + steps([16], 2)
    result = report(
        "step_log_gaps", step_log=events, run_launches=[make_attempt_row(1, 10)]
    )
    assert_rows(result, [("a", 1, 11, 12, 2), ("a", 1, 15, 17, 3)])


def test_storage_by_team(report):
    listing = folders(
        "a/checkpoint-9", "a/checkpoint-10", "a/checkpoint-2", "a/manual-final"
    )
    result = report(
        "storage_by_team",
        output_listing=listing * 2 + folders("b/logs", size=None),
        train_runs=[run("a", team="red", save_total_limit=1)],
    )
    entry_counts = {"kept": 1, "expired": 2, "manual": 1}
    red_team_rows = [("red", kind, n, 1, 10 * n, 0) for kind, n in entry_counts.items()]
    assert_rows(result, [*red_team_rows, (None, "other", 1, 1, 0, 1)])


def test_throughput_by_setting(report):
    events = [*steps([1, 2, 4]), ("a", 1, 5, at(14), 1.0), ("a", 1, 6, at(13), 1.0)]
    result = report(
        "throughput_by_setting",
        step_log=events,
        run_launches=[make_attempt_row(1, 0)],
        train_runs=[run("a", model_name="m", max_length=0, batch_size=2)],
    )
    assert_rows(result, [("cpu", "m", 256, 1, 2, 4.0, 512.0)])


def test_truncation_report(report):
    corpus = [file(1, 399, lang="go"), file(2, 1, lang="go"), file(3, 0, "test")]
    expected = [
        ("train", "go", 2, 400, 257, 255, 255, 1, 1, 0.6425),
        ("test", None, 1, 0, 0, 256, 0, 0, 1, None),
    ]
    assert_rows(report("truncation_report", code_files=corpus), expected)


def test_validate_run_settings(report):
    runs = [
        run(
            "sound",
            model_name="m",
            max_length=512,
            memory_threshold=1.0,
            cpu_threshold=0,
        ),
        run("a", model_name="m", max_length=513, epochs=0, memory_threshold=nan),
        run("b", model_name="M", cpu_threshold=101),
    ]
    expected = [
        ("a", "max_length", "exceeds_context"),
        ("a", "epochs", "below_one"),
        ("a", "memory_threshold", "out_of_range"),
        ("b", "model_name", "unknown_model"),
        ("b", "cpu_threshold", "out_of_range"),
    ]
    result = report(
        "validate_run_settings", train_runs=runs, base_models=[("m", 512, 1)]
    )
    assert_rows(result, expected)
