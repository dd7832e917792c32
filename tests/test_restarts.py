from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from lmfeed.operators import restarts
from lmfeed.settings import RunSettings
from tests.helpers import assert_rows, make_df
from tests.test_feed import reference_micro_batches

BASE_TIMESTAMP = datetime(2025, 1, 1, 12)


@pytest.fixture(params=["small", "large"], autouse=True)
def planned_as(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def folders(spark, *paths: str):
    return make_df(
        spark, "output_listing", [(*path.split("/"), True, path) for path in paths]
    )


def test_checkpoint_is_classified_by_first_matching_cause(spark):
    causes = {
        "a/checkpoint-0": "unexplained",
        "a/checkpoint-14": "interval",
        "a/checkpoint-15": "alert",
        "a/checkpoint-20": "last_step",
        "a/checkpoint-50": "unexplained",
        "unregistered/checkpoint-15": "unexplained",
        "unregistered/checkpoint-50": "interval",
    }
    runs = make_df(
        spark, "train_runs", [{"run_id": "a", "save_steps": 7, "total_examples": 40}]
    )
    alert_rows = [("a", 1, 14), ("a", 1, 15), ("a", 2, 15)]
    alerts = make_df(
        spark, "run_id string, attempt bigint, global_step bigint", alert_rows
    )
    result = restarts.classify_checkpoint_causes(
        folders(spark, *causes, *causes), alerts, runs
    )
    assert_rows(result.select("path", "cause"), causes.items())


def timestamp_at_hour(hour: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hour)


def make_output_listing(spark, hours_by_path: dict[str, float]):
    rows = [
        (*path.split("/"), True, path, None, timestamp_at_hour(hour))
        for path, hour in hours_by_path.items()
    ]
    return make_df(spark, "output_listing", rows * 2)


def test_resume_audit_uses_checkpoints_known_at_launch_time(spark):
    rng = Random(5)

    def make_random_event() -> tuple[str, int, datetime]:
        ts = BASE_TIMESTAMP + timedelta(minutes=rng.randrange(40))
        return (
            rng.choice(["hot"] * 8 + ["a", "b"]),
            ts.minute + rng.randrange(-2, 3) + 2,
            ts,
        )

    saves = list(
        {save[:2]: save for save in (make_random_event() for _ in range(80))}.values()
    )
    starts = sorted(
        (make_random_event() for _ in range(120)), key=lambda start: start[2]
    )
    expected = []
    for n, (run, resume_step, started_at) in enumerate(starts):
        latest_step = max(
            (s for r, s, ts in saves + starts[:n] if r == run and ts <= started_at),
            default=0,
        )
        verdict = (
            "latest"
            if resume_step == latest_step
            else "older" if resume_step < latest_step else "unknown"
        )
        expected.append(
            (
                run,
                n,
                resume_step,
                latest_step,
                0,
                verdict,
                max(latest_step - resume_step, 0),
            )
        )
    listing = [
        (run, f"checkpoint-{s}", True, f"{run}/{s}", None, ts) for run, s, ts in saves
    ]
    launches = [
        (run, n, "host", "cpu", ts, step) for n, (run, step, ts) in enumerate(starts)
    ]
    result = restarts.audit_resume_points(
        make_df(spark, "run_launches", launches),
        make_df(spark, "output_listing", listing * 2),
        make_df(spark, "step_log", []),
    )
    assert {row[5] for row in expected} == {"latest", "older", "unknown"}
    assert_rows(result, expected)


def test_resume_audit_detects_fallback_when_skipped_checkpoint_was_rewritten_or_expired(
    spark,
):
    resume_steps = {
        "rewritten": [0, 100, 50],
        "expired": [0, 100, 50],
        "no_trace": [0, 50],
    }
    launches = [
        (run, n, "host", "cpu", timestamp_at_hour(n), step)
        for run, steps in resume_steps.items()
        for n, step in enumerate(steps, 1)
    ]
    listing = {"rewritten/checkpoint-50": 1.2, "rewritten/checkpoint-100": 3.5}
    listing |= {"expired/checkpoint-900": 9, "no_trace/checkpoint-50": 1.2}
    result = restarts.audit_resume_points(
        make_df(spark, "run_launches", launches),
        make_output_listing(spark, listing),
        make_df(
            spark,
            "step_log",
            [(run, 1, step) for run in resume_steps for step in (50, 100, 120)],
        ),
    )
    history = [(1, "latest", 0), (2, "latest", 0), (3, "older", 50)]
    expected = [(run, *row) for run in ("rewritten", "expired") for row in history]
    expected += [("no_trace", 1, "latest", 0), ("no_trace", 2, "unknown", 0)]
    assert_rows(
        result.select("run_id", "attempt", "verdict", "repeated_steps"), expected
    )


def test_interrupt_audit_requires_manual_save_from_same_launch_at_stop_step(spark):
    # (resume step, exit reason) for each launch. Attempts 1, 3 and 4 all stop at step 7.
    attempts = [(0, "interrupted")] * 2 + [(7, "interrupted")] * 2 + [(0, None)]
    launches = [
        ("a", n, "h", "cpu", timestamp_at_hour(n), s, None, reason)
        for n, (s, reason) in enumerate(attempts, 1)
    ]
    saves = {
        "a/manual-step7": 3.5,
        "a/manual-step07": 0,
        "a/checkpoint-9": 2,
        "b/manual-step9": 2,
    }
    result = restarts.audit_interrupt_saves(
        make_df(spark, "run_launches", launches),
        make_df(
            spark,
            "step_log",
            [("a", 1, 6), ("a", 1, 7), ("a", 1, 7), ("a", 2, 9), ("a", 5, 7)],
        ),
        make_output_listing(spark, saves),
    )
    unsaved = [("a", n, step, False, None) for n, step in [(1, 7), (2, 9), (4, 7)]]
    assert_rows(result, [*unsaved, ("a", 3, 7, True, "a/manual-step7")])


def test_resume_drift_matches_spliced_reference_feeds(spark):
    settings = RunSettings(max_length=1, epochs=3, batch_size=2)
    resume_step = 7
    old_ids = range(40)
    new_ids = [*range(3, 40), *range(50, 70)]
    old_feed, new_feed = (
        reference_micro_batches(dict.fromkeys(ids), settings)
        for ids in (old_ids, new_ids)
    )
    consumed = [
        id for _, step, _, ids, *_ in old_feed if step <= resume_step for id in ids
    ]
    remaining = [
        id for _, step, _, ids, *_ in new_feed if step > resume_step for id in ids
    ]
    visit_counts = [
        (id, id not in old_ids, consumed.count(id), remaining.count(id))
        for id in new_ids
    ]
    expected = [
        (*row, "skipped" if sum(row[2:]) < 3 else "repeated")
        for row in visit_counts
        if sum(row[2:]) != 3
    ]
    corpus = make_df(spark, "code_files", [(id, "train") for id in old_ids])
    change_rows = [
        (id, id, BASE_TIMESTAMP, id not in new_ids, "train")
        for id in {*old_ids} ^ {*new_ids}
    ]
    changes = make_df(spark, "code_changes", change_rows)
    assert {row[-1] for row in expected} == {"skipped", "repeated"}
    assert_rows(
        restarts.compute_resume_drift(corpus, changes, resume_step, settings), expected
    )
    assert_rows(
        restarts.compute_resume_drift(corpus, changes.limit(0), resume_step, settings),
        [],
    )
