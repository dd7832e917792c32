from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from random import Random

import pytest

from lmfeed.operators import expiry
from lmfeed.operators.alerts import resource_alerts, step_actions
from lmfeed.operators.checkpoints import checkpoint_retention, latest_checkpoint
from lmfeed.operators.expiry import retention_after_each_save
from lmfeed.operators.lineage import run_lineage
from lmfeed.operators.losses import interval_loss, loss_as_of_step
from lmfeed.operators.progress import loss_text
from lmfeed.operators.step_log import get_latest_attempts
from lmfeed.plans import run_records
from lmfeed.settings import RunSettings
from lmfeed.sources.listing import list_run_folders
from lmfeed.sources.store import Table
from lmfeed.sources.tables import read_table, read_tables
from tests.helpers import assert_rows, make_df, collect_sorted


def make_step_log(spark, losses):
    return make_df(
        spark,
        "step_log",
        [("a", 1, step, None, loss) for step, loss in enumerate(losses, 1)],
    )


def test_discovers_checkpoints_in_run_directories(spark, tmp_path):
    root = tmp_path / "all runs 100%"
    suffixes = ["1000", "950", "best-70", "50", "-5", "final", "1.5", ""]
    folders = [
        *(f"a/checkpoint-{suffix}" for suffix in suffixes),
        "b/checkpoint-7",
        "b/checkpoint-007",
    ]
    for path in [*folders, "c/manual-final", "d"]:
        (root / path).mkdir(parents=True)
    for path in ("a/checkpoint-2000", "a/checkpoint-50/weights", "notes.txt"):
        (root / path).write_text("12345")

    listing = list_run_folders(spark, str(root), with_sizes=True)
    assert_rows(
        latest_checkpoint(listing),
        [("a", 1000, "a/checkpoint-1000"), ("b", 7, "b/checkpoint-7")],
    )
    retention_df = checkpoint_retention(
        listing, defaults=RunSettings(save_total_limit=3)
    )
    assert_rows(
        retention_df.filter("run_id = 'a'").select("step", "newest_rank", "keep"),
        [(1000, 1, True), (950, 2, True), (70, 3, True), (50, 4, False), (5, 5, False)],
    )
    non_empty_df = listing.filter("size_bytes > 0").select("path", "size_bytes")
    assert_rows(non_empty_df, [("a/checkpoint-2000", 5), ("a/checkpoint-50", 5)])
    assert all((root / path).is_dir() for path in folders)


def test_missing_directory_has_no_checkpoints(spark, folder):
    assert_rows(run_records.catalog_checkpoints(spark, f"{folder}/missing"), [])


@pytest.mark.parametrize("limit", [1, 5, 40])
def test_expiry_times_match_simulated_cleanup_after_each_save(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(expiry, "BLOCK_CHECKPOINTS", 16)
    rng = Random(limit)
    steps = rng.sample(range(500_000), 200)
    saved_at = {
        step: datetime(2025, 1, 1) + timedelta(hours=rng.randrange(60))
        for step in steps
    }
    expired_at, retained = dict.fromkeys(steps), []
    for now in sorted(set(saved_at.values())):
        retained = sorted(
            retained + [step for step in steps if saved_at[step] == now], reverse=True
        )
        expired_at |= dict.fromkeys(retained[limit:], now)
        retained = retained[:limit]
    rows = [
        ("a", f"checkpoint-{step}", True, f"a/{step}", 1, saved_at[step])
        for step in steps
    ]
    settings = RunSettings(save_total_limit=limit)
    result = retention_after_each_save(
        make_df(spark, "output_listing", rows), defaults=settings
    )
    assert_rows(result.select("step", "expired_at"), expired_at.items())


@pytest.mark.parametrize("limit", [1000, 1_000_000])
def test_expiry_scales_linearly_for_sparse_steps_and_any_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(expiry, "BLOCK_CHECKPOINTS", 32)
    times = (
        datetime(2025, 1, 1) + timedelta(hours=n)
        for n in Random(0).sample(range(2000), 2000)
    )
    rows = [
        ("a", f"checkpoint-{n}000000", True, f"a/{n}", 1, ts)
        for n, ts in enumerate(times)
    ]
    listing = make_df(spark, "output_listing", rows)
    settings = RunSettings(save_total_limit=limit)
    assert (
        expiry.cell_members(expiry.assign_grid_cells(listing, None, settings)).count()
        <= 4 * 2000
    )


def test_resource_monitor_counts_steps_since_process_start(spark):
    # (global step, resume step, available memory, total memory, CPU load)
    readings = [
        (49, 0, 1, 100, 99.0),
        (50, 0, 11, 100, 10.0),
        (100, 0, 12, 100, 94.9),
        (150, 0, 50, 100, 95.0),
        (200, 0, 0, 0, 10.0),
        (250, 0, 1, 100, None),
        (300, 271, 1, 100, 99.0),
        (321, 271, 1, 100, 99.0),
    ]
    samples = make_df(
        spark, "resource_samples", [("a", 1, *r[:2], None, *r[2:]) for r in readings]
    )
    alerts = resource_alerts(samples)
    flags = alerts.select("global_step", "low_memory", "high_cpu")
    assert_rows(flags, [(50, True, False), (150, False, True), (321, True, True)])
    actions = step_actions(make_step_log(spark, [None] * 500), alerts)
    assert actions.selectExpr(
        "count_if(should_save)", "count_if(should_log)"
    ).first() == (11, 51)


def test_shown_loss_is_last_non_null_loss_before_each_step(spark):
    result = loss_as_of_step(make_step_log(spark, [None, 2.5, None, 0.0, None]))
    assert_rows(
        result.select("global_step", "shown_loss"),
        enumerate([None, None, 2.5, 2.5, 0.0], 1),
    )


def test_interval_loss_excludes_incomplete_interval(spark):
    result = interval_loss(
        make_step_log(spark, [4.0, 3.0, 2.0, 1.0, 9.0]),
        defaults=RunSettings(logging_steps=2),
    )
    assert_rows(result, [("a", 2, 2, 3.5), ("a", 4, 2, 1.5)])


def test_loss_text_rounds_exact_binary_value(spark):
    cases = [
        (0.03125, "0.0312"),
        (2.00005, "2.0000"),
        (nan, "nan"),
        (-inf, "-inf"),
        (None, "-"),
    ]
    losses = make_df(spark, "loss double, text string", cases)
    assert_rows(
        losses.select(loss_text("loss"), "text"), [(text, text) for _, text in cases]
    )


def test_lineage_resolves_deep_chains_and_detects_long_cycles(spark):
    parents = {f"chain-{n}": f"chain-{n - 1}" if n else None for n in range(70)}
    parents |= {f"lost-{n}": f"lost-{n - 1}" for n in range(33)}
    parents |= {f"ring-{n}": f"ring-{(n + 1) % 9}" for n in range(12)}
    runs = make_df(spark, "run_id string, parent_run_id string", parents.items())
    events = [
        (run, 1, 10**18 if "ring" in run else 10, None, nan if "-0" in run else 1.0)
        for run in parents
    ]
    expected = [
        *(
            (f"chain-{n}", "complete", "chain-0", n, 10 * n, min(n, 1))
            for n in range(70)
        ),
        *((f"lost-{n}", "broken", "lost-0", n, 10 * n, min(n, 1)) for n in range(33)),
        *((f"ring-{n}", "cycle", None, None, None, None) for n in range(12)),
    ]
    assert_rows(run_lineage(runs, make_df(spark, "step_log", events)), expected)


def test_supervise_runs_overwrites_outputs_on_rerun(spark, awkward_dir, folder):
    runs, step_log, samples = read_tables(
        spark, awkward_dir, "train_runs", "step_log", "resource_samples"
    )
    for _ in range(2):
        status = run_records.supervise_runs(runs, step_log, samples, folder)
    assert status.count() == runs.count()
    assert_rows(
        Table(spark, folder, "alerts").read(),
        collect_sorted(resource_alerts(samples, runs)),
    )
    retained_df = (
        Table(spark, folder, "saves")
        .read()
        .filter("keep")
        .join(runs, "run_id", "left_semi")
    )
    assert_rows(
        status.selectExpr("run_id", "explode(kept_steps)"),
        collect_sorted(retained_df.select("run_id", "step")),
    )


def test_restart_lists_expired_checkpoints_excluding_resume_point(
    spark, awkward_dir, folder
):
    runs, listing = read_tables(spark, awkward_dir, "train_runs", "output_listing")
    restarts = run_records.restart_runs(runs, listing, folder).collect()
    expired = [
        row.path for row in Table(spark, folder, "expired_checkpoints").read().collect()
    ]
    assert len(expired) == sum(row.expired for row in restarts) > 0
    assert not {row.resume_path for row in restarts} & set(expired)


def test_invalid_state_files_are_quarantined(spark, folder):
    # The malformed state files are synthetic test data.
    payloads = {
        "good": '{"global_step": 2, "log_history": [{"step": 1, "loss": NaN}]}',
        "unreadable": '{"global_step": 3, "log_history": [{"step": 1, "loss": 1}',
        "no_global_step": '{"global_step": 3.0, "log_history": []}',
        "no_log_history": '{"global_step": 3}',
    }
    states = make_df(
        spark, "trainer_states", [(path, "a", text) for path, text in payloads.items()]
    )
    assert_rows(
        run_records.extract_log_history(states, folder),
        [("a", 1, nan, None, None, "good")],
    )
    invalid_rows = [
        (path, "a", path, text) for path, text in payloads.items() if path != "good"
    ]
    assert_rows(Table(spark, folder, "quarantine").read(), invalid_rows)


def test_merge_step_log_handles_late_and_duplicate_batches(spark, awkward_dir, folder):
    events = read_table(spark, awkward_dir, "step_log")
    for batch_filter in ("attempt >= 3", "attempt = 1", "attempt = 2", "attempt = 1"):
        run_records.merge_step_log(events.filter(batch_filter), folder)
    assert_rows(
        run_records.step_log_table(spark, folder).read(),
        collect_sorted(get_latest_attempts(events)),
    )
