"""Test that streaming results match batch results despite out-of-order data and restarts."""

from __future__ import annotations

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lmfeed.operators.alerts import resource_alerts
from lmfeed.operators.checkpoints import checkpoint_retention
from lmfeed.operators.losses import interval_loss
from lmfeed.operators.progress import run_progress
from lmfeed.sources.store import KeyedTable, Table
from lmfeed.sources.tables import read_stream, read_table, table_path
from lmfeed.streaming import monitoring
from lmfeed.streaming.retention import expired_checkpoints, stream_checkpoint_retention
from lmfeed.streaming.token_cache import stream_token_cache
from tests.helpers import assert_rows, reference_example, collect_sorted


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def follow(spark, awkward_dir, tmp_path, configure):
    """Stream an unordered table to a job in three batches, simulating a crash before the last."""
    configure("spark.sql.shuffle.partitions", 2)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(table_name, start_job):
        rows = pq.read_table(table_path(awkward_dir, table_name))
        batch_size = len(rows) // 3
        pq.write_table(rows[:batch_size], input_dir / "0.parquet")
        pq.write_table(rows[batch_size : 2 * batch_size], input_dir / "1.parquet")
        start_job(read_stream(spark, str(input_dir), table_name, 1)).result()
        # Simulate a crash after writing the second micro-batch but before updating the commit log.
        for commit_file in tmp_path.rglob("progress/commits/*"):
            if commit_file.name in ("1", ".1.crc"):
                commit_file.unlink()
        # The last micro-batch also duplicates the rows of the second.
        pq.write_table(rows[batch_size:], input_dir / "2.parquet")
        return start_job(read_stream(spark, str(input_dir), table_name, 1)).result()

    return run_stream


@pytest.mark.parametrize("broadcast_bytes", [10 << 20, -1])
def test_resource_alerts(follow, table, output_dir, configure, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    runs = table("train_runs")
    result = follow(
        "resource_samples",
        lambda df: monitoring.stream_resource_alerts(df, runs, output_dir),
    )
    assert_rows(
        result, collect_sorted(resource_alerts(table("resource_samples"), runs))
    )


def test_run_progress(follow, table, output_dir):
    runs = table("train_runs")
    result = follow(
        "step_log", lambda df: monitoring.stream_run_progress(df, runs, output_dir)
    )
    assert_rows(
        result, collect_sorted(run_progress(table("step_log"), runs).drop("loss_text"))
    )


@pytest.mark.parametrize("piece", [4, monitoring.STEPS_PER_PIECE])
def test_interval_loss(
    spark, follow, table, output_dir, as_if_large, monkeypatch, piece
):
    monkeypatch.setattr(monitoring, "STEPS_PER_PIECE", piece)
    runs = table("train_runs")
    result = follow(
        "step_log", lambda df: monitoring.stream_interval_loss(df, runs, output_dir)
    )
    assert_rows(result, collect_sorted(interval_loss(table("step_log"), runs)))
    assert_rows(Table(spark, output_dir, "intervals").read(), collect_sorted(result))


def test_activity_periods(follow, table, output_dir):
    periods = []
    events = collect_sorted(
        table("step_log").select("run_id", "logged_at", "global_step")
    )
    for run_id, run_events in groupby(events, itemgetter(0)):
        prev_ts = None
        for _, ts, step in run_events:
            if prev_ts is None or ts - prev_ts > timedelta(minutes=30):
                periods.append((run_id, ts, ts, step, step))
            _, start_ts, _, min_step, max_step = periods[-1]
            periods[-1], prev_ts = (
                run_id,
                start_ts,
                ts,
                min(min_step, step),
                max(max_step, step),
            ), ts
    assert_rows(
        follow(
            "step_log", lambda df: monitoring.stream_activity_periods(df, output_dir)
        ),
        periods,
    )


def test_token_cache(follow, table, output_dir, vocabulary):
    changes = sorted(
        table("code_changes").collect(), key=itemgetter("changed_at", "change_id")
    )
    expected = [
        (change.example_id, change.change_id, *reference_example(change.content, 8))
        for change in {change.example_id: change for change in changes}.values()
        if change.split == "train" and not change.is_deleted
    ]
    result = follow(
        "code_changes",
        lambda df: stream_token_cache(df, "feed", vocabulary, output_dir, 8),
    )
    assert_rows(result, expected)


def assert_retention_is_complete(spark, retained_df, table, output_dir):
    retention_df = checkpoint_retention(table("output_listing"), table("train_runs"))
    assert_rows(retained_df, collect_sorted(retention_df.filter("keep").drop("keep")))
    expired_df = spark.read.parquet(
        *expired_checkpoints(spark, output_dir).current().parts
    )
    assert_rows(
        expired_df.select("path"),
        collect_sorted(retention_df.filter("NOT keep").select("path")),
    )


def test_checkpoint_retention(spark, follow, table, output_dir, as_if_large):
    runs = table("train_runs")
    retained_df = follow(
        "output_listing", lambda df: stream_checkpoint_retention(df, runs, output_dir)
    )
    assert_retention_is_complete(spark, retained_df, table, output_dir)


def test_retention_recovers_from_failure_between_table_writes(
    spark, table, folder, output_dir, monkeypatch
):
    table("output_listing").repartition(2).write.parquet(f"{folder}/inbox")
    original_merge = KeyedTable.merge

    def merge_or_fail(self, changes, delivery):
        if Path(self.path).name == "kept" and delivery == 1:
            raise RuntimeError("stopped")
        original_merge(self, changes, delivery)

    def run_stream():
        listing = read_stream(spark, f"{folder}/inbox", "output_listing", 1)
        return stream_checkpoint_retention(
            listing, table("train_runs"), output_dir
        ).result()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "merge", merge_or_fail)
        run_stream()
    assert_retention_is_complete(spark, run_stream(), table, output_dir)


CHECKPOINT_EXPRS = (
    "true AS is_dir",
    "'checkpoint-' || step AS name",
    "run_id || '/' || step AS path",
)
EVENT_EXPRS = (
    "1L AS attempt",
    "step AS global_step",
    "TIMESTAMP_NTZ '2025-01-01' AS logged_at",
)


@pytest.mark.parametrize(
    ("name", "columns", "job"),
    [
        (
            "output_listing",
            CHECKPOINT_EXPRS,
            lambda df, path: stream_checkpoint_retention(df, None, path),
        ),
        (
            "step_log",
            EVENT_EXPRS,
            lambda df, path: monitoring.stream_interval_loss(df, None, path),
        ),
        ("step_log", EVENT_EXPRS, monitoring.stream_activity_periods),
    ],
    ids=["retention", "losses", "activity"],
)
def test_micro_batch_updates_only_affected_run_state_without_table_scans(
    spark, folder, output_dir, monkeypatch, configure, name, columns, job
):
    def process_batch(num_runs: int, step: int) -> list[tuple[int, int]]:
        df = spark.range(num_runs).selectExpr(
            "string(id) AS run_id", f"{step}L AS step"
        )
        df.selectExpr("run_id", *columns).write.parquet(f"{folder}/inbox/{step}")
        query = job(read_stream(spark, f"{folder}/inbox", name), output_dir).query
        query.awaitTermination()
        return [
            (op.numRowsUpdated, op.numRowsTotal)
            for op in query.lastProgress.stateOperators
        ]

    configure("spark.sql.shuffle.partitions", 2)
    process_batch(num_runs=3000, step=10)
    monkeypatch.setattr(
        Table, "scan", lambda *_: pytest.fail("a stored table was read")
    )
    state_metrics = process_batch(num_runs=200, step=20)
    assert state_metrics and all(
        updated == 200 and total >= 3000 for updated, total in state_metrics
    )


def test_stream_without_input_returns_empty_table(spark, table, folder, output_dir):
    events = read_stream(spark, folder + "/*.parquet", "step_log")
    job = monitoring.stream_run_progress(events, table("train_runs"), output_dir)
    assert_rows(job.result().select("run_id", "fraction_done"), [])
