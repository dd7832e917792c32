from __future__ import annotations

import hashlib
import json
import re
from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from lmfeed.operators.batches import collate_batches
from lmfeed.operators.examples import mask_labels, measure_examples
from lmfeed.operators.schedule import (
    epoch_schedule,
    build_sharded_schedule,
    step_summary,
    training_plan,
)
from lmfeed.plans.feed import build_training_feed, export_feed, export_feed_at_stop
from lmfeed.plans.prepare import CorpusSource, refresh_token_cache
from lmfeed.settings import COUNT_SETTINGS, RunSettings
from lmfeed.sources.exports import tagged_table
from lmfeed.sources.store import Table
from tests.helpers import (
    END,
    make_arrow_table,
    assert_rows,
    make_df,
    physical_plan,
    reference_example,
    record_written_plans,
    collect_sorted,
    shuffles_with_column,
)
from tests.test_examples import CASES, CORPUS_SCHEMA, TOKENIZED_SCHEMA

SMALL_RUN_SETTINGS = RunSettings(
    max_length=8, batch_size=3, gradient_accumulation=2, save_total_limit=1
)
TEXTS = dict(enumerate(text for text, *_ in CASES))


def reference_shuffle_order(ids, epoch: int, seed: int = 42) -> list[int]:
    return sorted(
        ids, key=lambda id: hashlib.md5(f"{seed}:{epoch}:{id}".encode()).hexdigest()
    )


def reference_micro_batches(
    texts: dict[int, str | None], settings: RunSettings
) -> list[tuple]:
    """Compute the expected micro-batches for a run in plain Python."""
    rows, step = [], 0
    for epoch in range(settings.epochs):
        shuffled_ids = reference_shuffle_order(texts, epoch, settings.seed)
        for batch_index, start in enumerate(
            range(0, len(shuffled_ids), settings.batch_size)
        ):
            step += batch_index % settings.gradient_accumulation == 0
            example_ids = shuffled_ids[start : start + settings.batch_size]
            input_ids, masks, _ = map(
                list,
                zip(
                    *(
                        reference_example(texts[id], settings.max_length)
                        for id in example_ids
                    )
                ),
            )
            labels = [
                [-100 if token_id == END else token_id for token_id in row]
                for row in input_ids
            ]
            rows.append(
                (epoch, step, batch_index, example_ids, input_ids, masks, labels)
            )
    return rows


@pytest.fixture
def job(spark, tmp_path, vocabulary) -> tuple:
    """Write ``TEXTS`` to Parquet and return the leading positional arguments for a feed job."""
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMA, TEXTS.items()), tmp_path / "corpus.parquet"
    )
    source = CorpusSource(str(tmp_path / "corpus.parquet"))
    return spark, source, vocabulary, str(tmp_path / "cache"), str(tmp_path / "out")


@pytest.mark.parametrize("name", COUNT_SETTINGS)
def test_rejects_count_settings_below_one(name):
    with pytest.raises(ValueError, match=name):
        RunSettings(**{name: 0})


@pytest.mark.parametrize(
    ("examples", "batch_size", "epochs", "plan"),
    [
        (0, 1, 2, (4, 0, 0)),
        (1, 1, 2, (4, 1, 2)),
        (10, 2, 3, (8, 2, 6)),
        (1001, 1, 2, (4, 251, 502)),
    ],
)
def test_training_plan_counts_partial_last_step(
    spark, examples, batch_size, epochs, plan
):
    settings = RunSettings(batch_size=batch_size, epochs=epochs)
    assert_rows(
        training_plan(spark.range(examples), [settings]),
        [(batch_size, epochs, examples, *plan)],
    )


@pytest.mark.parametrize("partitions", [3, 80])
def test_schedule_order_is_independent_of_partition_count(spark, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    ids_df = spark.range(-500, 2501, numPartitions=partitions // 3).toDF("example_id")
    schedule_df = epoch_schedule(ids_df, RunSettings(seed=7))
    expected = [
        (id, epoch, pos, pos, epoch * 751 + pos // 4 + 1)
        for epoch in (0, 1)
        for pos, id in enumerate(
            reference_shuffle_order(range(-500, 2501), epoch, seed=7)
        )
    ]
    assert_rows(schedule_df, expected)
    assert "SinglePartition" not in physical_plan(schedule_df)


@pytest.mark.parametrize("ids", [[1, 2, 1], [1, None]])
def test_rejects_duplicate_or_null_ids(spark, ids):
    with pytest.raises(Exception, match="unique and not null"):
        epoch_schedule(make_df(spark, "example_id bigint", zip(ids))).collect()


def test_step_summary(spark, vocabulary):
    example_stats_df = measure_examples(
        make_df(spark, CORPUS_SCHEMA, TEXTS.items()), "content", vocabulary, 8
    )
    assert_rows(
        step_summary(
            example_stats_df, RunSettings(batch_size=2, gradient_accumulation=2)
        ),
        [
            (1, 0, 2, 4, 18, 15, 18),
            (2, 0, 2, 4, 17, 14, 35),
            (3, 0, 1, 2, 6, 3, 41),
            (4, 1, 2, 4, 11, 9, 52),
            (5, 1, 2, 4, 21, 16, 73),
            (6, 1, 1, 2, 9, 7, 82),
        ],
    )


def test_ragged_examples_are_padded_to_longest_in_batch(spark):
    examples_df = make_df(
        spark, TOKENIZED_SCHEMA, [(1, [4], [1], None), (2, [1, 2, 3], [1, 1, 1], [0])]
    )
    schedule_schema = (
        "example_id long, pos long, epoch int, global_step long, micro_batch long"
    )
    schedule_df = make_df(spark, schedule_schema, [(2, 0, 0, 1, 0), (1, 1, 0, 1, 0)])
    input_ids = [[1, 2, 3], [4, END, END]]
    masks = [[1, 1, 1], [1, 0, 0]]
    labels = [[1, 2, 3], [4, -100, -100]]
    batches_df = collate_batches(examples_df.join(schedule_df, "example_id"), END, 2)
    assert_rows(batches_df, [(0, 1, 0, [2, 1], input_ids, masks, labels)])


def test_padding_is_masked_at_any_position(spark):
    sequences = [
        list(ids)
        for length in range(5)
        for ids in product([7, END, None], repeat=length)
    ]
    examples_df = make_df(
        spark, "example_id bigint, input_ids array<int>", enumerate([None, *sequences])
    )
    labels = [
        None,
        *(
            [-100 if token_id == END else token_id for token_id in ids]
            for ids in sequences
        ),
    ]
    assert_rows(mask_labels(examples_df, END).drop("input_ids"), enumerate(labels))


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
@pytest.mark.parametrize(
    ("steps", "per_shard"), [(range(1, 335), 50), (range(160, 190), 1)]
)
def test_schedule_is_partitioned_by_step_range(
    spark, monkeypatch, broadcast_rows, steps, per_shard
):
    monkeypatch.setattr(
        "lmfeed.operators.schedule.MAX_BROADCAST_OFFSETS", broadcast_rows
    )
    ids_df = spark.range(1001).toDF("example_id")
    expected = [
        (id, epoch, pos, pos // 3, step, (step - steps.start) // per_shard)
        for epoch in (0, 1)
        for pos, id in enumerate(reference_shuffle_order(range(1001), epoch))
        if (step := epoch * 167 + pos // 6 + 1) in steps
    ]
    schedule_df = build_sharded_schedule(
        ids_df, ids_df, SMALL_RUN_SETTINGS, steps, per_shard
    )
    assert_rows(
        schedule_df.drop("shard").selectExpr("*", "spark_partition_id()"), expected
    )


@pytest.mark.parametrize("batch_size", [1, 2])
def test_tokens_are_shuffled_once(spark, batch_size):
    examples_df = make_df(
        spark, TOKENIZED_SCHEMA, [(n, [n], [1], [n]) for n in range(20)]
    )
    settings = RunSettings(batch_size=batch_size)
    schedule_df = build_sharded_schedule(
        examples_df, examples_df.select("example_id"), settings, range(1, 7), 2
    )
    assert (
        len(
            shuffles_with_column(
                collate_batches(schedule_df, END, batch_size), "input_ids"
            )
        )
        == 1
    )


@pytest.mark.parametrize("is_tokenized", [False, True])
def test_batch_aggregation_excludes_derivable_columns(job, monkeypatch, is_tokenized):
    if is_tokenized:
        pq.write_table(
            make_arrow_table(TOKENIZED_SCHEMA, [(1, [5], [1], [5])]), job[1].location
        )
    plans = record_written_plans(monkeypatch)
    build_training_feed(*job, SMALL_RUN_SETTINGS)
    struct_fields = re.search(r"partial_collect_list\(struct\((.*?)\)", plans[-1])[1]
    array_columns = ["input_ids", "attention_mask"] if is_tokenized else ["token_ids"]
    assert re.findall(r"(\w+)#", struct_fields) == ["pos", "example_id", *array_columns]


def test_long_pretokenized_rows_are_distributed_across_more_tasks(
    spark, vocabulary, folder, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    num_examples, length = 1100, 8192
    examples_df = spark.range(num_examples).selectExpr(
        "id AS example_id",
        f"array_repeat(int(id), {length}) AS input_ids",
        f"array_repeat(1, {length}) AS attention_mask",
    )
    export_feed(examples_df, vocabulary, folder, RunSettings(epochs=1, batch_size=2))
    paths = sorted(Path(folder).rglob("part-*.parquet"))
    batches_by_file = [
        pq.read_table(path, columns=["example_ids"])[0].to_pylist() for path in paths
    ]
    assert [
        id for batches in batches_by_file for batch in batches for id in batch
    ] == reference_shuffle_order(range(num_examples), 0)
    bytes_per_batch = 2 * 8 * length
    assert max(map(len, batches_by_file)) * bytes_per_batch <= 64 << 20


def test_feed_is_saved_with_training_plan_and_vocabulary(
    job, tmp_path, spark, vocabulary
):
    feed = build_training_feed(*job, SMALL_RUN_SETTINGS)
    assert (feed.total_examples, feed.steps_per_epoch, feed.max_steps) == (10, 2, 4)
    assert_rows(feed.batches, reference_micro_batches(TEXTS, SMALL_RUN_SETTINGS))
    (version_dir,) = (tmp_path / "out" / "manual-final").iterdir()
    assert (version_dir / "byte_bpe_50k.json").read_bytes() == vocabulary.read(spark)
    assert (
        json.loads((version_dir / "manifest.json").read_text())["properties"][
            "max_steps"
        ]
        == 4
    )


@pytest.mark.parametrize("side", ["left", "right"])
def test_batches_match_whether_padded_before_or_after_shuffle(job, side):
    spark, source, vocabulary, cache_dir, output_dir = job
    vocabulary = replace(vocabulary, padding_side=side)
    feed = build_training_feed(
        spark, source, vocabulary, cache_dir, output_dir, SMALL_RUN_SETTINGS
    )
    padded_feed = export_feed(
        feed.examples, vocabulary, output_dir, SMALL_RUN_SETTINGS, tag="padded"
    )
    assert_rows(feed.batches, collect_sorted(padded_feed.batches))


@pytest.mark.parametrize("batch_size", [1, 2])
def test_output_files_and_rows_are_sorted_by_step(job, tmp_path, batch_size):
    settings = RunSettings(max_length=4096, epochs=12, batch_size=batch_size)
    build_training_feed(*job, settings)
    paths = sorted((tmp_path / "out").rglob("part-*.parquet"))
    tables = (
        pq.read_table(path, columns=["global_step", "micro_batch"]) for path in paths
    )
    sort_keys = [tuple(row.values()) for table in tables for row in table.to_pylist()]
    assert len(paths) > 2
    assert sort_keys == [row[1:3] for row in reference_micro_batches(TEXTS, settings)]


@pytest.mark.parametrize(
    ("names", "done", "expired"),
    [
        (["manual-step3", "checkpoint-final"], 0, []),
        (["checkpoint-1", "checkpoint-3", "manual-step4"], 3, ["mine/checkpoint-1"]),
        (["checkpoint-10", "checkpoint-2"], 10, ["mine/checkpoint-2"]),
    ],
)
def test_resume_returns_only_batches_after_latest_checkpoint(
    job, spark, names, done, expired
):
    entries = [("mine", name, True, f"mine/{name}") for name in names]
    listing_df = make_df(
        spark, "output_listing", [*entries, ("other", "checkpoint-2", True, "other/2")]
    )
    all_batches = collect_sorted(build_training_feed(*job, SMALL_RUN_SETTINGS).batches)
    resumed = build_training_feed(
        *job, SMALL_RUN_SETTINGS, run_id="mine", listing=listing_df
    )
    assert resumed.cache_hit
    assert_rows(resumed.batches, [row for row in all_batches if row[1] > done])
    assert_rows(tagged_table(spark, job[-1], "final").read(), all_batches)
    expired_df = Table(spark, job[-1], "expired_checkpoints").read()
    assert [row.path for row in expired_df.collect()] == expired


@pytest.mark.parametrize(
    ("batch_size", "after_step"), [(1, 9), (1, 10), (2, 23), (2, 99)]
)
def test_resume_reads_remaining_batches_from_saved_feed_without_shuffle(
    job, tmp_path, monkeypatch, batch_size, after_step
):
    settings = RunSettings(max_length=4096, epochs=12, batch_size=batch_size)
    build_training_feed(*job, settings)
    plans = record_written_plans(monkeypatch)
    resumed = build_training_feed(
        *job, replace(settings, save_steps=7), after_step=after_step
    )
    assert (
        resumed.from_saved_feed and len(plans) == 2 and "Exchange" not in "".join(plans)
    )
    remaining_batches = [
        row for row in reference_micro_batches(TEXTS, settings) if row[1] > after_step
    ]
    assert_rows(resumed.batches, remaining_batches)
    paths = sorted(
        (tmp_path / "out" / f"manual-final-after-step{after_step}").rglob("part-*")
    )
    written_ids = [
        row for path in paths for row in pq.read_table(path)["example_ids"].to_pylist()
    ]
    assert written_ids == [row[3] for row in remaining_batches]


def test_resume_reuses_only_complete_feed_with_same_settings_and_corpus(job, tmp_path):
    def resumes_from_saved_feed(
        settings: RunSettings = SMALL_RUN_SETTINGS, texts: dict = TEXTS
    ) -> bool:
        resumed = build_training_feed(*job, settings, after_step=1)
        assert_rows(
            resumed.batches,
            [row for row in reference_micro_batches(texts, settings) if row[1] > 1],
        )
        return resumed.from_saved_feed

    build_training_feed(*job, SMALL_RUN_SETTINGS, through_step=3)
    assert not resumes_from_saved_feed()
    build_training_feed(*job, SMALL_RUN_SETTINGS)
    assert resumes_from_saved_feed()
    assert not resumes_from_saved_feed(replace(SMALL_RUN_SETTINGS, seed=1))
    updated_texts = TEXTS | {0: "edited"}
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMA, updated_texts.items()), job[1].location
    )
    assert not resumes_from_saved_feed(texts=updated_texts)


def test_feed_reflects_corpus_changes_after_cache_refresh(job):
    spark, source, vocabulary, cache_dir, output_dir = job
    changed_at = datetime(2025, 1, 1)
    changes = [
        (1, 0, changed_at, True, "train", None),
        (2, 99, changed_at, False, "train", "new file"),
    ]
    examples_df = refresh_token_cache(
        spark, source, make_df(spark, "code_changes", changes), vocabulary, cache_dir, 8
    )
    updated_texts = {id: text for id, text in TEXTS.items() if id != 0} | {
        99: "new file"
    }
    feed = export_feed(examples_df, vocabulary, output_dir, SMALL_RUN_SETTINGS)
    assert_rows(
        feed.batches, reference_micro_batches(updated_texts, SMALL_RUN_SETTINGS)
    )


def test_each_tag_is_written_to_a_separate_directory(job, spark):
    def read_saved_steps(tag):
        return {
            row.global_step
            for row in tagged_table(spark, job[-1], tag).read().collect()
        }

    build_training_feed(*job, SMALL_RUN_SETTINGS)
    step_log_df = make_df(
        spark, "step_log", [("mine", 1, 4), ("mine", 2, 3), ("other", 9, 9)]
    )
    manifest = export_feed_at_stop(
        *job, step_log_df, "mine", SMALL_RUN_SETTINGS
    ).first()
    build_training_feed(*job, SMALL_RUN_SETTINGS, through_step=1, tag=None)
    assert (manifest.folder, manifest.last_step, manifest.examples) == (
        "manual-step3",
        3,
        16,
    )
    assert list(map(read_saved_steps, ["final", "step3", None])) == [
        {1, 2, 3, 4},
        {1, 2, 3},
        {1},
    ]
    assert Path(tagged_table(spark, job[-1], None).current().folder).parent == Path(
        job[-1]
    )


def test_reports_rows_that_cannot_be_collated(job, spark):
    rows = [
        (1, [5], [1], None),
        (2, None, [1], []),
        (3, [5], [], []),
        (4, [None], [1], []),
    ]
    pq.write_table(make_arrow_table(TOKENIZED_SCHEMA, rows), job[1].location)
    assert build_training_feed(*job).total_examples == 1
    expected_rejections = [
        (2, "missing_array"),
        (3, "length_mismatch"),
        (4, "null_element"),
    ]
    assert_rows(Table(spark, job[-1], "left_out").read(), expected_rejections)
