from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest

from lmfeed.models import bigram, ngram, out_of_memory
from lmfeed.operators.examples import next_token_targets, text_targets
from lmfeed.queries import code_source, read_code_split, models
from lmfeed.sources.tables import read_table, read_tables
from tests.helpers import assert_rows, data_dir, make_df, collect_sorted

EXAMPLES_SCHEMA = "example_id bigint, input_ids array<int>"


def test_bigram_model_is_saved_and_reports_training_loss(spark, vocabulary, folder):
    targets_df = next_token_targets(
        make_df(spark, EXAMPLES_SCHEMA, [(1, [1, 2, 1, 3, 9, 9])]), pad_id=9
    )
    model = bigram.fit_bigram_model(targets_df, vocabulary, folder)
    assert_rows(model.pairs, [(1, 2, 1, 0.5), (1, 3, 1, 0.5), (2, 1, 1, 1.0)])
    assert model.training_loss == pytest.approx(2 * math.log(2) / 3)
    assert list(Path(folder).glob("manual-final/*/byte_bpe_50k.json"))


def test_trigram_probabilities_sum_to_one_and_prediction_is_argmax(spark, as_if_large):
    rng, token_ids = Random(5), range(9)
    sequences = [
        rng.choices(token_ids[:7], [9, 5, 3, 2, 1, 1, 1], k=12) for _ in range(15)
    ]
    counts = ngram.count_trigrams(
        make_df(spark, EXAMPLES_SCHEMA, enumerate(sequences)), pad_id=-1
    )
    trigrams = [[a, b, c] for a in token_ids for b in token_ids for c in token_ids]
    scored_df = ngram.score(
        ngram.smooth(counts, len(token_ids)),
        make_df(spark, EXAMPLES_SCHEMA, enumerate(trigrams)),
        -1,
    )
    rows = collect_sorted(
        scored_df.filter("position = 1").select(
            "example_id", "predicted_id", "probability"
        )
    )
    assert len(rows) == len(trigrams)
    for start in range(0, len(rows), len(token_ids)):
        _, predicted_ids, probs = zip(*rows[start : start + len(token_ids)])
        assert min(probs) > 0 and sum(probs) == pytest.approx(1)
        assert len(set(predicted_ids)) == 1 and probs[
            predicted_ids[0]
        ] == pytest.approx(max(probs))


def test_trigram_model_beats_unigram_baseline_on_held_out_files(spark, vocabulary):
    tables_dir = data_dir("sf0.01")
    counts_df = (
        text_targets(read_code_split(spark, tables_dir), vocabulary)
        .groupBy("target_id")
        .count()
    )
    counts = Counter(dict(counts_df.collect()))
    scored_df = models.train_next_token_model(spark, tables_dir)
    rows = scored_df.collect()
    baseline_loss = sum(
        -math.log((counts[r.target_id] + 1) / (counts.total() + 50257)) for r in rows
    )
    assert sum(-math.log(row.probability) for row in rows) < 0.75 * baseline_loss
    ((most_common_id, _),) = counts.most_common(1)
    assert sum(r.predicted_id == r.target_id for r in rows) > sum(
        r.target_id == most_common_id for r in rows
    )
    held_out_df = text_targets(
        read_code_split(spark, tables_dir, "test"), vocabulary
    ).drop("input_id")
    assert_rows(held_out_df, [row[:3] for row in rows])


def test_trigram_training_resumes_from_saved_stages(
    spark, awkward_dir, vocabulary, folder, monkeypatch
):
    def train():
        source = code_source(awkward_dir)
        return ngram.train_next_token_model(
            spark, source, vocabulary, f"{folder}/cache", folder
        )

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ngram, "smooth", simulate_failure)
        train()
    monkeypatch.setattr(ngram, "count_trigrams", simulate_failure)
    model_rows = collect_sorted(train())
    monkeypatch.setattr(ngram, "smooth", simulate_failure)
    assert_rows(train(), model_rows)


@pytest.mark.parametrize(
    "query", [models.train_next_token_model, models.predict_out_of_memory]
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])


def test_oom_model_exceeds_auc_threshold_on_later_launches(spark):
    tables_dir = data_dir("sf0.1")
    ended_df = read_table(spark, tables_dir, "run_launches").filter(
        "exit_reason IS NOT NULL"
    )
    scored_rows = (
        models.predict_out_of_memory(spark, tables_dir)
        .join(ended_df, ["run_id", "attempt"])
        .collect()
    )
    oom_risks = np.array(
        [row.risk for row in scored_rows if row.exit_reason == "out_of_memory"]
    )
    other_risks = np.array(
        [row.risk for row in scored_rows if row.exit_reason != "out_of_memory"]
    )
    assert (oom_risks[:, None] > other_risks).mean() > 0.8


def test_oom_risk_has_no_future_data_leakage(spark, awkward_dir, folder):
    launches, samples, runs = read_tables(
        spark, awkward_dir, "run_launches", "resource_samples", "train_runs"
    )
    out_of_memory.fit_memory_model(launches, samples, runs, folder)
    risks = collect_sorted(
        out_of_memory.predict_out_of_memory(launches, samples, runs, folder)
    )
    early_samples = samples.filter("global_step - resumed_from <= 50").distinct()
    unlabeled_launches = launches.drop("exit_reason", "ended_at")
    assert_rows(
        out_of_memory.predict_out_of_memory(
            unlabeled_launches, early_samples, runs, folder
        ),
        risks,
    )
    counts = Counter(row[:2] for row in early_samples.collect())
    assert len(risks) == launches.count()
    assert all(
        count == counts[run, attempt] and 0 <= risk <= 1
        for run, attempt, count, risk in risks
    )


def test_predicts_constant_low_risk_when_trained_without_oom_failures(
    spark, awkward_dir, folder
):
    launches, *feature_tables = read_tables(
        spark, awkward_dir, "run_launches", "resource_samples", "train_runs"
    )
    finished_df = launches.filter("exit_reason = 'finished'")
    out_of_memory.fit_memory_model(finished_df, *feature_tables, folder)
    risks_df = (
        out_of_memory.predict_out_of_memory(launches, *feature_tables, folder)
        .select("risk")
        .distinct()
    )
    assert_rows(risks_df, [(1 / (finished_df.count() + 2),)])
