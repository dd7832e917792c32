from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa

from lmfeed.llm import queries
from lmfeed.llm.arrays import CHUNK_BYTES
from lmfeed.llm.quality_ranker import (
    FEATURES,
    classify_quality,
    fit_ranker,
    preference_pairs,
    text_features,
)
from tests.helpers import data_dir, make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

LABELS = "doc_id bigint, quality int"
PREFERENCES = "winner bigint, loser bigint"


def make_corrupted_text(seed: int, num_corrupted: int) -> str:
    """Generate synthetic prose with ``num_corrupted`` corrupted words."""
    return prose(seed, 100).replace(" ", "$$$ ", num_corrupted)


def test_features_are_finite_and_do_not_truncate_long_text():
    long_text = prose(0, 100_000)
    features = text_features(
        pa.array([*EDGE_CASE_TEXTS, long_text + "a", long_text + "#"])
    )
    assert (
        features.shape == (len(EDGE_CASE_TEXTS) + 2, FEATURES)
        and np.isfinite(features).all()
    )
    assert (features[-1] != features[-2]).any()


def test_features_are_independent_of_batch_position():
    text = f"{prose(0, 20)}.\n" * 10
    expected = text_features(pa.array([text]))[0]
    for remaining_bytes in (1, 50, len(text) // 2, len(text) + 1):
        assert (
            text_features(pa.array(["x" * (CHUNK_BYTES - remaining_bytes), text]))[1]
            == expected
        ).all()


def test_repetition_is_counted_across_chunks():
    half = "".join(f"word{n}\n" for n in range(CHUNK_BYTES // 8))
    repeated_words, _, repeated_lines = text_features(pa.array([half * 2]))[0, 3:6] ** 2
    assert np.allclose([repeated_words, repeated_lines], 0.5)


def test_learns_ranking_from_preferences_and_applies_quantile_threshold(spark):
    train_df = documents(spark, [(n, make_corrupted_text(n, 3 * n)) for n in range(30)])
    pairs = [(a, b) for a in range(30) for b in range(a + 1, 30)] + [
        (None, 1),
        (1, 999),
    ]
    ranker = fit_ranker(train_df, make_df(spark, PREFERENCES, pairs))
    test_df = documents(
        spark, [(n, make_corrupted_text(-1, 10 * n)) for n in range(10)]
    )
    _, strengths, scores, predicted = zip(
        *collect_sorted(classify_quality(test_df, ranker, keep=0.3))
    )
    assert list(strengths) == sorted(strengths, reverse=True)
    assert predicted == (1,) * 3 + (0,) * 7 == tuple(score >= 0.5 for score in scores)


def test_fit_and_threshold_match_reference_gradient_descent_and_sort(spark):
    texts = [make_corrupted_text(n, 2 * n) for n in range(30)]
    rng = np.random.default_rng(0)
    pairs = [sorted(rng.choice(30, 2, replace=False).tolist()) for _ in range(200)]
    pairs[:20] = [pair[::-1] for pair in pairs[:20]]
    features = text_features(pa.array(texts))
    weights = np.zeros(FEATURES)
    scaled = (features - features.mean(axis=0)) / (features.std(axis=0) + 0.05)
    feature_diffs = np.array(
        [scaled[winner] - scaled[loser] for winner, loser in pairs]
    )
    for _ in range(5000):
        misrank_probs = 1 / (1 + np.exp(feature_diffs @ weights))
        weights += 0.1 * (
            misrank_probs @ feature_diffs / len(feature_diffs) - 0.05 * weights
        )
    docs = documents(spark, enumerate(texts))
    ranker = fit_ranker(docs, make_df(spark, PREFERENCES, pairs), penalty=0.05)
    _, strengths, _, predicted = zip(
        *collect_sorted(classify_quality(docs, ranker, keep=0.4))
    )
    assert np.allclose(strengths, scaled @ weights, atol=1e-4)
    assert set(np.flatnonzero(predicted)) == set(np.argsort(scaled @ weights)[-12:])


def test_prose_ranks_above_gibberish_with_same_structure(spark):
    def substitute_letters(text: str, seed: int) -> str:
        """Corrupt text with a substitution cipher, preserving word lengths and repetition."""
        letters = "".join(Random(seed).sample(ascii_lowercase, 26))
        return text.translate(str.maketrans(ascii_letters, letters + letters.upper()))

    source_df = queries.read_table(spark, data_dir("sf0.01"), "documents").filter(
        "n_chars > 1000"
    )
    texts = [
        text for _, text in collect_sorted(source_df.select("doc_id", "text"))[:400]
    ]
    rows = [
        *enumerate(texts, 1),
        *((-n, substitute_letters(text, n)) for n, text in enumerate(texts, 1)),
    ]
    docs = documents(spark, rows)
    ranker = fit_ranker(
        docs, make_df(spark, PREFERENCES, [(n, -n) for n in range(1, 301)])
    )
    strength_by_id = dict(
        collect_sorted(classify_quality(docs, ranker, 0.5).select("doc_id", "strength"))
    )
    assert (
        sum(strength_by_id[n] > strength_by_id[-n] + 1 for n in range(301, 401)) >= 97
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, make_corrupted_text(n, 0 if n % 4 else 60)) for n in range(40)]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 100), (None, rows[1][1]), rows[0]]
    label_rows = [(n, int(n % 4 > 0)) for n in range(20)]
    label_rows += [(None, 0), (21, None), (22, 0), (22, 1), (1, 1), (1, 0), (999, 1)]
    docs = documents(spark, rows + edge_cases)
    labels = add_conflicting_columns(make_df(spark, LABELS, label_rows))
    scored = classify_quality(
        docs, fit_ranker(docs, preference_pairs(labels)), labels
    ).collect()
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert [by_id[n].predicted for n in range(40)] == [
        int(n % 4 > 0) for n in range(40)
    ]
    assert by_id[None].score == by_id[1].score and by_id[100].score == by_id[101].score


def test_held_out_accuracy_per_class(spark):
    input_dir = data_dir("sf0.1")
    labels = queries.read_table(spark, input_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, input_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(
        collect_sorted(held_out_df.groupBy("quality").avg("predicted"))
    )
    assert positive_rates[0] <= 0.05 and positive_rates[1] >= 0.99


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    labels = make_df(spark, LABELS, [])
    ranker = fit_ranker(docs, preference_pairs(labels))
    assert collect_sorted(
        classify_quality(docs, ranker, labels).select("predicted")
    ) == [(1,), (1,)]
    assert collect_sorted(classify_quality(documents(spark, []), ranker, labels)) == []
