from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from lmfeed.llm import language, queries
from lmfeed.llm.language import (
    GRAM_ORDERS,
    UNSEEN,
    fit_language_model,
    identify_language,
)
from tests.helpers import assert_rows, data_dir, make_df, physical_plan, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgü", "cc": "абвгдe"}
TRAINING_ROWS = [
    (lang, prose((lang, n), 40, letters))
    for count, (lang, letters) in zip((5, 4, 3), ALPHABETS.items())
    for n in range(count)
]


def plain_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def reference_features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predictions(texts: list[str | None]) -> list[tuple[str, float]]:
    counts = defaultdict(Counter)
    for lang, text in TRAINING_ROWS:
        for word in plain_words(text):
            for order in (0, *GRAM_ORDERS):
                counts[lang, order].update(reference_features(word, order))

    def score_word(word: str, lang: str) -> float:
        for order in (0, *GRAM_ORDERS):
            features, lang_counts = reference_features(word, order), counts[lang, order]
            known_features = [
                f
                for f in features
                if any(f in counts[other, order] for other in ALPHABETS)
            ]
            if known_features:
                log_probs = [
                    (
                        math.log(lang_counts[f] / lang_counts.total())
                        if f in lang_counts
                        else UNSEEN
                    )
                    for f in known_features
                ]
                return sum(log_probs) / len(log_probs)
        return UNSEEN

    def predict(word_counts: Counter) -> tuple[str, float]:
        scores = {
            lang: sum(
                count * score_word(word, lang) for word, count in word_counts.items()
            )
            for lang in ALPHABETS
        }
        best_lang = max(scores, key=scores.get)
        odds = [
            math.exp((score - scores[best_lang]) / word_counts.total() ** 0.5)
            for score in scores.values()
        ]
        return best_lang, 1 / sum(odds)

    return [
        predict(Counter(words)) if words else ("und", 0.0)
        for words in map(plain_words, texts)
    ]


@pytest.mark.parametrize("broadcast_cells", [language.MAX_BROADCAST_CELLS, 0])
def test_backoff_matches_reference(spark, monkeypatch, broadcast_cells):
    monkeypatch.setattr(language, "MAX_BROADCAST_CELLS", broadcast_cells)
    ignored_rows = [(None, "ggg ggg"), ("dd", None), ("dd", "123"), TRAINING_ROWS[0]]
    model = fit_language_model(
        add_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + ignored_rows)
        )
    )
    mixed_texts = [prose(n, 1 + n % 3, "abcdefgéüвгxyz").title() for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "漢字",
        TRAINING_ROWS[6][1][:9],
        *mixed_texts,
        "cd. " * 100_000 + "вгд " * 150_000,
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = collect_sorted(
        identify_language(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    assert model.languages == ["aa", "bb", "cc"]
    for (_, lang, score), expected in zip(
        actual, reference_predictions(texts), strict=True
    ):
        assert lang == expected[0] and math.isclose(score, expected[1], abs_tol=1e-4)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    labels_df = queries.read_table(spark, input_dir, "documents")
    held_out_df = (
        queries.language_id(spark, input_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_model_respects_size_limit_and_predicts_once_per_row(spark):
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS),
        docs_per_language=3,
        max_cells=180,
    )
    assert model.cells.count() == model.size <= 180
    docs_df = documents(spark, [(None, "вгд"), (1, "вгд"), (1, "вгд")])
    high_confidence_df = (
        identify_language(docs_df, model)
        .filter("score > 0.5")
        .select("doc_id", "lang_pred")
    )
    assert physical_plan(high_confidence_df).count("ArrowEvalPython") == 1
    assert_rows(high_confidence_df, [(None, "cc"), (1, "cc"), (1, "cc")])


def test_duplicates_and_null_texts_do_not_shrink_training_sample(spark):
    ignored_rows = [TRAINING_ROWS[-1], ("cc", None)] * 2000
    baseline_model, noisy_model = (
        fit_language_model(make_df(spark, LABELLED_SCHEMA, rows), docs_per_language=5)
        for rows in (TRAINING_ROWS, TRAINING_ROWS + ignored_rows)
    )
    assert noisy_model.languages == baseline_model.languages and collect_sorted(
        noisy_model.cells
    ) == collect_sorted(baseline_model.cells)


def test_adding_languages_does_not_prune_existing_features(spark):
    target_rows = [("aa", prose(0, 3000))]
    other_rows = [(f"x{n}", "xyz") for n in range(199)]
    monolingual_model, multilingual_model = (
        fit_language_model(make_df(spark, LABELLED_SCHEMA, target_rows + extra_rows))
        for extra_rows in ([], other_rows)
    )
    assert (
        multilingual_model.cells.filter(
            f"language = {multilingual_model.languages.index('aa')}"
        ).count()
        == monolingual_model.size
    )


def test_large_model_is_not_collected_and_matches_broadcast_result(spark, monkeypatch):
    def make_cjk_text(lang_index: int, seed: int, num_words: int) -> str:
        alphabet = "".join(
            map(chr, range(0x4E00 + 20 * lang_index, 0x4E00 + 20 * lang_index + 60))
        )
        return prose((lang_index, seed), num_words, alphabet).replace(" ", "")

    training_rows = [(f"x{n}", make_cjk_text(n, 0, 100)) for n in range(30)]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, training_rows))
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301",
        *(make_cjk_text(n, 1, 1 + n % 4) for n in range(30)),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, texts[-1]), (9, texts[9])])
    docs_df = docs_df.selectExpr("*", "1 AS key", "2 AS best", "3 AS `meta.url`")
    broadcast_df = identify_language(docs_df, model)
    monkeypatch.setattr(language, "MAX_BROADCAST_CELLS", model.size - 1)
    monkeypatch.setattr(language._Scorer, "of", lambda _: pytest.fail("collected"))
    joined_df = identify_language(docs_df, model)
    assert joined_df.dtypes == broadcast_df.dtypes
    assert_rows(joined_df, collect_sorted(broadcast_df))


def test_rare_features_keep_minimum_gain_regardless_of_sample_size(spark, monkeypatch):
    monkeypatch.setattr(language, "UNSEEN", math.log(0.1))
    min_gain_df = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)
    ).cells.selectExpr("min(gain)")
    assert min_gain_df.first()[0] >= math.log(10)


def test_handles_empty_training_and_input_tables(spark):
    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    predictions_df = identify_language(documents(spark, [(1, "abc")]), empty_model)
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    trained_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))
    assert collect_sorted(identify_language(documents(spark, []), trained_model)) == []
