from __future__ import annotations

import pytest
import sentencepiece
from pyspark.errors import PythonException

from lmfeed.operators.corpus_reports import example_totals
from lmfeed.operators.examples import (
    ensure_tokenized,
    mask_labels,
    next_token_targets,
    select_text,
    text_targets,
)
from lmfeed.operators.user_batches import map_batches
from lmfeed.queries import read_code_split, corpus
from lmfeed.sources.tables import read_table
from lmfeed.vocabulary import Vocabulary
from tests.helpers import (
    END,
    assert_rows,
    data_dir,
    make_df,
    physical_plan,
    collect_sorted,
    tokenizer_path,
)

CORPUS_SCHEMA = "example_id bigint, content string"
TOKENIZED_SCHEMA = "example_id bigint, input_ids array<int>, attention_mask array<int>, labels array<int>"

# Each case is (text, token IDs truncated to length 8, number of next-token targets).
CASES = [
    ("Hello world", [15496, 995], 1),
    ("", [], 0),
    (None, [], 0),
    ("x", [87], 0),
    ("a b c d e f g h", [64, 275, 269, 288, 304, 277, 308, 289], 7),
    ("a b c d e f g h i", [64, 275, 269, 288, 304, 277, 308, 289], 7),
    ("def f(x):\n    return x + 1\n", [4299, 277, 7, 87, 2599, 198, 220, 220], 7),
    ("a<|endoftext|>b", [64, END, 65], 1),
    ("é😀", [2634, 47249, 222], 2),
    ("a b c d e f g😀", [64, 275, 269, 288, 304, 277, 308, 47249], 7),
]


@pytest.fixture
def texts(spark):
    return make_df(spark, CORPUS_SCHEMA, enumerate(text for text, *_ in CASES))


@pytest.mark.parametrize(
    ("schema", "row", "text"),
    [
        ("id int, content string, code string", (1, "content", None), None),
        ("id int, lang string, content string", (1, "lang", "content"), "content"),
        ("body string, Code string, id int", ("body", "Code", 1), "body"),
        (
            "id int, split string, text string, lang string",
            (1, "train", "text", "lang"),
            "text",
        ),
    ],
)
def test_text_column_is_inferred_from_schema(spark, schema, row, text):
    assert_rows(select_text(make_df(spark, schema, [row]), "id"), [(1, text)])


def test_text_column_selection_is_case_sensitive(spark):
    df = spark.sql("SELECT 1 AS example_id, 'upper' AS Code, 'lower' AS code")
    assert_rows(select_text(df), [(1, "lower")])


def test_rejects_missing_or_non_string_text_column(spark):
    with pytest.raises(ValueError, match="no string column"):
        select_text(make_df(spark, "id int, score double", []), "id")
    with pytest.raises(ValueError, match="does not hold strings"):
        select_text(make_df(spark, "id int, code int, text string", []), "id")


def test_examples_are_truncated_and_padded_to_max_length(texts, vocabulary):
    def build_expected_row(example_id, token_ids):
        input_ids = token_ids + [END] * (8 - len(token_ids))
        return (
            example_id,
            input_ids,
            [1] * len(token_ids) + [0] * (8 - len(token_ids)),
            input_ids,
        )

    expected = [
        build_expected_row(n, token_ids) for n, (_, token_ids, _) in enumerate(CASES)
    ]
    assert_rows(ensure_tokenized(texts, vocabulary, 8), expected)


def test_totals_count_non_padding_tokens_and_sum_all_ids(texts, vocabulary):
    ids = [token_id for _, token_ids, _ in CASES for token_id in token_ids]
    totals_df = example_totals(ensure_tokenized(texts, vocabulary, 8))
    assert_rows(totals_df, [(10, len(ids), sum(ids) + END * (80 - len(ids)))])


def test_eos_token_in_text_is_attended_to_but_masked_in_labels(texts, vocabulary):
    row = (
        mask_labels(ensure_tokenized(texts, vocabulary, 5), END)
        .filter("example_id = 7")
        .first()
    )
    assert row.attention_mask == [1, 1, 1, 0, 0]
    assert row.labels == [64, -100, 65, -100, -100]


def test_targets_are_the_same_with_and_without_padding(texts, vocabulary):
    targets_df = next_token_targets(ensure_tokenized(texts, vocabulary, 8), END)
    assert_rows(text_targets(texts, vocabulary, 8), collect_sorted(targets_df))
    expected_counts = [(n, count) for n, (*_, count) in enumerate(CASES) if count]
    assert_rows(targets_df.groupBy("example_id").count(), expected_counts)


@pytest.mark.parametrize(
    ("options", "length", "ids", "mask"),
    [
        ({"pad_id": 0}, 4, [15496, 995, 0, 0], [1, 1, 0, 0]),
        (
            {"padding_side": "left", "start_id": 1},
            4,
            [END, 1, 15496, 995],
            [0, 1, 1, 1],
        ),
        ({"start_id": 1, "append_end": True}, 3, [1, 15496, END], [1, 1, 1]),
        ({"start_id": 1, "append_end": True}, 1, [1], [1]),
    ],
)
def test_special_tokens_and_padding_side(texts, options, length, ids, mask):
    examples_df = ensure_tokenized(
        texts.filter("example_id = 0"), Vocabulary.named(**options), length
    )
    assert_rows(examples_df, [(0, ids, mask, ids)])


def test_left_padding_tokenizer_with_bos_token(spark, awkward_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        tokenizer_path("piece_bpe_32k.model")
    )
    expected = []
    for row in read_code_split(spark, awkward_dir).collect():
        token_ids = [1, *tokenizer.encode(row.content or "")][:256]
        pad_length = 256 - len(token_ids)
        input_ids = [2] * pad_length + token_ids
        expected.append(
            (
                row.example_id,
                input_ids,
                [0] * pad_length + [1] * len(token_ids),
                input_ids,
            )
        )
    assert_rows(corpus.prepare_with_other_tokenizer(spark, awkward_dir), expected)


def test_pretokenized_rows_pass_through_even_with_text_column(spark, vocabulary):
    rows = [(1, [1, 2, 3], [1, 1, 1], [1, None, 3]), (2, list(range(12)), None, [])]
    with_text_df = make_df(spark, TOKENIZED_SCHEMA, rows).selectExpr(
        "*", "'text' AS content"
    )
    examples_df = ensure_tokenized(with_text_df, vocabulary, 8)
    assert_rows(examples_df, rows)
    assert "Python" not in physical_plan(examples_df)


def test_error_lists_missing_training_columns(spark, vocabulary):
    with pytest.raises(ValueError, match="attention_mask, labels"):
        ensure_tokenized(
            make_df(spark, "example_id bigint, input_ids array<int>", []), vocabulary
        )


@pytest.mark.parametrize(
    "query",
    [corpus.tokenize_corpus, corpus.next_token_targets, corpus.truncation_report],
)
def test_corpus_is_tokenized_once_and_unused_columns_are_pruned(spark, query):
    plan = physical_plan(query(spark, data_dir("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
    assert "licenses" not in plan


def test_map_user_batches_limits_batch_size_and_preserves_rows(spark):
    input_dir = data_dir("sf0.01")
    result_df = corpus.map_user_batches(spark, input_dir)
    expected = [
        (
            row.example_id,
            row.lang,
            *((None, None) if row.content is None else counts(row.content)),
        )
        for row in read_table(spark, input_dir, "code_files").collect()
    ]
    assert_rows(result_df.drop("batch_rows"), expected)
    assert result_df.selectExpr("min(batch_rows) >= 1", "max(batch_rows)").first() == (
        True,
        128,
    )
    assert "licenses" not in physical_plan(result_df)


def counts(text: str) -> tuple[int, int]:
    return len(text), text.count("\n")


def test_map_batches_can_replace_columns_and_change_row_count(spark):
    corpus_df = make_df(spark, CORPUS_SCHEMA, [(1, "a\nb"), (2, "c")])

    def split_lines(batch):
        return {
            "content": [line for text in batch["content"] for line in text.splitlines()]
        }

    result_df = map_batches(
        corpus_df, split_lines, "content string", remove_columns=["example_id"]
    )
    assert_rows(result_df, [("a",), ("b",), ("c",)])
    with pytest.raises(PythonException, match="unequal columns"):
        map_batches(corpus_df, split_lines, "content string").collect()
    with pytest.raises(ValueError, match="no columns"):
        map_batches(corpus_df, split_lines, "content string", remove_columns=["other"])
