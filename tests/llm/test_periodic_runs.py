from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pytest

from lmfeed.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from lmfeed.llm.queries import read_table, repeating_stretches, periodic_run_report
from tests.helpers import assert_rows, data_dir, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[dict]:
    """Find periodic runs by brute force, keeping the smallest period for each span."""
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        bounds = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        long_enough = bounds[:, 1] + period - bounds[:, 0] >= max(
            min_words, min_repeats * period
        )
        for start, end in bounds[long_enough].tolist():
            periods.setdefault((start, end + period - start), period)
    runs = [
        {"start": s, "length": n, "period": period}
        for (s, n), period in periods.items()
    ]
    return sorted(runs, key=lambda run: (run["start"], run["period"]))


def reference_report(words: list[str]) -> tuple:
    runs = [tuple(run.values()) for run in reference_runs(words)]
    dropped = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return len(runs), *top_run_stats, *digests


def make_nested_repeats(rng: Random, depth: int) -> list[str]:
    """Generate a word sequence with nested repeats truncated at random positions."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: rng.randint(1, 6 * len(unit) + 1)] + make_nested_repeats(rng, 0)


def make_edge_case_texts() -> list[str]:
    rng, fibonacci = Random(3), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [*product("ab", repeat=11), fibonacci[-1], fibonacci[7] * 5, "a" * 700]
    sequences += [make_nested_repeats(rng, 1 + n % 4) for n in range(600)]
    return [" ".join(words) for words in sequences]


@pytest.mark.parametrize(
    ("min_repeats", "min_words", "tile_words"),
    [(4, 6, 4096), (4, 6, 1), (3, 1, 1), (5, 40, 16)],
)
def test_runs_match_brute_force_across_tile_sizes(
    spark, min_repeats, min_words, tile_words
):
    docs = documents(spark, enumerate(texts := make_edge_case_texts()))
    runs_df = find_periodic_runs(docs, min_repeats, min_words, tile_words)
    expected = [reference_runs(text.split(), min_repeats, min_words) for text in texts]
    assert_rows(runs_df.select("doc_id", "runs"), enumerate(expected))


def test_merges_runs_across_tiles_in_long_text(spark, as_if_large):
    page = prose("page", 30_000)
    prefix = prose("opening", 5000)
    text = f"{prefix} START {' '.join([page] * 4)} MIDDLE {'ha ' * 200_000}END"
    runs = [(5001, 120_000, 30_000), (125_002, 200_000, 1)]
    row = collapse_periodic_runs(documents(spark, [(1, text)])).first()
    assert list(map(tuple, row.runs)) == runs
    assert row.collapsed == f"{prefix} START {page} MIDDLE ha END"


def test_collapse_preserves_surrounding_whitespace(spark):
    cases = {
        " Menu:\n\tgo  up\ngo up go up go\tup go\n\nend \n": " Menu:\n\tgo  up\n\nend \n",
        "é é é é é é": "é",
        "é é é É é é é": "é é é É é é é",
        "a\u00a0a a\u00a0a a\u00a0a": "a\u00a0a a\u00a0a a\u00a0a",
    }
    collapsed_df = collapse_periodic_runs(documents(spark, enumerate(cases)))
    assert_rows(collapsed_df.select("text", "collapsed"), cases.items())


def test_processes_edge_case_and_duplicate_rows_independently(spark, as_if_large):
    tied_text = "a a a a a a x b c b c b c b c b c b c"
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(20, tied_text)] * 3, (20, "b " * 9)]
    rows += [(None, tied_text), (None, "c " * 7)]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS runs", "2 AS collapsed", "3 AS `meta.url`"
    )
    assert_rows(
        periodic_run_report(docs),
        [(doc_id, *reference_report(split_words(text))) for doc_id, text in rows],
    )
    collapsed_df = collapse_periodic_runs(docs)
    assert sorted(collapsed_df.columns) == sorted(docs.columns)
    assert_rows(
        collapsed_df.filter("doc_id < 20").select("doc_id", "collapsed"),
        enumerate(EDGE_CASE_TEXTS),
    )
    assert_rows(periodic_run_report(docs.limit(0)), [])


def test_rejects_invalid_options(spark):
    for options in ({"min_repeats": 2}, {"tile_words": 100}, {"tile_words": 0}):
        with pytest.raises(ValueError, match=next(iter(options))):
            find_periodic_runs(documents(spark, []), **options)


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.001")
    rows = collect_sorted(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *reference_report(split_words(text))) for doc_id, text in rows]
    assert_rows(repeating_stretches(spark, input_dir), expected)
