from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files

from pyspark.sql import functions as F

from lmfeed.llm import queries
from lmfeed.llm.quality_rules import (
    BASE_COUNTS,
    RULES,
    RuleProfile,
    apply_quality_rules,
    profile_rules,
)
from tests.helpers import assert_matches_sql, assert_rows, data_dir, physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def reference_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_python_reference(spark):
    passage = prose("passage", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9)),
        f"{passage} {prose(1, 30)}\n{passage} #*$%&|<>",
        "same\n \nsame\n \nsame\r\nother\n\n",
        f"{passage} {prose(2, 100_000)} {passage}",
        "line\n" * 50_000,
    ]
    rows = [*enumerate(texts), (None, passage), (3, "x")]
    result_df = apply_quality_rules(documents(spark, rows), report=BASE_COUNTS)
    assert_rows(
        result_df.select("doc_id", *BASE_COUNTS),
        [(n, *reference_counts(t)) for n, t in rows],
    )


def test_rule_results_match_sql_on_sample_table(spark):
    input_dir = data_dir("sf0.01")
    sql = (files("lmfeed.llm") / "quality_verdicts.sql").read_text()
    assert_matches_sql(queries.quality_rules(spark, input_dir), sql, input_dir)


def test_each_rule_rejects_matching_text(spark):
    clean_text = prose(0, 60)
    cases = {
        None: clean_text,
        "too_short": prose(0, 19),
        "repeated_passages": f"{clean_text} {clean_text}",
        "symbol_heavy": clean_text.replace(" ", "## "),
        "repeated_lines": clean_text + "\nhome\nback" * 4,
        "odd_word_length": clean_text.replace(" ", "z" * 20 + " "),
        "shouting": clean_text.upper(),
        "mostly_digits": prose(0, 60, "0123456789"),
    }
    for order in (list(RULES), list(reversed(RULES))):
        result_df = apply_quality_rules(
            documents(spark, enumerate(cases.values())), order=order
        )
        expected = [(n, rule, rule is None) for n, rule in enumerate(cases)]
        assert_rows(result_df.select("doc_id", "rejected_by", "kept"), expected)


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "all": lambda m: m["n_words"] > 0,
        "trap": lambda m: F.raise_error(m.text).isNull(),
    }
    result_df = apply_quality_rules(
        documents(spark, [(1, "word")]), rules, order=["all", "trap"]
    )
    assert_rows(result_df.select("rejected_by"), [("all",)])


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"slow": 1000.0, "quick": 10.0, "echo": 11.0, "rare": 20.0}
    outcomes = {
        frozenset({"slow", "quick", "echo"}): 50,
        frozenset({"slow"}): 40,
        frozenset({"rare"}): 2,
    }
    assert RuleProfile(costs, outcomes).order() == ["quick", "rare", "slow", "echo"]


def test_profile_measures_cost_and_selectivity(spark):
    rows = [(n, prose(n, 2000 if n % 4 else 5)) for n in range(40)]
    profile = profile_rules(documents(spark, rows))
    assert profile.outcomes == {frozenset(): 30, frozenset({"too_short"}): 10}
    assert (
        profile.nanoseconds["repeated_passages"] > profile.nanoseconds["too_short"] > 0
    )
    assert profile.order()[0] == "too_short"


def test_filter_avoids_python_udfs_and_splits_text_once(spark):
    docs = queries.read_table(spark, data_dir("sf0.001"), "documents")
    plan = physical_plan(apply_quality_rules(docs, order=["too_short"]).where("kept"))
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
