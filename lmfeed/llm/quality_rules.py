"""Rule-based quality filtering as a short-circuit cascade, using only Spark SQL functions.

Rules are profiled on a sample and ordered by rejections per unit of time. Evaluation stops at the
first rule that rejects a document. The order never affects which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmfeed.llm.columns import WORD_PATTERN, let, words
from lmfeed.operators.partitioning import repartition_if_needed

WINDOW_WORDS = 8
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class TextMetrics:
    """Look up a text's ``METRICS`` by name. Metrics not in ``known`` are computed on each use."""

    text: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return self.known[name] if name in self.known else METRICS[name](self)

    def sharing(
        self, names: Sequence[str], body: Callable[[TextMetrics], Column]
    ) -> Column:
        """Evaluate ``body`` with each metric in ``names`` precomputed once."""
        if not names:
            return body(self)

        def bind_metric(value: Column) -> Column:
            return TextMetrics(self.text, {**self.known, names[0]: value}).sharing(
                names[1:], body
            )

        return let(self[names[0]], bind_metric)


def _count_ascii(text: Column, char_class: str) -> Column:
    stripped = F.regexp_replace(text, f"[{char_class}]+", "")
    return (F.octet_length(text) - F.octet_length(stripped)).cast("bigint")


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_duplicate_lines(text: Column) -> Column:
    def count_adjacent_duplicates(lines: Column) -> Column:
        return F.size(F.filter(lines, lambda line, i: line == F.get(lines, i - 1)))

    lines = F.sort_array(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    return let(lines, count_adjacent_duplicates).cast("bigint")


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A cheap hash check rules out most texts."""
    first_words = F.slice(
        all_words, 1, F.greatest(F.size(all_words) - WINDOW_WORDS + 1, F.lit(0))
    )

    def get_ngram(start: Column) -> Column:
        return F.slice(all_words, start + 1, WINDOW_WORDS)

    def to_struct(_: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_dup_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(first_words, lambda _, start: F.xxhash64(get_ngram(start)))
    exact = let(
        let(F.sort_array(F.transform(first_words, to_struct)), find_dup_starts),
        count_covered,
    )
    return F.when(_count_duplicates(hashes) == 0, 0).otherwise(exact).cast("bigint")


METRICS: dict[str, Callable[[TextMetrics], Column]] = {
    "words": lambda m: words(m.text),
    "n_words": lambda m: F.size(m["words"]).cast("bigint"),
    "word_chars": lambda m: F.length(F.concat_ws("", m["words"])).cast("bigint"),
    "n_lines": lambda m: F.regexp_count(m.text, F.lit(WORD_PATTERN + r"[^\n]*")).cast(
        "bigint"
    ),
    "n_dup_lines": lambda m: _count_duplicate_lines(m.text),
    "n_repeat_words": lambda m: let(m["words"], _count_repeated_words),
    "n_symbols": lambda m: _count_ascii(m.text, "#*$%&|<>"),
    "n_capitals": lambda m: _count_ascii(m.text, "A-Z"),
    "n_digits": lambda m: _count_ascii(m.text, "0-9"),
}

# A rule is a predicate that is true when the text should be rejected.
Rule = Callable[[TextMetrics], Column]
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbol_heavy": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "odd_word_length": lambda m: ~m["word_chars"].between(
        2 * m["n_words"], 15 * m["n_words"]
    ),
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "mostly_digits": lambda m: 2 * m["n_digits"] > m["word_chars"],
}


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: mean runtime per rule and document count per set of failed rules."""

    nanoseconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Order rules by rejections per cost, counting only documents that pass earlier rules."""
        remaining, order = dict(self.outcomes), []
        rules_by_cost = sorted(self.nanoseconds, key=self.nanoseconds.get)

        def rejections_per_ns(rule: str) -> float:
            rejected = sum(
                count for failed, count in remaining.items() if rule in failed
            )
            return rejected / max(self.nanoseconds[rule], 1.0)

        while rules_by_cost:
            order.append(best := max(rules_by_cost, key=rejections_per_ns))
            rules_by_cost.remove(best)
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if best not in failed
            }
        return order


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> RuleProfile:
    """Run and time every rule on about ``sample_rows`` random documents, in one job.

    Metrics in ``report`` are computed for every document anyway, so rule timings exclude them.
    """

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
            "bigint"
        )

    def time_rule(expr: Column) -> Column:
        return F.struct(
            nano_time().alias("began"),
            expr.alias("rejects"),
            nano_time().alias("ended"),
        )

    trials = _with_metrics(
        report, lambda m: F.array(*(time_rule(rule(m)) for rule in rules.values()))
    )
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    durations = [
        F.sum(F.expr(f"trials[{i}].ended - trials[{i}].began"))
        for i in range(len(rules))
    ]
    groups = (
        sample.select(trials.alias("trials"))
        .groupBy(F.col("trials.rejects").alias("rejects"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("times"))
        .collect()
    )
    n_docs = max(sum(group.documents for group in groups), 1)
    return RuleProfile(
        {
            name: sum(group.times[i] for group in groups) / n_docs
            for i, name in enumerate(rules)
        },
        {
            frozenset(
                name for name, failed in zip(rules, group.rejects) if failed
            ): group.documents
            for group in groups
        },
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule) and the metrics in ``report``.

    ``order`` defaults to the order from ``profile_rules``, which depends on timings. Pass a saved
    order if ``rejected_by`` must be deterministic; ``kept`` always is.

    Each row is evaluated independently on its full text, so duplicate rows are preserved and empty
    input gives empty output. Null text is treated as empty. Other columns pass through unless an
    added column has the same name.
    """
    order = order or profile_rules(docs, rules, report).order()

    def evaluate_rules(metrics: TextMetrics) -> Column:
        first_failed = F.coalesce(
            *(F.when(rules[name](metrics), name) for name in order)
        )
        metric_cols = (metrics[name].alias(name) for name in report)
        return F.struct(*metric_cols, first_failed.alias("rejected_by"))

    # The explode generator stops a downstream filter on ``kept`` from recomputing the cascade.
    evaluated = repartition_if_needed(docs).withColumn(
        "kept", F.explode(F.array(_with_metrics(report, evaluate_rules)))
    )
    result_cols = {name: F.col("kept")[name] for name in [*report, "rejected_by"]}
    return evaluated.withColumns(
        {**result_cols, "kept": result_cols["rejected_by"].isNull()}
    )


def _with_metrics(
    report: Sequence[str], body: Callable[[TextMetrics], Column]
) -> Column:
    return TextMetrics(F.coalesce("text", F.lit(""))).sharing(["words", *report], body)
