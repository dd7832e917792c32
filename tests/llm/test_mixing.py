from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from lmfeed.llm import queries
from lmfeed.llm.mixing import _UNIT, Mix, mix_documents, plan_mix
from tests.helpers import data_dir, make_df, physical_plan, collect_sorted
from tests.llm.samples import add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Document word counts per source. Sources are listed in code point order, nulls last.
DOC_SIZES_BY_SOURCE = {
    "Z": [5, 15],
    "a": [*range(1, 101)],
    "é": [10] * 300,
    "😀": [0, 0],
    None: [30] * 65,
}
ROWS = [
    (100 * source_index + n % 100, "w " * size, source)
    for source_index, (source, sizes) in enumerate(DOC_SIZES_BY_SOURCE.items())
    for n, size in enumerate(sizes)
] + [(None, None, "a")]


def assert_near_targets(plan_df) -> dict[str | None, float]:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        source_size = sum(row.size for row in rows)
        target = rows[0].target
        sampling_rate = target / max(source_size, 1)
        assert {(row.source_size, row.target) for row in rows} == {
            (source_size, target)
        }
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) <= 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_redistributes_excess_budget_from_capped_sources(spark):
    plan_df = plan_mix(
        add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, ROWS)),
        queries.TRAINING_MIX,
    )
    # With a 15,030-word budget, "Z" is capped at 40, then "é" at 6,000, then the null source at 3,900.
    expected = {"Z": 40, "a": 5090, "é": 6000, "😀": 0, None: 3900}
    assert assert_near_targets(plan_df) == pytest.approx(expected)
    assert plan_df.count() == len(ROWS)
    assert not re.search("Python|Arrow|Pandas", physical_plan(plan_df))


def test_mix_is_deterministic_and_matches_planned_copy_counts(spark, configure):
    docs_df = add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, ROWS))
    mix = Mix({"a": 1, "é": 2, None: 1}, 0.8)
    plan_df = plan_mix(docs_df, mix)
    expected = {"Z": 0, "a": 2004, "é": 4008, "😀": 0, None: 2004}
    assert assert_near_targets(plan_df) == pytest.approx(expected)
    planned_copies = Counter()
    for row in plan_df.collect():
        planned_copies[row.doc_id] += row.copies

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    mixed_df = mix_documents(docs_df.repartition(5), mix)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_copy_counts_match_reference_systematic_sampling(spark, as_if_large):
    mix = Mix({"a": 1, "é": 2, None: 1}, 0.8, seed=5)
    source_key = "struct(source IS NULL, source)"
    plan_df = plan_mix(make_df(spark, DOCUMENTS_SCHEMA, set(ROWS)), mix).selectExpr(
        "*",
        "xxhash64(row_hash, 5) AS draw",
        f"pmod(xxhash64({source_key}, 5), {_UNIT}) AS offset",
    )
    running_totals = {}
    for row in sorted(plan_df.collect(), key=lambda row: (row.size, row.draw)):
        start = running_totals.get(row.source, row.offset / _UNIT)
        running_totals[row.source] = start + row.target / max(row.source_size, 1)
        assert row.copies == math.floor(running_totals[row.source]) - math.floor(start)


def test_mix_meets_targets_on_sample_table(spark):
    plan_df = queries.source_mix(spark, data_dir("sf0.01"))
    total_size = plan_df.selectExpr("sum(size)").first()[0]
    assert sum(assert_near_targets(plan_df).values()) == pytest.approx(1.5 * total_size)


def test_long_text_is_fully_counted_and_cap_overrides_budget(spark):
    plan_df = plan_mix(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "w\n" * 500_000, "a")]),
        Mix([1], budget=9),
    )
    assert collect_sorted(plan_df.select("size", "target", "taken")) == [
        (500_000, 1e6, 1_000_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            mix_documents(make_df(spark, DOCUMENTS_SCHEMA, []), queries.TRAINING_MIX)
        )
        == []
    )


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mix(weights)
