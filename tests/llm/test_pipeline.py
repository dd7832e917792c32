from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from lmfeed.llm.queries import SCHEMAS
from lmfeed.session import materialize
from tests.helpers import assert_rows, make_df, plain_ids, collect_sorted
from tests.llm.samples import documents, edited, prose, add_conflicting_columns

CLEAN_TEXTS = {
    n: prose(n, 120, "abcdefgh" if n % 2 else "stuvwxyz") for n in range(1, 13)
}
ROWS = [
    *(
        (n, text, "aa" if n % 2 else "zz", f"src{n % 3}", len(text))
        for n, text in CLEAN_TEXTS.items()
    ),
    (1, CLEAN_TEXTS[1], "aa", "src1", len(CLEAN_TEXTS[1])),
    (20, CLEAN_TEXTS[2], "zz", "src0", None),
    (21, edited(CLEAN_TEXTS[3], 0, 1), "aa", "src0", None),
    (22, None, "aa", "src0", None),
    (23, "", None, None, 0),
    (24, "12 34 ...", "zz", "src0", 9),
    # Fake credential for testing.
    (25, f"{prose(25, 50, 'abcdefgh')} password=made-up-value", None, None, None),
    (None, prose(26, 60_000, "stuvwxyz"), "zz", "src1", None),
]


def test_each_stage_produces_expected_output(spark, folder):
    docs = add_conflicting_columns(make_df(spark, SCHEMAS["documents"], ROWS))
    stage_outputs = {}
    docs = docs.selectExpr("*", "'extra' AS `meta.url`", "1 AS rest")
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        stage_outputs[name] = docs.collect()

    def count_doc_ids(stage: str) -> Counter:
        return Counter(row.doc_id for row in stage_outputs[stage])

    assert count_doc_ids("language_id") == Counter([*CLEAN_TEXTS, 1, 20, 21, 25, None])
    assert (
        count_doc_ids("near_dedup")
        == count_doc_ids("secret_scan")
        == Counter([*CLEAN_TEXTS, 25, None])
    )
    scanned = {row.doc_id: row for row in stage_outputs["secret_scan"]}
    assert scanned[25].text.endswith(" [REDACTED]") and scanned[25].lang == "aa"
    assert all(scanned[n].text == text for n, text in CLEAN_TEXTS.items())
    assert all(row.n_chars == len(row.text) for row in scanned.values())
    assert max(count_doc_ids("source_mix").values()) == 2

    packed_counts = Counter(
        token
        for row in stage_outputs["packing"]
        for token in row.input_ids[: row.n_tokens]
    )
    assert packed_counts == Counter(
        token
        for row in stage_outputs["source_mix"]
        for token in plain_ids(row.text) + [0]
    )


def test_blank_documents_are_deduplicated_only_when_rows_are_identical(spark, folder):
    rows = [(1, " "), (1, " "), (2, " "), (2, None), (None, " "), (None, " ")]
    deduplicated_df = corpus_pipeline.deduplicate(spark, documents(spark, rows), folder)
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[1:])


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    calls = []

    def add_one(_spark, docs, _folder):
        calls.append(docs.first().id)
        if calls == [0, 1]:
            raise RuntimeError("stopped")
        return docs.selectExpr("id + 1 AS id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, add_one) for name in "abc"])
    spark.range(1).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{folder}/work")
    assert_rows(corpus_pipeline.run(spark, folder, f"{folder}/work"), [(3,)])
    assert calls == [0, 1, 1, 2]
    spark.range(1).write.parquet(f"{folder}/documents.parquet", "append")
    assert_rows(corpus_pipeline.run(spark, folder, f"{folder}/work"), [(3,), (3,)])


def test_empty_corpus_returns_no_sequences(spark, folder):
    make_df(spark, SCHEMAS["documents"], []).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == []
