from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from lmfeed.llm import queries
from lmfeed.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from tests.helpers import END, data_dir, plain_ids, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose

CAPACITY = 64
TEXTS = [*EDGE_CASE_TEXTS, "a<|endoftext|>b", " a" * 63, " a" * 127, prose(0, 20_000)]
ROWS = [
    *enumerate(TEXTS + [prose(n, n % 40) for n in range(300)]),
    (3, "x"),
    (None, "no id"),
]


def test_each_placement_minimizes_sum_of_squares():
    packer, level_counts, rng = SumOfSquaresPacker(20), Counter(), Random(0)

    def simulate_placement(level: int, size: int) -> Counter:
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated_counts.items()
                if fill_level < 20
            }
        )

    for size in rng.choices(range(1, 21), k=1000):
        candidates = sorted(
            (level for level in [0, *level_counts] if level + size <= 20), reverse=True
        )
        best_level = min(
            candidates,
            key=lambda level: sum(
                n * n for n in simulate_placement(level, size).values()
            ),
        )
        assert packer.best_level(size) == best_level
        completed = packer.place(Piece(1, 0, size, 0, np.zeros(size)))
        assert bool(completed) == (best_level + size == 20)
        level_counts = simulate_placement(best_level, size)


def test_packing_without_gap_filling_pads_less_than_next_fit(spark, vocabulary):
    sizes = Random(1).choices(range(1, CAPACITY), k=4000)
    next_fit_count, remaining = 0, 0
    for size in sizes:
        next_fit_count, remaining = (
            (next_fit_count, remaining - size)
            if size <= remaining
            else (next_fit_count + 1, CAPACITY - size)
        )
    docs_df = documents(spark, ((n, " a" * (size - 1)) for n, size in enumerate(sizes)))
    sequence_count = pack_documents(
        docs_df, vocabulary, CAPACITY, 0, False, 10 * len(sizes)
    ).count()
    lower_bound = sum(sizes) / CAPACITY
    assert sequence_count < 1.03 * lower_bound and next_fit_count > 1.25 * lower_bound


@pytest.mark.parametrize("fill_gaps", [True, False])
def test_packs_every_token_exactly_once(spark, vocabulary, fill_gaps):
    packed_df = pack_documents(
        documents(spark, ROWS), vocabulary, CAPACITY, 0, fill_gaps, 100
    )
    sequences = packed_df.collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        offset = 0
        for piece in sequence.pieces:
            ids = sequence.input_ids[offset : offset + piece.length]
            assert piece.offset == offset and piece.length > 0
            assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
            pieces_by_doc[piece.doc_id, piece.copy, piece.doc_tokens][piece.start] = ids
            offset += piece.length
        padding = 0 if offset in (1, 2, 4, 8, 16, 32) else CAPACITY - offset
        assert (
            sequence.n_tokens == offset
            and sequence.input_ids[offset:] == [END] * padding
        )

    assert len(pieces_by_doc) == len(ROWS) and len(
        {s.sequence_id for s in sequences}
    ) == len(sequences)
    for (doc_id, _, doc_tokens), pieces in pieces_by_doc.items():
        ids = plain_ids(dict(ROWS)[doc_id]) + [0]
        assert (
            doc_tokens == len(ids)
            and sum((pieces[s] for s in sorted(pieces)), []) == ids
        )
        assert all(
            ids[start : start + len(piece_ids)] == piece_ids
            for start, piece_ids in pieces.items()
        )
        assert fill_gaps or len(pieces) == -(-len(ids) // CAPACITY)
    assert (
        not fill_gaps
        or sum(sequence.n_tokens < CAPACITY for sequence in sequences) <= 4
    )


def test_output_is_independent_of_partitioning(spark, vocabulary, configure):
    def pack_and_collect(docs_df):
        return collect_sorted(
            pack_documents(docs_df, vocabulary, CAPACITY, docs_per_stream=100)
        )

    expected = pack_and_collect(documents(spark, ROWS))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert pack_and_collect(documents(spark, reversed(ROWS)).repartition(3)) == expected


def test_packs_sample_table_with_little_padding(spark):
    pieces_df = queries.packed_pieces(spark, data_dir("sf0.01"))
    utilization = pieces_df.selectExpr(
        "sum(length) / 1024 / count(DISTINCT sequence_id)"
    ).first()[0]
    assert 0.995 < utilization <= 1


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_sorted(pack_documents(documents(spark, []), vocabulary)) == []
