"""Pack tokenized documents into training sequences with online sum-of-squares bin packing.

The algorithm, from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006), keeps
the open sequences spread evenly over all fill levels, so a later document is likely to fill one
exactly. Documents are hash-partitioned into independent streams, which are packed in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lmfeed.functions.encoding import Encoder, load_encoder, broadcast_encoder
from lmfeed.llm.arrays import iter_utf8_bytes
from lmfeed.llm.tasks import prepare_tasks
from lmfeed.operators.partitioning import task_count
from lmfeed.vocabulary import Vocabulary

_PIECE_FIELDS = [
    "doc_id",
    "copy",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "offset",
]
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, count: int) -> tuple[Piece, Piece]:
        """Split into the first ``count`` tokens and the remainder."""
        remainder = self._replace(start=self.start + count, ids=self.ids[count:])
        return self._replace(ids=self.ids[:count]), remainder


class SumOfSquaresPacker:
    """Bin packer that tracks the open sequences of one stream by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Choose the fill level that minimizes the sum of squared counts; 0 opens a new sequence.

        Empty and full sequences are excluded from the sum. Ties go to the higher fill level.
        """
        from_counts = self.counts[: self.capacity - size + 1]
        to_counts = self.counts[size:]
        cost_delta = 2 * (to_counts - from_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][from_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a sequence, and return that sequence if it is now full."""
        level = self.best_level(len(piece.ids))
        sequence = []
        if level:
            sequence = self._open[level].pop()
            self.counts[level] -= 1
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return sequence
        self._open[level].append(sequence)
        self.counts[level] += 1
        return None

    def finish(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Yield the open sequences. With ``fill_gaps``, split the emptiest to fill the fullest."""
        pending = [sequence for level in self._open for sequence in level]
        donor = []
        while pending or donor:
            sequence = pending.pop() if pending else []
            gap = self.capacity - sum(len(piece.ids) for piece in sequence)
            while fill_gaps and gap and (donor or pending):
                donor = donor or pending.pop(0)
                piece = donor.pop()
                if len(piece.ids) > gap:
                    piece, remainder = piece.split(gap)
                    donor.append(remainder)
                sequence.append(piece)
                gap -= len(piece.ids)
            yield sequence


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    separator_id: int | None = None,
    fill_gaps: bool = True,
    docs_per_stream: int = 1024,
) -> DataFrame:
    """Pack documents into one row per sequence: ``sequence_id, n_tokens, input_ids, pieces``.

    Each text is tokenized in full and followed by ``separator_id``, by default the end token. It
    fills as many whole sequences as it can, and its remainder is packed unsplit. With ``fill_gaps``
    a few remainders are split too, which leaves at most one short sequence per stream. A short
    sequence is padded to ``capacity``, unless its length is a power of two.

    A piece has ``doc_id``, ``start`` in the document, ``length``, ``offset`` in the sequence,
    ``doc_tokens``, and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.

    A null text is treated as empty and yields only the separator. Every row is packed, even with a
    null ``doc_id``; a piece's ``copy`` numbers duplicate rows from 0. The result does not depend on
    how the input is partitioned. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    get_encoder = broadcast_encoder(spark, vocabulary.read(spark), load_encoder)
    separator = vocabulary.end_id if separator_id is None else separator_id
    if separator is None:
        raise ValueError("the vocabulary has no end token, so give a separator_id")
    n_streams = docs.count() // docs_per_stream + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream, rows in groupby(
            _tokenize_documents(batches, get_encoder(), separator), itemgetter(0)
        ):
            sequences = _pack_stream(map(itemgetter(1), rows), capacity, fill_gaps)
            numbered = enumerate(sequences, stream << 32)
            for chunk in batched(numbered, _TOKENS_PER_BATCH // capacity + 1):
                records = [
                    _sequence_row(*item, capacity, vocabulary.fill_id) for item in chunk
                ]
                yield pa.RecordBatch.from_pylist(records, _SEQUENCE_SCHEMA)

    duplicate_window = Window.partitionBy("stream", "row_hash").orderBy("doc_id")
    return (
        docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))
        .withColumn("stream", F.pmod("row_hash", F.lit(n_streams)).cast("int"))
        .repartitionById(min(n_streams, task_count(spark)), "stream")
        .withColumn("copy", F.row_number().over(duplicate_window) - 1)
        # Hash the copy number to spread out duplicate rows, so they rarely share a sequence.
        .sortWithinPartitions("stream", F.xxhash64("row_hash", "copy"))
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encode: Encoder, separator: int
) -> Iterator[tuple[int, Piece]]:
    """Yield each row's stream id and its tokenized document as a single piece."""
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("stream", "doc_id", "copy"))
        for text, stream, doc_id, copy in zip(iter_utf8_bytes(batch["text"]), *columns):
            encoded = encode(text.decode(errors="replace"))
            ids = np.full(len(encoded) + 1, separator, "<i4")
            ids[:-1] = encoded
            yield stream, Piece(doc_id, copy, len(ids), 0, ids)


def _pack_stream(
    documents: Iterable[Piece], capacity: int, fill_gaps: bool
) -> Iterator[list[Piece]]:
    packer = SumOfSquaresPacker(capacity)
    for remainder in documents:
        while len(remainder.ids) > capacity:
            full_piece, remainder = remainder.split(capacity)
            yield [full_piece]
        # Copy the slice so that an open sequence does not keep a long document's array in memory.
        if full_sequence := packer.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_sequence
    yield from packer.finish(fill_gaps)


def _sequence_row(
    sequence_id: int, pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    input_ids = np.full(capacity, pad_id, np.int32)
    entries = []
    offset = 0
    for doc_id, copy, doc_tokens, start, ids in pieces:
        input_ids[offset : offset + len(ids)] = ids
        entries.append(
            (doc_id, copy, start, len(ids), zlib.crc32(ids), doc_tokens, offset)
        )
        offset += len(ids)
    padded = input_ids[:offset] if offset.bit_count() == 1 else input_ids
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "input_ids": padded,
        "pieces": entries,
    }
