"""Shared helpers for starting streaming jobs and reading their output."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lmfeed.sources import files


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``output_dir`` and resumes from there on restart.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = files.join(output_dir, "progress")
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch on the executors and unpersist it when the block exits.

    Evaluating the batch commits the stream's state, even in a replay with nothing left to write.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
