"""Resolve the source columns for training examples from each file's schema.

Shards may use different known text column names, such as ``code`` and ``content``. Any other
mismatch makes the text column ambiguous, and raises an error instead of producing empty examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from lmfeed.functions.sql import quoted
from lmfeed.operators.examples import (
    TEXT_COLUMNS,
    TRAINING_COLUMNS,
    choose_text_column,
    is_tokenized,
)
from lmfeed.sources.layout import LayoutError
from lmfeed.sources.scans import ORIGIN_COLUMNS, Scan


@dataclass(frozen=True)
class ReadSpec:
    """The source column and id type used to read a group of files."""

    column: str | None  # text or token id column; None for records without any fields
    id_type: str | None  # None if ids must be generated
    example: str  # path of a sample file

    @property
    def is_tokenized(self) -> bool:
        return self.column == TRAINING_COLUMNS[0]


@dataclass(frozen=True)
class TrainingInput:
    rows: DataFrame  # example_id if present, text or the training columns, and ORIGIN_COLUMNS
    reading: ReadSpec


def to_training_inputs(
    scans: Iterable[Scan], id_col: str, text_col: str | None
) -> list[TrainingInput]:
    """Select the columns needed for examples from each scan. Integer ids are cast to ``bigint``."""
    usable_scans = (scan for scan in scans if scan.columns or not scan.rows.isEmpty())
    return [_to_training_input(scan, id_col, text_col) for scan in usable_scans]


def merge_read_specs(specs: Sequence[ReadSpec]) -> ReadSpec:
    """Return one spec that represents all, or raise ``LayoutError`` naming two mismatched files."""
    reference = max(specs, key=lambda spec: spec.column is not None)
    for other in specs:
        columns = {reference.column, other.column or reference.column}
        if len(columns) > 1 and not columns <= set(TEXT_COLUMNS):
            raise LayoutError(
                f"examples would come from column {reference.column!r} of {reference.example}, "
                f"but from {other.column!r} of {other.example}"
            )
        if other.id_type != reference.id_type:
            raise LayoutError(
                f"{reference.example} has {reference.id_type or 'no'} ids, "
                f"but {other.example} has {other.id_type or 'no'} ids"
            )
    return reference


def text_schema(
    id_col: str, text_col: str | None, members: list[str]
) -> StructType | None:
    """Return a minimal read schema for JSON records, or None if field names cannot determine it."""
    candidates = [
        name for name in ([text_col] if text_col else TEXT_COLUMNS) if name in members
    ]
    if not candidates or id_col in members or TRAINING_COLUMNS[0] in members:
        return None
    return StructType(
        [StructField(name, StringType()) for name in (candidates[0], "split")]
    )


def text_column(
    scan: Scan, exclude: Sequence[str], text_col: str | None = None
) -> str | None:
    """Resolve the scan's text column: ``text_col`` if given, or else via ``choose_text_column``."""
    # JSON writers may omit null fields, so a file with only null texts can lack the text column.
    if scan.format == "jsonl" and set(scan.columns) <= set(exclude):
        return None
    schema = scan.rows.drop(*ORIGIN_COLUMNS).schema
    try:
        name = text_col or choose_text_column(schema, exclude)
    except ValueError as error:
        raise LayoutError(f"{scan.example}: {error}") from error
    if name not in schema.names or not isinstance(schema[name].dataType, StringType):
        raise LayoutError(f"{scan.example} has no column {name!r} of strings")
    return name


def _to_training_input(scan: Scan, id_col: str, text_col: str | None) -> TrainingInput:
    df, id_exprs, id_type = scan.rows, [], None
    if id_col in df.columns:
        source_type = df.schema[id_col].dataType
        id_type = (
            "bigint"
            if isinstance(source_type, IntegralType)
            else source_type.simpleString()
        )
        id_exprs = [F.col(quoted(id_col)).cast(id_type).alias("example_id")]
    if is_tokenized(df):
        column = TRAINING_COLUMNS[0]
        data_cols = [n for n in TRAINING_COLUMNS if n in df.columns]
    else:
        column = text_column(scan, [id_col, "split"], text_col)
        data_cols = [F.expr(quoted(column) if column else "string(NULL)").alias("text")]
    origin_cols = [name for name in ORIGIN_COLUMNS if name in df.columns]
    return TrainingInput(
        df.select(*id_exprs, *data_cols, *origin_cols),
        ReadSpec(column, id_type, scan.example),
    )
