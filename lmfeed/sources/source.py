"""Define a job's corpus source and read it from a single snapshot of the file listing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.operators.examples import is_tokenized, select_text, training_columns
from lmfeed.operators.splits import SplitSlice, parse_split_expression, select_splits
from lmfeed.sources import files
from lmfeed.sources.cards import SplitFiles
from lmfeed.sources.corpus import (
    filter_scans_by_split,
    read_split,
    filter_tables_by_split,
)
from lmfeed.sources.file_order import number_in_file_order
from lmfeed.sources.layout import FileSet, find_layout
from lmfeed.sources.readings import (
    TrainingInput,
    merge_read_specs,
    text_schema,
    to_training_inputs,
)
from lmfeed.sources.scans import ORIGIN_COLUMNS, scan_files, union_by_name
from lmfeed.sources.token_cache import content_signature


@dataclass(frozen=True)
class CorpusSource:
    """Configuration for reading a corpus. See ``load_corpus`` for supported locations and formats.

    ``split`` is a split name, an expression such as ``train[:10%]+validation``, or None for all
    rows. If the corpus has no ``id_col``, IDs are assigned in file order. A split expression may
    select a row twice, so its examples use their position in the selection as their ID.
    """

    location: str
    split: str | None = "train"
    format: str | None = None  # inferred from the files if unset
    id_col: str = "example_id"
    text_col: str | None = None  # inferred from each file's columns if unset
    schema: str | None = None  # the columns to read, with their types
    allow_empty: bool = False
    split_files: SplitFiles | None = (
        None  # file patterns per split; overrides the dataset card
    )
    config: str | None = None  # name of a configuration in the dataset card

    @property
    def is_one_split(self) -> bool:
        """Whether ``split`` is a plain split name rather than an expression."""
        return bool(self.split) and parse_split_expression(self.split) == [
            SplitSlice(self.split)
        ]

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the selected rows with all columns."""
        return OpenCorpus(spark, self).rows()

    def identity(self, spark: SparkSession) -> dict:
        return OpenCorpus(spark, self).identity()


class OpenCorpus:
    """A corpus reader that lists files once, so every step of a job sees the same files."""

    def __init__(self, spark: SparkSession, source: CorpusSource):
        self.spark = spark
        self.source = source
        self.layout = None
        schema_fn = partial(text_schema, source.id_col, source.text_col)
        self._scans = lru_cache(1)(
            partial(scan_files, schema=source.schema, schema_for=schema_fn)
        )
        self._is_sliced = source.split is not None and not source.is_one_split
        terms = parse_split_expression(source.split) if self._is_sliced else []
        self._splits = sorted({term.split for term in terms}) or [source.split]
        if source.format != "table":
            options = {"split_files": source.split_files, "config": source.config}
            self.layout = find_layout(
                spark,
                source.location,
                source.format,
                by_split=source.split is not None,
                **options,
            )

    def whole_files(self) -> FileSet | None:
        """Return the selected files, or None for a catalog table or a split expression."""
        return (
            None
            if self._is_sliced
            else self.layout and self.layout.files_of(self.source.split)
        )

    def gains_from_shards(self) -> bool:
        """Return whether per-file caching saves work. It does not for a single file with IDs."""
        file_set = self.whole_files()
        if file_set is None or not files.stat_file(self.spark, self.source.location):
            return file_set is not None
        return any(
            self.source.id_col not in scan.rows.columns
            for scan in self._scans(file_set)
        )

    def identity(self) -> dict:
        """Return metadata that changes whenever the rows do. File sources need no data scan."""
        if self.layout:
            signatures = [self.layout.files_of(name).signature for name in self._splits]
        else:
            signatures = [
                content_signature(self._all_columns(name)) for name in self._splits
            ]
        return self.way_of_reading() | {"signatures": signatures}

    def way_of_reading(self) -> dict:
        """Return the read options that determine which texts are extracted from a given file."""
        options = asdict(self.source) | dict.fromkeys(
            ["allow_empty", "split_files", "config"]
        )
        if self.layout is None:
            return options | {"location": None}
        location = files.qualify_path(self.spark, self.source.location)
        return options | {
            "location": location,
            "splits_by_path": bool(self.layout.splits),
        }

    def rows(self) -> DataFrame:
        """Return the selected rows with all columns."""
        return self._selected(self._all_columns, self.source.id_col)

    def training_input(self) -> DataFrame:
        """Read only ``example_id`` and either ``text`` or the training columns."""
        if self.layout:
            return self._selected(self._needed_columns, "example_id")
        df, source = self.rows(), self.source
        if is_tokenized(df):
            return training_columns(df, source.id_col)
        return select_text(df, source.id_col, source.text_col)

    def inputs_of(
        self, file_set: FileSet, split: str | None, allow_empty: bool
    ) -> list[TrainingInput]:
        """Return the training inputs in ``file_set``, one per distinct file schema."""
        scans = filter_scans_by_split(
            file_set, self._scans(file_set), split, allow_empty
        )
        return to_training_inputs(scans, self.source.id_col, self.source.text_col)

    def _selected(
        self, load_split: Callable[[str | None], DataFrame], id_col: str
    ) -> DataFrame:
        if not self._is_sliced:
            return load_split(self.source.split)
        split_dfs = [
            load_split(name).withColumn("split", F.lit(name)) for name in self._splits
        ]
        corpus_df = union_by_name(self.spark, split_dfs).drop("position")
        selected_df = select_splits(corpus_df, self.source.split, id_col)
        return selected_df.drop(id_col).withColumnRenamed("position", id_col)

    def _all_columns(self, split: str | None) -> DataFrame:
        source = self.source
        if self.layout is None:
            return filter_tables_by_split(
                [self.spark.table(source.location)], split, source.allow_empty
            )[0]
        df = read_split(self.layout, split, source.schema, source.allow_empty)
        return _with_ids(df, source.id_col)

    def _needed_columns(self, split: str | None) -> DataFrame:
        file_set = self.layout.files_of(split)
        allow_empty = self.source.allow_empty
        if not (self.source.schema or allow_empty):
            file_set.require_files()
        if not (inputs := self.inputs_of(file_set, split, allow_empty)):
            return self.spark.read.schema("example_id bigint, text string").parquet()
        merge_read_specs([item.reading for item in inputs])
        return _with_ids(
            union_by_name(self.spark, [item.rows for item in inputs]), "example_id"
        )


def _with_ids(df: DataFrame, id_col: str) -> DataFrame:
    return (df if id_col in df.columns else number_in_file_order(df, id_col)).drop(
        *ORIGIN_COLUMNS
    )
