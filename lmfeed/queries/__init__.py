"""Predefined queries that run the library's jobs and reports with default settings.

Each query is a function of ``(spark, data_dir)``, where ``data_dir`` contains the tables of
``lmfeed.sources.tables`` as ``<name>.parquet``. Queries that write output use a new folder
under ``spark.checkpoint.dir``. A ``.sql`` file next to a query defines its DuckDB equivalent; the
tests compare the two results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.plans.prepare import CorpusSource
from lmfeed.sources.tables import read_table, table_path

# The run that trains on the train split of ``code_files`` with the default settings.
MAIN_RUN = "run-main"


def code_source(data_dir: str, split: str | None = "train", **options) -> CorpusSource:
    return CorpusSource(table_path(data_dir, "code_files"), split, **options)


def read_code_split(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    corpus = read_table(spark, data_dir, "code_files")
    return corpus.filter(corpus["split"] == split)
