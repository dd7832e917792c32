"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import gzip
import io
import json
import math
import os
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from lmfeed.sources.tables import SCHEMAS
from lmfeed.vocabulary import installed_path

END = 50256


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def tokenizer_path(file_name: str) -> str:
    return installed_path(file_name).removeprefix("file:")


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table, where ``schema`` is a DDL string or the name of a known table.

    Columns missing from a dict row are null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return [(value is not None, value) for value in exact_values], repr(row)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float | int):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance, and NaN equals NaN."""
    actual = collect_sorted(df)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that schema and rows match DuckDB's result for ``sql`` on the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert df.dtypes == [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert_rows(df, _to_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_written_plans(monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of each subsequent write."""
    plans = []

    def wrap_write(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
        )
    return plans


def write_shard(path: Path, rows: list[dict]) -> None:
    """Write rows without Spark, inferring the format from the file extension."""
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".parquet":
        pq.write_table(pa.Table.from_pylist(rows), path, row_group_size=50)
        return
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "wt", encoding="utf-8", newline="") as file:
        if ".csv" in path.suffixes:
            csv.writer(file).writerows(
                [*map(list, rows[:1]), *(row.values() for row in rows)]
            )
        else:
            file.writelines(json.dumps(row) + "\n" for row in rows)


def shuffles_with_column(df: DataFrame, column: str) -> list[str]:
    """Return the input column list of each planned shuffle that includes ``column``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [columns for columns in shuffles if f"{column}#" in columns]


@cache
def plain_tokenizer(name: str = "byte_bpe_50k") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_path(f"{name}.json"))


def plain_ids(text: str | None, name: str = "byte_bpe_50k") -> list[int]:
    """Encode ``text`` to token ids directly with the ``tokenizers`` library."""
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_example(
    text: str | None, length: int
) -> tuple[list[int], list[int], list[int]]:
    """Compute ``input_ids``, ``attention_mask`` and ``labels`` for ``text`` without Spark."""
    ids = plain_ids(text)[:length]
    padding = length - len(ids)
    return ids + [END] * padding, [1] * len(ids) + [0] * padding, ids + [END] * padding
