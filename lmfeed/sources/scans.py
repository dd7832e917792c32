"""Read exactly the files in a manifest with Spark's built-in readers, one scan per file schema.

Spark plans each scan from a file list on the driver. Only that list is collected from the cluster.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from lmfeed.functions.sql import named, quoted
from lmfeed.session import new_folder
from lmfeed.sources import files
from lmfeed.sources.census import FileMetadata, scan_file_metadata, scan_json_metadata
from lmfeed.sources.layout import FileSet, LayoutError, unescaped
from lmfeed.sources.storage import Folder, open_folder

# Source code contains quotes, backslashes, line endings and surrounding whitespace, all of which
# Spark's CSV defaults alter. Standard quoting of every field preserves the text.
_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark data source name and options for each file format.
FILE_FORMATS = {
    "parquet": ("parquet", {}),
    "jsonl": ("json", {"ignoreNullFields": False}),
    "csv": ("csv", _CSV_OPTIONS),
    "text": ("text", {}),
}

# Row lineage: the file path relative to the folder, the start offset of the file block that one
# task read, and (Parquet only) the row index within the file.
ORIGIN_COLUMNS = ("_file", "_offset", "_index")

# Spark's readers skip hidden files, so a staged copy with a prefixed name is read instead.
_HIDDEN_FILE_PATTERN = r"(^|/)[._][^/]*$"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Scan:
    """Rows read from a group of files that have the same columns."""

    rows: DataFrame  # includes ORIGIN_COLUMNS
    columns: list[str]  # columns in the files, regardless of the requested schema
    format: str
    example: str  # path of a sample file


def data_source(format: str) -> tuple[str, dict]:
    if format not in FILE_FORMATS:
        raise ValueError(
            f"unknown format {format!r}; choose from {sorted(FILE_FORMATS)}"
        )
    return FILE_FORMATS[format]


def get_file_metadata(chosen: FileSet) -> DataFrame:
    """Return ``FileMetadata`` rows for files of any format. JSON Lines requires a data scan."""
    if chosen.format == "jsonl":
        lines_df = read_files(replace(chosen, format="text"), "value string")
        return scan_json_metadata(chosen, lines_df)
    return (
        _uniform_file_metadata(chosen, ["value"])
        if chosen.format == "text"
        else scan_file_metadata(chosen)
    )


def scan_files(
    chosen: FileSet,
    schema: StructType | str | None = None,
    census: DataFrame | None = None,
    schema_for: Callable[[list[str]], StructType | None] | None = None,
) -> list[Scan]:
    """Build one scan per group of files with the same columns. A malformed record fails the job.

    ``schema`` selects columns by name and sets their types. Files without columns are skipped.
    Parquet row counts must match the dataset card. ``schema_for`` can derive a read schema from
    the field names of JSON Lines files, which avoids a schema inference pass.
    """
    data_source(chosen.format)
    schema = as_struct(schema)
    if schema and not chosen.split and "split" not in schema.names:
        # Without this column, rows from every split would be treated as training data.
        schema = StructType([*schema, StructField("split", StringType())])
    if census is None:
        can_skip_metadata = (
            chosen.count == 1 and chosen.format != "csv" and chosen.stated_rows is None
        )
        census = (
            _uniform_file_metadata(chosen)
            if can_skip_metadata and schema is None
            else get_file_metadata(chosen)
        )
    file_groups, total_rows = defaultdict(list), 0
    for path, schema_key, row_count in census.select("path", "shape", "rows").collect():
        file_groups[schema_key, bool(re.search(_HIDDEN_FILE_PATTERN, path))].append(
            path
        )
        total_rows += row_count or 0
    if chosen.format == "parquet":
        chosen.require_rows(total_rows)

    samples_df = census.filter(
        F.col("path").isin([min(paths) for paths in file_groups.values()])
    )
    metadata_by_path = {row.path: FileMetadata(*row) for row in samples_df.collect()}
    staging_folder = any(
        is_hidden for _, is_hidden in file_groups
    ) and _stage_hidden_files(chosen)
    scans, is_json = [], chosen.format == "jsonl"
    for (_, is_hidden), paths in file_groups.items():
        metadata = metadata_by_path[min(paths)]
        read_schema = schema or (
            is_json and schema_for and metadata.columns and schema_for(metadata.columns)
        )
        if is_json or metadata.columns != []:
            scans.append(
                _build_scan(
                    chosen,
                    paths,
                    metadata,
                    read_schema or None,
                    staging_folder if is_hidden else None,
                )
            )
    return sorted(scans, key=lambda scan: scan.example)


def read_files(chosen: FileSet, schema: StructType | str | None = None) -> DataFrame:
    """Read all files into one DataFrame with ``ORIGIN_COLUMNS``. See ``union_by_name``."""
    scans = scan_files(chosen, schema)
    return union_by_name(
        chosen.files.sparkSession, [scan.rows for scan in scans], schema
    )


def union_by_name(
    spark: SparkSession,
    dfs: Sequence[DataFrame],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Union DataFrames by column name, with ``schema`` columns first. Missing columns are null.

    Numeric types are widened. A column that is a string in any input is cast to string in all,
    since parsing ``007`` as a number would alter it. Names that differ only in case are rejected.
    """
    base_schema = as_struct(schema) or StructType()
    if not dfs or not set(base_schema.names) <= set(dfs[0].columns):
        empty_df = spark.read.schema(base_schema).parquet()
        dfs = [empty_df.select("*", *named(_file="''", _offset="0L")), *dfs]
    elif dfs[0].columns[: len(base_schema)] != base_schema.names:
        ordered_cols = dict.fromkeys([*base_schema.names, *dfs[0].columns])
        dfs = [dfs[0].select(*map(quoted, ordered_cols)), *dfs[1:]]
    column_types = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        column_types[field.name].add(field.dataType)
    if len(dfs) > 1 and len({name.lower() for name in column_types}) < len(
        column_types
    ):
        raise LayoutError(
            f"some columns differ only in case among {sorted(column_types)}"
        )

    def align_string_types(df: DataFrame) -> DataFrame:
        casts = {
            field.name: df[quoted(field.name)].cast("string")
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
            and StringType() in column_types[field.name] - {field.dataType}
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(align_string_types, dfs),
    )


def as_struct(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _uniform_file_metadata(
    chosen: FileSet, columns: list[str] | None = None
) -> DataFrame:
    return chosen.files.select(
        "path",
        F.lit(""),
        F.lit(columns).cast("array<string>"),
        F.lit(None),
        F.lit(None),
    ).toDF(*FileMetadata._fields)


def _build_scan(
    chosen: FileSet,
    paths: list[str],
    metadata: FileMetadata,
    schema: StructType | None,
    staging_folder: Folder | None,
) -> Scan:
    spark = chosen.files.sparkSession
    root = (staging_folder or chosen.folder).root
    locations = [
        files.join(root, _staged_path(path) if staging_folder else path)
        for path in paths
    ]
    locations = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in sorted(locations)
    ]
    source, options = data_source(chosen.format)
    options, columns, read_schema = (
        options | {"mode": "FAILFAST"},
        metadata.columns,
        schema,
    )
    if columns is not None and schema is not None:
        read_schema = StructType([field for field in schema if field.name in columns])
    if chosen.format == "csv":
        # When Spark auto-detects the line separator, it also rewrites line endings inside values.
        options |= {
            "lineSep": metadata.record_end or "\n",
            "enforceSchema": columns is not None,
        }
        if columns is not None:
            fields_by_name = {field.name: field for field in schema or []}
            read_schema = StructType(
                [fields_by_name.get(n, StructField(n, StringType())) for n in columns]
            )
    df = spark.read.load(
        locations, source, read_schema, recursiveFileLookup=True, **options
    )
    if columns is None and chosen.format == "jsonl":
        # Spark sorts inferred columns by name, which would change which text column comes first.
        lines_df = spark.read.text(locations, recursiveFileLookup=True)
        columns = (
            lines_df.select(F.json_object_keys("value")).dropna().first() or [None]
        )[0]

    columns = list(dict.fromkeys([*(columns or []), *df.columns]))
    selected_cols = [
        n for n in (schema.names if schema else columns) if n in df.columns
    ]
    if schema and columns and not selected_cols and chosen.format != "jsonl":
        raise LayoutError(
            f"{metadata.path} has none of the columns {schema.names}, but {columns}"
        )
    metadata_col = df.metadataColumn("_metadata")
    path = _relative_path(root, metadata_col["file_path"])
    origin_cols = [
        (
            F.regexp_replace(path, "x([._][^/]*)$", "$1") if staging_folder else path
        ).alias("_file"),
        metadata_col["file_block_start"].alias("_offset"),
        *(
            [metadata_col["row_index"].alias("_index")]
            if chosen.format == "parquet"
            else []
        ),
    ]
    is_split_implied = chosen.split and not (schema and "split" in schema.names)
    partition_cols = _partition_columns(
        paths, [*columns, "split"] if is_split_implied else columns, schema
    )
    df = df.select(*map(quoted, selected_cols), *origin_cols)
    df = df.select("*", *partition_cols) if partition_cols else df
    return Scan(df, columns, chosen.format, metadata.path)


def _relative_path(root: str, uri: Column) -> Column:
    root_prefix = F.substring_index(uri, "/", root.rstrip("/").count("/") + 1)
    return unescaped(F.substr(uri, F.length(root_prefix) + 2))


def _partition_columns(
    paths: list[str], exclude: list[str], schema: StructType | None
) -> list[Column]:
    """Parse ``<column>=<value>`` partition folders, as strings unless ``schema`` sets a type."""
    partition_keys = (
        name for path in paths for name in re.findall(r"(?:^|/)(\w+)=[^/]*(?=/)", path)
    )
    column_types = {field.name: field.dataType for field in schema or []}

    def extract_value(name: str) -> Column:
        raw_value = F.get(
            F.regexp_extract_all("_file", F.lit(f"(?:^|/){name}=([^/]*)/")), 0
        )
        decoded_value = F.nullif(unescaped(raw_value), F.lit(_NULL_PARTITION))
        return decoded_value.cast(column_types.get(name, "string")).alias(name)

    return [
        extract_value(name)
        for name in dict.fromkeys(partition_keys)
        if name not in exclude
    ]


def _staged_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return files.join(folder, f"x{name}")


def _stage_hidden_files(chosen: FileSet) -> Folder:
    """Copy files that Spark skips, such as ``__init__.py``, to a staging folder using executors."""
    spark = chosen.files.sparkSession
    folder = chosen.folder
    hidden_df = chosen.files.filter(F.col("path").rlike(_HIDDEN_FILE_PATTERN)).select(
        "path"
    )
    staging_folder = open_folder(spark, new_folder(spark, "copies"))
    if not (folder.in_tasks and staging_folder.in_tasks):
        raise LayoutError(
            f"Spark cannot read {hidden_df.first().path} in {folder.root}; rename it"
        )

    def copy_file(path: str) -> tuple:
        folder.copy(path, staging_folder, _staged_path(path))
        return (path,)

    folder.inspect(hidden_df, copy_file, "path string")
    files.delete_on_exit(spark, staging_folder.root)
    return staging_folder
