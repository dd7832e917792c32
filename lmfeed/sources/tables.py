"""Schemas of the named input tables, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.sources import files

SCHEMAS = {
    # A source-code corpus, one row per file.
    "code_files": """
        example_id bigint, split string, repo_name string, file_path string, lang string,
        licenses array<string>, stars bigint, content string""",
    # The change feed for that corpus. Each record holds the file's full new state.
    "code_changes": """
        change_id bigint, example_id bigint, changed_at timestamp_ntz, is_deleted boolean,
        split string, content string""",
    # Raw lines from JSON Lines shards, which are named <split>/<file>.
    "shard_lines": "shard string, line_no bigint, raw_line string",
    # A pre-tokenized corpus.
    "token_rows": """
        example_id bigint, input_ids array<int>, attention_mask array<int>, labels array<int>,
        origin string""",
    # The models a run can start from.
    "base_models": "model_name string, context_length int, parameter_count bigint",
    # The training run registry. A null setting falls back to its default.
    "train_runs": """
        run_id string, team string, created_at timestamp_ntz, model_name string,
        parent_run_id string, dataset_id string, split string, cache_dir string, max_length int,
        epochs int, batch_size int, gradient_accumulation int, save_steps int,
        save_total_limit int, logging_steps int, check_every int, memory_threshold double,
        cpu_threshold int, total_examples bigint, trainer_max_steps bigint""",
    # One row per process launch of a run.
    "run_launches": """
        run_id string, attempt bigint, host string, device string, started_at timestamp_ntz,
        resumed_from bigint, ended_at timestamp_ntz, exit_reason string""",
    # One event per optimizer step of a launch. Events may be duplicated or arrive late.
    "step_log": """
        run_id string, attempt bigint, global_step bigint, logged_at timestamp_ntz, loss double""",
    # Resource metrics from a launch's host. Samples may be duplicated or arrive late.
    "resource_samples": """
        run_id string, attempt bigint, global_step bigint, resumed_from bigint,
        sampled_at timestamp_ntz, mem_available bigint, mem_total bigint, cpu_percent double""",
    # The top-level entries of each run's output folder.
    "output_listing": """
        run_id string, name string, is_dir boolean, path string, size_bytes bigint,
        modified_at timestamp_ntz""",
    # The trainer state file from each checkpoint folder.
    "trainer_states": "path string, run_id string, state_json string",
}


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)
