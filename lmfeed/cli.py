"""Prepare data, build training feeds and monitor causal language model training with Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    Action,
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.plans.datasets import (
    import_all_columns,
    import_datasets,
    write_split_manifest,
)
from lmfeed.plans.feed import build_training_feed
from lmfeed.plans.prepare import (
    prepare_corpus,
    prepare_json_lines,
    refresh_token_cache,
    validate_token_rows,
)
from lmfeed.plans.publish import ROWS_PER_FILE, publish_dataset
from lmfeed.plans.run_records import (
    catalog_checkpoints,
    extract_log_history,
    merge_step_log,
    restart_runs,
    scan_run_folders,
    supervise_runs,
)
from lmfeed.queries import checkpoints, corpus, feed, losses, models, runs
from lmfeed.session import build_session
from lmfeed.settings import RunSettings
from lmfeed.sources import files
from lmfeed.sources.listing import list_run_folders, read_trainer_states
from lmfeed.sources.model_folder import read_model_folder
from lmfeed.sources.scans import FILE_FORMATS
from lmfeed.sources.source import CorpusSource, OpenCorpus
from lmfeed.sources.store import Table
from lmfeed.sources.tables import SCHEMAS, read_stream, read_table, read_tables
from lmfeed.sources.token_cache import compact_token_cache
from lmfeed.streaming import monitoring
from lmfeed.streaming.retention import stream_checkpoint_retention
from lmfeed.streaming.token_cache import stream_token_cache
from lmfeed.vocabulary import INSTALLED_VOCABULARIES, Vocabulary

QUERIES = {
    name: function
    for module in (corpus, feed, checkpoints, losses, runs, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs that require the train_runs table, each paired with its source table.
RUN_STREAMS = {
    "alerts": (monitoring.stream_resource_alerts, "resource_samples"),
    "progress": (monitoring.stream_run_progress, "step_log"),
    "losses": (monitoring.stream_interval_loss, "step_log"),
    "retention": (stream_checkpoint_retention, "output_listing"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lmfeed").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _manifest(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest mapping dataset files to splits, flagging files whose split is unclear."""
    manifest = write_split_manifest(spark, args.folder, args.output_dir)
    manifest.groupBy("status", "split").count().orderBy("status", "split").show()


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import published dataset directories into one corpus table, inferring formats and splits."""
    import_args = spark, args.folders, args.output_dir, args.split
    options = {"split_files": args.split_files, "config": args.config}
    if args.all_columns:
        corpus_df = import_all_columns(*import_args, **options).rows
    else:
        corpus_df = import_datasets(*import_args, **options)
    print(f"{corpus_df.count()} rows")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Tokenize corpus splits and publish them to a directory with a dataset card."""
    source = _settings_from_args(CorpusSource, args)
    splits = args.split.split("+")
    text_dfs = (
        OpenCorpus(spark, replace(source, split=name)).training_input()
        for name in splits
    )
    split_dfs = (
        df.withColumn("split", F.lit(name)) for name, df in zip(splits, text_dfs)
    )
    published = publish_dataset(
        reduce(DataFrame.unionByName, split_dfs),
        _load_vocabulary(spark, args),
        args.output_dir,
        args.max_length,
        args.rows_per_file,
        splits,
        args.encode_batch_size,
    )
    print(f"{published.count()} examples")


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Tokenize a corpus into cached, fixed-length examples, or merge changes into the cache."""
    source = _settings_from_args(CorpusSource, args)
    encoding_args = _get_encoding_args(spark, args)
    if args.changes:
        examples = refresh_token_cache(
            spark, source, spark.read.parquet(args.changes), *encoding_args
        )
    else:
        examples = prepare_corpus(
            spark, source, *encoding_args, args.encode_batch_size
        ).examples
    print(f"{examples.count()} examples")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the changes merged into a token cache, leaving one record per file."""
    for result in compact_token_cache(spark, args.cache_dir):
        print(f"{result.path}: from {result.before} to {result.after}")


def _prepare_shards(spark: SparkSession, args: Namespace) -> None:
    """Tokenize raw JSON Lines shards and quarantine malformed lines."""
    prepared = prepare_json_lines(
        spark, args.folder, *_get_encoding_args(spark, args), args.split
    )
    print(f"{prepared.examples.count()} examples in {prepared.entry.path}")


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a tokenized corpus and quarantine rows that would break training."""
    valid_df, quarantined_df = validate_token_rows(
        spark.read.parquet(args.location), args.output_dir, args.ids, args.positions
    )
    print(f"{valid_df.count()} clean, {quarantined_df.count()} in quarantine")


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Write a run's micro-batches in step order, from the start or from its latest checkpoint."""
    result = build_training_feed(
        spark,
        _settings_from_args(CorpusSource, args),
        _load_vocabulary(spark, args),
        args.cache_dir,
        args.output_dir,
        _settings_from_args(RunSettings, args),
        run_id=args.run_id,
        listing=list_run_folders(spark, args.runs_root) if args.runs_root else None,
        tag=args.tag,
    )
    print(
        f"{len(result.steps)} of {result.max_steps} steps over {result.total_examples} examples"
    )


def _scan(spark: SparkSession, args: Namespace) -> None:
    """Scan the run directories under runs_root and save the file listing and trainer states."""
    listing, states = scan_run_folders(spark, args.runs_root, args.output_dir)
    print(f"{listing.count()} entries, {states.count()} state files")


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Write a catalog of the checkpoints in the run directories under runs_root."""
    Table(spark, args.output_dir).replace(
        catalog_checkpoints(spark, args.runs_root)
    ).show()


def _history(spark: SparkSession, args: Namespace) -> None:
    """Extract the loss history from each run's checkpoint state files into a single table."""
    extract_log_history(
        read_trainer_states(spark, args.runs_root), args.output_dir
    ).show()


def _merge_log(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of step events into the step log, keyed by run and step."""
    merge_step_log(
        spark.read.schema(SCHEMAS["step_log"]).parquet(args.events), args.output_dir
    )
    print(f"merged {args.events} into {args.output_dir}")


def _restart(spark: SparkSession, args: Namespace) -> None:
    """Determine the resume point and expired checkpoints for each registered run."""
    tables = read_tables(spark, args.data_dir, "train_runs", "output_listing")
    restart_runs(
        *tables, args.output_dir, _settings_from_args(RunSettings, args)
    ).show()


def _supervise(spark: SparkSession, args: Namespace) -> None:
    """Write the alerts, checkpoint saves and status of all runs."""
    tables = read_tables(
        spark, args.data_dir, "train_runs", "step_log", "resource_samples"
    )
    supervise_runs(
        *tables, args.output_dir, _settings_from_args(RunSettings, args)
    ).show()


def _follow_runs(spark: SparkSession, args: Namespace) -> None:
    """Stream run records from an input directory and incrementally update the output table."""
    if args.stream == "activity":
        events = read_stream(spark, args.inbox, "step_log", args.files_per_delivery)
        job = monitoring.stream_activity_periods(
            events, args.output_dir, interval=args.interval
        )
    else:
        start_stream, table_name = RUN_STREAMS[args.stream]
        events = read_stream(spark, args.inbox, table_name, args.files_per_delivery)
        runs_df = read_table(spark, args.data_dir, "train_runs")
        job = start_stream(
            events,
            runs_df,
            args.output_dir,
            _settings_from_args(RunSettings, args),
            args.interval,
        )
    job.result().show()


def _follow_changes(spark: SparkSession, args: Namespace) -> None:
    """Stream corpus changes from an input directory and incrementally update the token cache."""
    changes = read_stream(spark, args.inbox, "code_changes", args.files_per_delivery)
    job = stream_token_cache(
        changes, args.inbox, *_get_encoding_args(spark, args), args.split, args.interval
    )
    print(f"{job.result().count()} examples")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables, show the result and optionally save it."""
    result: DataFrame = QUERIES[args.name](spark, args.data_dir)
    (Table(spark, args.store_in).replace(result) if args.store_in else result).show()


def _settings_from_args(settings_cls: type, args: Namespace):
    """Instantiate a dataclass from the CLI arguments that match its field names."""
    return settings_cls(
        **{
            f.name: getattr(args, f.name)
            for f in fields(settings_cls)
            if f.name in args
        }
    )


def _load_vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    names = ("pad_id", "start_id", "append_end", "padding_side")
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    if args.vocabulary in INSTALLED_VOCABULARIES:
        return Vocabulary.named(args.vocabulary, **options)
    if files.is_folder(spark, args.vocabulary):
        return read_model_folder(spark, args.vocabulary, **options)
    return Vocabulary.from_file(spark, args.vocabulary, args.end_token, **options)


def _get_encoding_args(
    spark: SparkSession, args: Namespace
) -> tuple[Vocabulary, str, int]:
    return _load_vocabulary(spark, args), args.cache_dir, args.max_length


def _build_numeric_options(
    settings_cls: type, field_name: str | None = None
) -> ArgumentParser:
    """Build a parent parser with a numeric option per dataclass field, or just ``field_name``."""
    parser = ArgumentParser(add_help=False)
    for field in (
        field for field in fields(settings_cls) if field_name in (None, field.name)
    ):
        arg_type = float if isinstance(field.default, float) else int
        words = field.name.split("_")
        parser.add_argument(
            "--" + "-".join(words),
            type=arg_type,
            default=field.default,
            help=" ".join(words),
        )
    return parser


class _AddSplitFiles(Action):
    """Collect options such as ``--split-files 'train=src/**'`` into a dict of patterns by split."""

    def __call__(self, parser, args, value, option=None) -> None:
        split, _, pattern = value.partition("=")
        if not pattern:
            parser.error(f"{option} takes SPLIT=PATTERN, not {value!r}")
        args.split_files = args.split_files or {}
        args.split_files.setdefault(split, []).append(pattern)


def _build_parser() -> ArgumentParser:
    dataset_opts, vocab_opts, output_opts, data_opts, stream_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    dataset_opts.add_argument(
        "--split-files",
        action=_AddSplitFiles,
        metavar="SPLIT=PATTERN",
        help="replaces the card",
    )
    dataset_opts.add_argument("--config", help="one of the card's configurations")
    source_opts = ArgumentParser(add_help=False, parents=[dataset_opts])
    source_opts.add_argument("location", help="a file, a folder or a catalog table")
    source_opts.add_argument(
        "--split", default="train", help="a name, or slices joined by +"
    )
    source_opts.add_argument(
        "--format", choices=[*FILE_FORMATS, "table"], help="if unset, by file name"
    )
    source_opts.add_argument(
        "--id-col", default="example_id", help="if absent, rows are numbered"
    )
    source_opts.add_argument(
        "--text-col", help="if unset, it is chosen from the schema"
    )
    source_opts.add_argument("--schema", help="the columns, as DDL")
    vocab_opts.add_argument(
        "--vocabulary", default="byte_bpe_50k", help="a name, file or folder"
    )
    vocab_opts.add_argument(
        "--end-token", default="<|endoftext|>", help="in a JSON vocabulary"
    )
    vocab_opts.add_argument(
        "--pad-id", type=int, help="if there is none, the end token pads"
    )
    vocab_opts.add_argument(
        "--start-id", type=int, help="a token to open every example with"
    )
    vocab_opts.add_argument(
        "--append-end",
        action="store_true",
        default=None,
        help="close it with the end token",
    )
    vocab_opts.add_argument("--padding-side", choices=["right", "left"])
    encoding_opts = ArgumentParser(add_help=False, parents=[vocab_opts])
    encoding_opts.add_argument(
        "--cache-dir", required=True, help="the token cache's folder"
    )
    output_opts.add_argument(
        "--output-dir", required=True, help="where results are stored"
    )
    data_opts.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet"
    )
    stream_opts.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_opts.add_argument(
        "--files-per-delivery", type=int, help="the most to take at once"
    )
    stream_opts.add_argument(
        "--interval", help="such as '1 minute'; if unset, catch up and end"
    )
    run_opts = _build_numeric_options(RunSettings)
    length_opts = _build_numeric_options(RunSettings, "max_length")
    batch_opts = _build_numeric_options(RunSettings, "encode_batch_size")

    parser = ArgumentParser(prog="lmfeed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            parents=parents,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("manifest", _manifest, output_opts).add_argument("folder")
    import_cmd = add_command("import", _import, output_opts, dataset_opts)
    import_cmd.add_argument("folders", nargs="+")
    import_cmd.add_argument(
        "--split", help="a name, or slices joined by +; if unset, all splits"
    )
    import_cmd.add_argument(
        "--all-columns", action="store_true", help="not just key and text"
    )
    add_command(
        "publish",
        _publish,
        source_opts,
        vocab_opts,
        output_opts,
        length_opts,
        batch_opts,
    ).add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="at the most"
    )
    add_command(
        "prepare", _prepare, source_opts, encoding_opts, length_opts, batch_opts
    ).add_argument("--changes", help="a Parquet table of code changes to merge")
    add_command("compact", _compact).add_argument("cache_dir")
    shards_cmd = add_command(
        "prepare-shards", _prepare_shards, encoding_opts, length_opts
    )
    shards_cmd.add_argument("folder", help="holds <split>/<file>")
    validate_cmd = add_command("validate", _validate, output_opts)
    validate_cmd.add_argument("location", help="a Parquet table of tokenized rows")
    validate_cmd.add_argument(
        "--ids", type=int, required=True, help="the size of the vocabulary"
    )
    validate_cmd.add_argument(
        "--positions", type=int, required=True, help="the model's context length"
    )
    feed_cmd = add_command(
        "feed", _feed, source_opts, encoding_opts, output_opts, run_opts
    )
    feed_cmd.add_argument("--tag", default="final", help="saves under manual-<tag>")
    feed_cmd.add_argument("--run-id", help="the run to resume")
    feed_cmd.add_argument(
        "--runs-root", help="the folder that holds one output folder per run"
    )
    add_command("scan", _scan, output_opts).add_argument("runs_root")
    add_command("catalog", _catalog, output_opts).add_argument("runs_root")
    add_command("history", _history, output_opts).add_argument("runs_root")
    add_command("merge-log", _merge_log, output_opts).add_argument(
        "events", help="a Parquet table"
    )
    add_command("restart", _restart, data_opts, output_opts, run_opts)
    add_command("supervise", _supervise, data_opts, output_opts, run_opts)
    add_command(
        "follow-runs", _follow_runs, stream_opts, data_opts, output_opts, run_opts
    ).add_argument("stream", choices=[*RUN_STREAMS, "activity"])
    changes_cmd = add_command(
        "follow-changes", _follow_changes, stream_opts, encoding_opts, length_opts
    )
    for cmd in (shards_cmd, changes_cmd):
        cmd.add_argument("--split", default="train", help="the split's name")
    query_cmd = add_command("query", _query, data_opts)
    query_cmd.formatter_class = RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    query_cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of those below"
    )
    query_cmd.add_argument("--store-in", help="a folder to store the result in")
    return parser
