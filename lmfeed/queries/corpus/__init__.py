"""Queries that load, prepare and profile a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmfeed.operators import changes, corpus_reports, examples, json_lines, token_checks
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.operators.splits import select_splits
from lmfeed.operators.token_estimate import estimate_tokens
from lmfeed.operators.user_batches import map_batches
from lmfeed.plans import prepare
from lmfeed.plans.prepare import CorpusSource
from lmfeed.queries import code_source, read_code_split
from lmfeed.session import new_folder
from lmfeed.sources.tables import read_table, read_tables, table_path
from lmfeed.vocabulary import INSTALLED_VOCABULARIES, Vocabulary

# Maximum sequence length of the default base model.
CONTEXT_LENGTH = 1024


def _prepare_examples(
    spark: SparkSession, source: CorpusSource, vocabulary: Vocabulary
) -> DataFrame:
    return prepare.prepare_corpus(
        spark, source, vocabulary, new_folder(spark, "tokens")
    ).examples


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and cache the train split of the source files as fixed-length examples."""
    return _prepare_examples(spark, code_source(data_dir), Vocabulary.named())


def prepare_fallback_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare ``documents``, which has no splits, using its first string column as the text."""
    source = CorpusSource(table_path(data_dir, "documents"), id_col="doc_id")
    return _prepare_examples(spark, source, Vocabulary.named())


def prepare_pretokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training columns of a pre-tokenized corpus unchanged."""
    return _prepare_examples(
        spark, CorpusSource(table_path(data_dir, "token_rows")), Vocabulary.named()
    )


def prepare_with_other_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare examples for a model with a start token, left padding and no pad token."""
    vocabulary = Vocabulary.named("piece_bpe_32k", start_id=1, padding_side="left")
    return _prepare_examples(spark, code_source(data_dir), vocabulary)


def prepare_jsonl_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the train shards' valid JSON lines as numbered examples; quarantine invalid lines."""
    lines = read_table(spark, data_dir, "shard_lines")
    cache_dir = new_folder(spark, "tokens")
    return prepare.prepare_json_lines(
        spark, lines, Vocabulary.named(), cache_dir
    ).examples


def refresh_token_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge added, modified and deleted files into the train split's token cache and return it."""
    changes_df = read_table(spark, data_dir, "code_changes")
    cache_dir = new_folder(spark, "tokens")
    source = code_source(data_dir, allow_empty=True)
    return prepare.refresh_token_cache(
        spark, source, changes_df, Vocabulary.named(), cache_dir
    )


def stale_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find examples for which the cache is stale after the corpus changed."""
    corpus, changes_df = read_tables(spark, data_dir, "code_files", "code_changes")
    return changes.stale_cache_entries(corpus, changes_df, Vocabulary.named())


def load_split_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first 10% of the train split, then the validation split, as one numbered corpus."""
    corpus = read_table(spark, data_dir, "code_files").select(
        "example_id", "split", "content"
    )
    return select_splits(corpus, "train[:10%]+validation")


def shard_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw shard's JSON fields and which field, if any, would be tokenized."""
    return json_lines.shard_schemas(read_table(spark, data_dir, "shard_lines"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every source file without truncation or padding."""
    texts = read_table(spark, data_dir, "code_files").select("example_id", "content")
    return examples.tokenize(
        repartition_if_needed(texts, "example_id"), "content", Vocabulary.named()
    )


def mask_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training examples with loss-masked labels, for trainers that do their own batching."""
    vocabulary = Vocabulary.named()
    tokenized_df = examples.ensure_tokenized(
        read_code_split(spark, data_dir), vocabulary
    )
    return examples.mask_labels(tokenized_df, vocabulary.fill_id)


def next_token_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (token, next token) pairs used by the causal language modeling objective."""
    return examples.text_targets(read_code_split(spark, data_dir), Vocabulary.named())


def map_user_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and line feeds in each file using a plain Python batch function."""

    def compute_text_stats(batch: dict[str, list]) -> dict[str, list]:
        texts = batch["content"]
        return {
            "char_count": [None if text is None else len(text) for text in texts],
            "line_feeds": [
                None if text is None else text.count("\n") for text in texts
            ],
            "batch_rows": [len(texts)] * len(texts),
        }

    corpus = read_table(spark, data_dir, "code_files")
    return map_batches(
        corpus,
        compute_text_stats,
        "char_count int, line_feeds int, batch_rows int",
        remove_columns=[
            name for name in corpus.columns if name not in ("example_id", "lang")
        ],
        input_columns=["content"],
    )


def validate_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tokenized examples and return one row per quarantined example and error."""
    token_rows = read_table(spark, data_dir, "token_rows")
    output_dir = new_folder(spark, "validated")
    vocabulary_size = Vocabulary.named().size
    _, quarantine_df = prepare.validate_token_rows(
        token_rows, output_dir, vocabulary_size, CONTEXT_LENGTH
    )
    return quarantine_df.selectExpr("example_id", "explode(problems) AS problem")


def label_masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rebuilding labels by token value affects the tokenized corpus, per origin."""
    token_rows = read_table(spark, data_dir, "token_rows")
    return token_checks.label_masking_audit(token_rows, Vocabulary.named().fill_id)


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of truncation and padding by split and language."""
    corpus = read_table(spark, data_dir, "code_files")
    return corpus_reports.truncation_report(corpus, Vocabulary.named())


def max_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, truncated and padding tokens for each sequence length the model supports."""
    lengths = range(1, CONTEXT_LENGTH + 1)
    return corpus_reports.max_length_sweep(
        read_code_split(spark, data_dir), Vocabulary.named(), lengths
    )


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare token counts and truncated files per language across the installed vocabularies."""
    vocabularies = {name: Vocabulary.named(name) for name in INSTALLED_VOCABULARIES}
    return corpus_reports.tokenizer_comparison(
        read_code_split(spark, data_dir), vocabularies
    )


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of tokens per file by language, to help choose the sequence length."""
    return corpus_reports.token_length_quantiles(
        read_code_split(spark, data_dir), Vocabulary.named()
    )


def estimate_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the train split's token count before and after truncation from a sample."""
    estimate = estimate_tokens(read_code_split(spark, data_dir), Vocabulary.named())
    return estimate.selectExpr("'train' AS split", "*")
