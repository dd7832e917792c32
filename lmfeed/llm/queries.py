"""Predefined queries that run the curation operators over full tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the tables in ``SCHEMAS`` as
``<name>.parquet``. Most report counts and digests; the operators return the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import named
from lmfeed.llm.alignment import align_tokens, summarize_alignments
from lmfeed.llm.bpe import decode_documents, encode_documents
from lmfeed.llm.chat import format_turns, parse_conversations
from lmfeed.llm.columns import words
from lmfeed.llm.embedding_dedup import near_duplicate_vectors
from lmfeed.llm.language import fit_language_model, identify_language
from lmfeed.llm.minhash import near_duplicate_classes
from lmfeed.llm.mixing import Mix, plan_mix
from lmfeed.llm.packing import pack_documents
from lmfeed.llm.periodic_runs import collapse_periodic_runs
from lmfeed.llm.quality_ranker import classify_quality, fit_ranker, preference_pairs
from lmfeed.llm.quality_rules import (
    BASE_COUNTS,
    BASE_RULES,
    TextMetrics,
    apply_quality_rules,
)
from lmfeed.llm.secrets import find_secrets
from lmfeed.llm.suffix_dedup import remove_repeated_passages
from lmfeed.sources.tables import table_path
from lmfeed.vocabulary import Vocabulary

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# A budget of 1.5 epochs, with each document used at most twice.
TRAINING_MIX = Mix(weights=(3, 1, 2), budget=1.5, max_repeats=2)
SEQUENCE_TOKENS, SEPARATOR_ID = 1024, 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _assign_fold(n_folds: int) -> Column:
    """Return a document's fold for held-out evaluation, or null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = TextMetrics(F.col("text"), {name: F.col(name) for name in BASE_COUNTS})
    base_failed = F.greatest(*(rule(metrics) for rule in BASE_RULES.values())).alias(
        "base_failed"
    )
    evaluated = apply_quality_rules(docs, report=BASE_COUNTS)
    return evaluated.select("doc_id", *BASE_COUNTS, base_failed, "kept")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans that contribute to the loss."""
    return format_turns(read_table(spark, data_dir, "conversations"))


def chat_report(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, and return digests of its turns and loss text."""
    turns_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parse_conversations(format_turns(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_expr}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of known kinds."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = {
        f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
        for kind in ("assign", "access", "hex")
    }
    known = format_spans("filter(secrets, s -> s.kind != 'random')")
    return find_secrets(docs).select(
        "doc_id",
        *named(
            **counts, base_sha256=f"sha2({known}, 256)", spans=format_spans("secrets")
        ),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(_assign_fold(5) != 0))
    held_out = _assign_fold(5).eqNullSafe(0).alias("held_out")
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under ``TRAINING_MIX`` and its source's target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte passages; return per-document removal counts and an output digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine threshold of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, Vocabulary.named(), SEQUENCE_TOKENS, SEPARATOR_ID)
    segments = sequences.select("sequence_id", F.inline("pieces"))
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three label folds from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    scored = classify_quality(
        docs, fit_ranker(docs, preference_pairs(labels)), keep=labels
    )
    return scored.select(
        "doc_id", _assign_fold(3).eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of all runs and the collapsed text."""
    # Runs are sorted by start and period, so ties resolve to the earlier run.
    has_more_repeats = "run.length * best.period > best.length * run.period"
    best_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
    lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        collapse_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("best", F.expr(best_run_expr))
        .select(
            "doc_id",
            *named(n_runs="bigint(size(runs))"),
            "best.*",
            *named(
                exponent_milli="1000 * best.length div best.period",
                runs_sha256=f"sha2(array_join({lines}, ''), 256)",
            ),
            F.sha2(F.array_join(words("collapsed"), " "), 256).alias(
                "collapsed_sha256"
            ),
        )
    )


def repeating_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word sequences that repeat at least four times consecutively."""
    return periodic_run_report(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and encoded/decoded digests using end-of-word BPE."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = Vocabulary.named("word_bpe_49k")
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id",
        *named(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(array_join(cast(token_ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's byte-level/SentencePiece token alignment and how typical it is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabularies = Vocabulary.named("byte_bpe_50k"), Vocabulary.named("piece_bpe_32k")
    return summarize_alignments(align_tokens(docs, *vocabularies).drop("text"))
