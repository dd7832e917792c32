"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve their input columns, including extra ones. Texts are processed
without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmfeed.functions.sql import quoted
from lmfeed.llm.language import fit_language_model, identify_language
from lmfeed.llm.minhash import drop_near_duplicates
from lmfeed.llm.mixing import mix_documents
from lmfeed.llm.packing import pack_documents
from lmfeed.llm.queries import SEPARATOR_ID, SEQUENCE_TOKENS, TRAINING_MIX, read_table
from lmfeed.llm.secrets import redact_secrets
from lmfeed.session import build_session, materialize
from lmfeed.sources.layout import find_layout
from lmfeed.sources.store import Table
from lmfeed.sources.tables import table_path
from lmfeed.sources.token_cache import fingerprint
from lmfeed.vocabulary import Vocabulary

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is fitted on the documents' own labels, and missing labels are filled with its
    predictions. If no document is labelled, the input is returned unchanged. Null text counts as
    having no letters, and duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    other_cols = [quoted(name) for name in docs.columns if name != "text"]
    predictions = identify_language(
        docs.select("text", F.struct(*other_cols).alias("rest")), model
    )
    with_lang = F.col("rest").withField("lang", F.coalesce("rest.lang", "lang_pred"))
    filtered = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).withColumn(
        "rest", with_lang
    )
    return filtered.select("text", "rest.*").select(*map(quoted, docs.columns))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Rows with the same id and text are deduplicated even if they contain no words. Other documents
    with no words are retained, as are all rows with a null id.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target share of the word count.

    Null is treated as a separate source, and duplicate rows are sampled individually.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents into one row per sequence, with token ids and provenance.

    Null text produces only the separator token, and duplicate rows are packed once per occurrence.
    """
    return pack_documents(docs, Vocabulary.named(), SEQUENCE_TOKENS, SEPARATOR_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet.

    Outputs are temporary unless ``work_dir`` is set. In that case they are persisted there, and a
    rerun with the same input files and settings resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    if work_dir is None:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs
    layout = find_layout(
        spark, table_path(sf_dir, "documents"), "parquet", by_split=False
    )
    settings = MIN_LANGUAGE_SCORE, TRAINING_MIX, SEQUENCE_TOKENS, SEPARATOR_ID
    cache_key = fingerprint(
        {"corpus": layout.everything.signature, "settings": repr(settings)}
    )
    stage_tables = [Table(spark, work_dir, cache_key, name) for name, _ in STAGES]
    num_completed = max(
        (n for n, table in enumerate(stage_tables, 1) if table.exists()), default=0
    )
    docs = stage_tables[num_completed - 1].read() if num_completed else docs
    for (_, stage), table in zip(STAGES[num_completed:], stage_tables[num_completed:]):
        docs = table.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "--output-dir", required=True, help="where the sequences are stored"
    )
    parser.add_argument(
        "--work-dir", help="keeps each stage's result, so that a rerun goes on"
    )
    args, spark = parser.parse_args(), build_session()
    sequences = run(spark, args.data_dir, args.work_dir)
    print(f"{Table(spark, args.output_dir).replace(sequences).count()} sequences")


if __name__ == "__main__":
    main()
