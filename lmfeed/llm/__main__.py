"""Run a curation query on a directory of tables and save the result."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lmfeed.llm import queries
from lmfeed.session import build_session
from lmfeed.sources.store import Table

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.quality_scores,
        queries.language_id,
        queries.minhash_dedup,
        queries.suffix_dedup,
        queries.embedding_dedup,
        queries.secret_scan,
        queries.source_mix,
        queries.formatted_conversations,
        queries.packed_pieces,
        queries.repeating_stretches,
        queries.bpe_round_trip,
        queries.token_alignment,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="lmfeed.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet"
    )
    parser.add_argument(
        "--output-dir", required=True, help="where the result is stored"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    Table(spark, args.output_dir).replace(
        QUERIES[args.name](spark, args.data_dir)
    ).show()


if __name__ == "__main__":
    main()
