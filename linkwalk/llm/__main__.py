"""Run a text query on a folder of Parquet tables and write the result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkwalk.llm import queries
from linkwalk.runtime.lineage import temporary_tables
from linkwalk.runtime.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_duplicates,
        queries.training_mixture,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.document_anchors,
        queries.contamination,
        queries.languages,
        queries.shard_assignment,
        queries.page_texts,
        queries.membership_proofs,
        queries.repeated_passages,
        queries.embedding_clusters,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        "linkwalk.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="one of those below"
    )
    parser.add_argument("input", help="the folder with the tables")
    parser.add_argument("output", help="a folder on shared storage")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"linkwalk {options.name}")
    with temporary_tables():
        QUERIES[options.name](spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
