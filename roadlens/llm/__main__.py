"""Run one corpus query: ``python -m roadlens.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadlens.llm import queries
from roadlens.session import create_session

QUERIES = (
    queries.importance_selection,
    queries.quality_verdicts,
    queries.toxicity_grades,
    queries.license_scan,
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.archived_pages,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="roadlens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of tables called NAME.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of printing it",
        )
    options = parser.parse_args(argv)

    result_df = options.query(
        SparkSession.getActiveSession() or create_session(), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
