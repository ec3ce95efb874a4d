"""Runs one of the corpus queries over a folder of Parquet tables, and saves its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillsight.llm.queries import QUERIES
from tillsight.runtime.session import build_session
from tillsight.runtime.workspace import staging
from tillsight.sources.exports import require_empty_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="tillsight.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents, pages and benchmark, each as .parquet",
    )
    parser.add_argument(
        "--save", required=True, help="new or empty Parquet folder for the result"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    require_empty_folder(spark, args.save)
    with staging(spark):
        queries_by_name[args.query](spark, args.data).write.mode("append").parquet(
            args.save
        )


if __name__ == "__main__":
    main()
