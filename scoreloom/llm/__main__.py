"""Command line: apply one corpus operator to a whole table and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from scoreloom.llm import queries
from scoreloom.session import build_session
from scoreloom.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m scoreloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for query in queries.ALL_QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of documents, labels, pages and embeddings",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(build_session(args.master), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
