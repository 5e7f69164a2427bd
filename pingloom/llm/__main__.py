"""Run a corpus query on a directory of tables: ``python -m pingloom.llm NAME --data-dir DIR --output DIR``."""

import argparse

from pingloom.llm.queries import QUERIES
from pingloom.session import build_session
from pingloom.sinks.datasets import write_dataset


def main() -> None:
    """Run the selected query and write its result as a Parquet dataset under the output directory."""
    parser = argparse.ArgumentParser(
        prog="pingloom.llm", description="Spark jobs for training corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--output", required=True)
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    write_dataset(
        args.query(build_session(), args.data_dir), args.output, args.query.__name__
    )


if __name__ == "__main__":
    main()
