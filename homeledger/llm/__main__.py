"""``python -m homeledger.llm <query> --data <folder> --output <new folder>``: run a corpus query and write Parquet."""

import argparse
import inspect

from homeledger.llm import queries
from homeledger.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="homeledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
