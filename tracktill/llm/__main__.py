"""Run one corpus query: ``python -m tracktill.llm QUERY --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tracktill.llm import queries
from tracktill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tracktill.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and query.__doc__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--input", required=True, help="folder of corpus tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.add_argument(
                "--local-cores", type=int, help="run on this machine"
            )
    args = parser.parse_args(argv)
    writes_files = "output" in inspect.signature(args.query).parameters
    query_kwargs = {"output": f"{args.output}/files"} if writes_files else {}
    result = args.query(build_session(args.local_cores), args.input, **query_kwargs)
    result.write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
