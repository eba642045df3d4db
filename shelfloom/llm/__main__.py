"""Run a built-in corpus query on a directory of Parquet tables and write the result."""

import argparse
import inspect

from shelfloom.llm import queries
from shelfloom.session import session_builder


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser("python -m shelfloom.llm", description=__doc__)
    commands = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries_by_name.items():
        command = commands.add_parser(name, help=query.__doc__.replace("%", "%%"))
        command.add_argument("tables", help="the folder of input tables")
        command.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    result = queries_by_name[arguments.query](
        session_builder().getOrCreate(), arguments.tables
    )
    result.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
