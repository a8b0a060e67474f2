"""Command-line entry point for the corpus queries: ``python -m touchline.llm QUERY FOLDER``."""

import argparse
from collections.abc import Sequence

from touchline import cli
from touchline.llm import queries
from touchline.queries.catalogue import discover_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and print or save its result."""
    parser = argparse.ArgumentParser(
        "touchline.llm", description="Training data on Spark."
    )
    cli.add_commands(parser, discover_queries(queries), "QUERY")
    cli.run(parser.parse_args(argv))


if __name__ == "__main__":
    main()
