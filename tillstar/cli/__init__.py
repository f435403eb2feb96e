"""Command-line interface. Run ``tillstar COMMAND --help`` for usage."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstar.cli.arguments import build_parser
from tillstar.definitions import named_queries
from tillstar.session import build_session

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or save it with ``--save``."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.cores)
    try:
        result = options.run(spark, options)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"tillstar {options.command}: {error}") from error
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
