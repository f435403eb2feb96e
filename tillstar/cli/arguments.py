"""The commands' arguments."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from tillstar.cli import commands
from tillstar.definitions import named_queries
from tillstar.ingest.exports import DATASETS
from tillstar.plans.compaction import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from tillstar.plans.subset import DEFAULT_SEED
from tillstar.reports.measures import BASE_MEASURES, MEASURES
from tillstar.schemas import SCHEMA
from tillstar.sources.sample_folder import FORMATS
from tillstar.warehouse.star import ATTRIBUTES

# Declares a command from its function and the groups of arguments that it shares with others.
AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for add_arguments in (*shared, _common):
            add_arguments(added)
        return added

    _add_prepare_commands(command)
    _add_load_commands(command)
    _add_query_commands(command)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _common(parser: ArgumentParser) -> None:
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )


def _dates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, help="first day, as yyyy-MM-dd"
    )
    parser.add_argument("--end", type=date.fromisoformat, help="last day, included")


def _sample(parser: ArgumentParser) -> None:
    parser.add_argument("--sample-dir", required=True, help="sample folder")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--out-dir", required=True, help="folder to write")


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", metavar="PATH", help="folder of the warehouse")
    parser.add_argument("--schema", default=SCHEMA, help="its name in the catalog")


def _star(parser: ArgumentParser) -> None:
    _warehouse(parser)
    parser.add_argument(
        "--data-dir", help="ask these input tables instead of the warehouse"
    )


def _add_prepare_commands(command: AddCommand) -> None:
    subset = command(commands.subset, _output, _dates)
    subset.add_argument(
        "--data-dir", required=True, help="folder of the three raw CSV files"
    )
    subset.add_argument(
        "--frac", type=float, help="random fraction to keep, instead of dates"
    )
    subset.add_argument("--seed", type=int, default=DEFAULT_SEED)
    subset.add_argument("--format", choices=FORMATS, default="parquet")
    subset.add_argument(
        "--multiline-log",
        action="store_true",
        help="the log has line breaks inside quotes",
    )

    command(commands.export, _sample, _output)

    command(commands.calendar, _sample, _dates)

    ingest = command(commands.ingest, _output)
    ingest.add_argument("dataset", choices=DATASETS)
    ingest.add_argument(
        "--exports", required=True, help="Parquet table of whole CSV files"
    )


def _add_load_commands(command: AddCommand) -> None:
    mode = command(
        commands.load, _sample, _warehouse, _dates
    ).add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="refuse conflicts and missing prices"
    )
    mode.add_argument(
        "--resume", action="store_true", help="load only the months still missing"
    )
    mode.add_argument(
        "--keep-waiting", action="store_true", help="hold unknown ids for updates"
    )

    command(commands.load_database, _sample)

    merge = command(commands.merge, _warehouse)
    merge.add_argument(
        "--messages", required=True, help="Parquet table of feed messages"
    )

    upsert = command(commands.upsert, _warehouse)
    upsert.add_argument("dimension", choices=commands.UPDATED_DIMENSIONS)
    upsert.add_argument(
        "--updates", required=True, help="Parquet table of changed records"
    )

    update = command(commands.update, _warehouse)
    update.add_argument(
        "--delivery", required=True, help="folder of the feed and update tables"
    )

    correct = command(commands.correct, _warehouse)
    correct.add_argument(
        "--corrections", required=True, help="Parquet table of the changes"
    )
    correct.add_argument(
        "--messages", required=True, help="Parquet table of all feed messages"
    )

    compact = command(commands.compact, _warehouse)
    compact.add_argument("--small-mb", type=int, default=SMALL_FILE_BYTES // 2**20)
    compact.add_argument("--target-mb", type=int, default=TARGET_FILE_BYTES // 2**20)

    command(commands.recover, _warehouse)
    command(commands.reconcile, _sample, _warehouse)

    stream = command(commands.stream, _warehouse, _output)
    stream.add_argument(
        "--arrivals", required=True, help="folder that feed files arrive in"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )


def _add_query_commands(command: AddCommand) -> None:
    measure = command(commands.measure, _star)
    measure.add_argument(
        "--measures", nargs="+", choices=MEASURES, default=BASE_MEASURES
    )
    measure.add_argument(
        "--by", nargs="+", choices=ATTRIBUTES, default=[], metavar="ATTRIBUTE"
    )
    measure.add_argument(
        "--where", nargs="+", default=[], metavar="NAME=VALUE|NAME=LOW..HIGH"
    )

    command(commands.report, _star).add_argument("name", choices=commands.REPORTS)
    command(commands.refresh_dashboard, _star, _output)
    command(commands.sql, _warehouse).add_argument("statement")

    query = command(commands.query)
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
