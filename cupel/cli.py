"""The command line: one command for each job that a scheduler starts."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from cupel import commands
from cupel.catalog import discover_queries
from cupel.plans.refresh import STAGES
from cupel.session import get_session
from cupel.sources.files import FORMATS
from cupel.sources.lake import LAYERS, TABLE_FORMATS
from cupel.sources.tables import Table
from cupel.sources.topics import MAX_MESSAGES_PER_TRIGGER
from cupel.streaming.jobs import STREAMING_JOBS
from cupel.streaming.runs import TRIGGER_INTERVAL


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the folder under which the tables lie"
    )


def _table(parser: ArgumentParser) -> None:
    _lake(parser)
    parser.add_argument("--layer", required=True, choices=LAYERS)
    parser.add_argument("--table", required=True)


def _target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="the folder of the table to write"
    )


def _files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="a file, or a folder that is read with all folders below it",
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        help="of the source; by default what its path implies",
    )


def _schema(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema",
        help="in DDL; by default inferred, or for a stream the transaction record",
    )


def _arrival(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--arrival-column",
        default="landed_at",
        help="the time that says which load a row is in",
    )


def _topics(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        "--bootstrap-servers",
        default="localhost:9092",
        help="Kafka, or a folder of archived messages",
    )
    parser.add_argument(
        "--starting",
        choices=("latest", "earliest"),
        default="latest",
        help="of a first start",
    )
    parser.add_argument(
        "--max-messages",
        type=int,
        default=MAX_MESSAGES_PER_TRIGGER,
        help="per micro-batch",
    )


def _trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the job keeps its position",
    )
    parser.add_argument(
        "--trigger-seconds", type=float, default=TRIGGER_INTERVAL.total_seconds()
    )
    parser.add_argument(
        "--available-now",
        action="store_true",
        help="stop once all that has arrived is worked off",
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )


def _add_choice_argument(
    parser: ArgumentParser, name: str, purposes: Mapping[str, str]
) -> None:
    """Add a positional argument, and list its choices at the end of the help."""
    parser.add_argument(name, choices=purposes, metavar=name, help="one of those below")
    parser.formatter_class = RawDescriptionHelpFormatter
    width = max(map(len, purposes))
    parser.epilog = "\n".join(
        f"  {choice:{width}}  {purpose}" for choice, purpose in purposes.items()
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(
        prog="cupel", description="Ingest, check and refine data with Spark."
    )
    parsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., int | None], *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = parsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument("--table-format", choices=TABLE_FORMATS, default=Table.format)
        for add_options in shared:
            add_options(own)
        return own

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    ingest_batch = command(commands.ingest_batch, _files, _target, _schema)
    ingest_batch.add_argument("--partition-date", "--date", required=True, **day)
    from_folders = command(commands.backfill_folders, _target)
    from_folders.add_argument(
        "--sources",
        required=True,
        nargs="+",
        help="each in the format that its path implies",
    )
    for backfill in (
        command(commands.backfill, _files, _target, _arrival),
        from_folders,
    ):
        backfill.add_argument("--first", required=True, **day)
        backfill.add_argument("--last", required=True, **day)
    command(commands.ingest_hourly, _files, _lake, _arrival)
    command(commands.ingest_responses, _files, _lake)
    command(commands.ingest_stream, _topics, _lake, _trigger, _schema).add_argument(
        "--topic", required=True
    )
    command(commands.watch_files, _target, _trigger, _schema).add_argument(
        "--source", required=True
    )
    stream = command(commands.stream, _topics, _lake, _trigger)
    _add_choice_argument(
        stream, "job", {name: job.purpose for name, job in STREAMING_JOBS.items()}
    )

    command(commands.load_customers, _files, _lake)
    command(commands.load_table, _files, _lake).add_argument("--table", required=True)
    command(commands.apply_changes, _files, _lake).add_argument(
        "--snapshot", help="the table before the first change"
    )
    command(commands.erase_customers, _files, _lake)

    check = command(commands.check, _table)
    check.add_argument("--checks", help="a JSON file that lists the checks")
    check.add_argument(
        "--partitions",
        nargs="+",
        help="such as the dates of a load; by default the whole table",
    )
    check.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the clock for freshness; by default now",
    )
    command(commands.export_gauges, _lake).add_argument("--output", required=True)

    refresh = command(commands.refresh, _files, _lake)
    refresh.add_argument("--run-id", required=True)
    refresh.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    refresh.add_argument(
        "--load-checks",
        help="a JSON file with the checks that a day must pass to enter Silver",
    )
    refresh.add_argument(
        "--silver-checks",
        help="a JSON file with the checks that a day must pass to enter Gold",
    )
    refresh.add_argument(
        "--due",
        type=datetime.fromisoformat,
        help="when the run should be done; UTC by default",
    )
    command(commands.breaches, _lake, _result)
    command(commands.replay, _lake).add_argument(
        "--since", required=True, help="the first event date", **day
    )
    command(commands.build_star, _lake).add_argument(
        "--since", help="the first event date; by default all", **day
    )

    command(commands.sql, _lake, _result).add_argument("statement")
    query = command(commands.query, _result)
    query.add_argument("--data", required=True, help="the folder of source tables")
    _add_choice_argument(
        query,
        "name",
        {name: function.__doc__ for name, function in discover_queries().items()},
    )

    command(commands.expire, _table).add_argument(
        "--as-of", help="by default today", **day
    )
    command(commands.compact, _table)
    command(commands.cluster, _table, _target).add_argument(
        "--columns", required=True, nargs="+"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    return args.run(get_session(f"cupel {args.run.__name__}"), args) or 0
