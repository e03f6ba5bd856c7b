"""The commands and their options."""

from argparse import ArgumentParser
from collections.abc import Callable

from tarmac.catalog import discover_reports
from tarmac.cli import commands
from tarmac.jobs.load import LANDING_TIMEOUT_SECONDS


def build_parser(description: str) -> ArgumentParser:
    """A parser whose result names the function to call as ``command``."""
    parser = ArgumentParser(prog="tarmac", description=description)
    choices = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *option_sets: Callable[[ArgumentParser], None]) -> None:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        sub = choices.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(command=command, dry_run=False)
        for add_options in (_common, *option_sets):
            add_options(sub)

    add(commands.init)
    add(commands.land, _dry_run, _broker, _stream)
    add(commands.recover, _dry_run, _broker)
    add(commands.compact, _dry_run, _json_lake)
    add(commands.consolidate)
    add(commands.close_runs, _dry_run, _broker, _closing)
    add(commands.manifest, _one_run)
    add(commands.load, _dry_run, _load)
    add(commands.load_database, _database)
    add(commands.publish, _dry_run)
    add(commands.check, _dry_run, _broker, _check)
    add(commands.repair, _dry_run)
    add(commands.record_outcomes, _dry_run)
    add(commands.export, _bundle)
    add(commands.run_all, _dry_run, _broker)
    add(commands.watch, _dry_run, _broker, _stream, _live_view)
    add(commands.watch_runs, _dry_run, _stream)
    add(commands.report, _report)
    return parser


def _common(sub: ArgumentParser) -> None:
    sub.add_argument("store", help="folder of the tables")
    sub.add_argument("--master", help="Spark master, if not started by spark-submit")
    sub.add_argument("--verbose", action="store_true", help="log each step")


def _dry_run(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--dry-run", action="store_true", help="change only a scratch fork"
    )


def _broker(sub: ArgumentParser) -> None:
    source = sub.add_mutually_exclusive_group()
    source.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    source.add_argument(
        "--capture", help="broker records as Parquet (default: in the store)"
    )
    sub.add_argument(
        "--topics", default="flight-events", help="Kafka topics, by commas"
    )


def _stream(sub: ArgumentParser) -> None:
    sub.add_argument("--drain", action="store_true", help="stop once caught up")


def _json_lake(sub: ArgumentParser) -> None:
    sub.add_argument("folder", help="tree of JSON envelope files")


def _bundle(sub: ArgumentParser) -> None:
    sub.add_argument("folder", help="new folder for the bundle")


def _live_view(sub: ArgumentParser) -> None:
    sub.add_argument("view", choices=commands.LIVE_VIEWS)


def _closing(sub: ArgumentParser) -> None:
    sub.add_argument("--run-id", help="close only this run, and leave the others open")


def _one_run(sub: ArgumentParser) -> None:
    sub.add_argument("run_id", help="id of the run")


def _load(sub: ArgumentParser) -> None:
    which = sub.add_mutually_exclusive_group()
    which.add_argument("--run-id", help="load this run, whatever its status")
    which.add_argument("--replay", action="store_true", help="load completed runs too")
    sub.add_argument(
        "--json-manifests", metavar="FOLDER", help="take manifests from JSON files"
    )
    sub.add_argument(
        "--json-envelopes", metavar="FOLDER", help="take envelopes from JSON files"
    )
    sub.add_argument(
        "--timeout",
        type=float,
        default=LANDING_TIMEOUT_SECONDS,
        help="seconds to wait for records that have not landed (default: %(default)s)",
    )


def _database(sub: ArgumentParser) -> None:
    sub.add_argument("url", help="JDBC URL")
    sub.add_argument("--connections", type=int, default=8, help="connections per table")
    sub.add_argument("--replay", action="store_true", help="load completed runs too")


def _check(sub: ArgumentParser) -> None:
    which = sub.add_mutually_exclusive_group()
    which.add_argument("--run-id", help="check this run (default: all completed runs)")
    which.add_argument(
        "--latest", action="store_true", help="check the run that completed last"
    )
    sub.add_argument(
        "--replay", action="store_true", help="check that a replay changes nothing"
    )


def _report(sub: ArgumentParser) -> None:
    sub.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    which = sub.add_mutually_exclusive_group()
    which.add_argument("--run-id", help="keep only this run's rows")
    which.add_argument(
        "--newest-run", action="store_true", help="keep only the newest run's rows"
    )
    sub.add_argument(
        "--where", default="true", help="SQL condition on the report's columns"
    )
    sub.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort by these columns"
    )
    sub.add_argument("--terms", nargs="+", help="search terms, for flight_search")
    sub.add_argument(
        "--cutoff", help="end of the training period, for the departure models"
    )
    sub.add_argument("--rows", type=int, default=20, help="rows to print")
    sub.add_argument("--output", help="new folder for the whole report")
