"""Keep a lake of bank transactions, and run reports and fraud analytics on it."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers import catalog, medallion
from tallyhouse.layers.silver import TRANSACTIONS
from tallyhouse.plans.common import Job
from tallyhouse.plans.index import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.feeds import SCHEMAS, Files
from tallyhouse.streaming import gold

Command = Callable[[argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(options)


def load(options: argparse.Namespace) -> None:
    """Carry one delivery through bronze and silver to gold. Repeat the command to resume a stopped run."""
    paths = {feed: getattr(options, feed) for feed in medallion.FEEDS}
    landed = {
        feed: _build_file_source(options, feed, path)
        for feed, path in paths.items()
        if path
    }
    for feed, checked in medallion.run_batch(
        _build_lake(options), _build_batch(options), landed
    ).items():
        print(f"{feed}: {checked.n_valid} valid, {checked.n_rejected} quarantined")


def follow(options: argparse.Namespace) -> None:
    """Carry transaction files through to the fact, the customer features and the daily balances as they land."""
    lake = _build_lake(options)
    stream = _build_file_source(options, TRANSACTIONS, options.landing).stream(
        lake.spark
    )
    gold.start_medallion_stream(lake, stream, options.every).awaitTermination()


def report(options: argparse.Namespace) -> None:
    """Publish the fact and the customers in the catalog, and store the standard SQL reports in the lake."""
    lake = _build_lake(options)
    catalog.publish(lake, options.database)
    for name, rows in catalog.store_reports(
        lake, options.database, _build_batch(options)
    ).items():
        print(f"reports/{name}: {rows.count()} rows")


def jobs(options: argparse.Namespace) -> None:
    """List the ready-to-run jobs and what each is for."""
    for name, job in JOBS.items():
        days = "".join(
            f" [--day {day} {default}]"
            for day, default in _get_date_defaults(job).items()
        )
        print(f"{name}{days}: {job.__doc__.splitlines()[0]}")


def run(options: argparse.Namespace) -> None:
    """Run one job on a folder of raw feeds, and show the start of its result or write all of it."""
    job = JOBS[options.job]
    days = {name: date.fromisoformat(day) for name, day in options.day}
    if unknown := sorted(set(days) - set(_get_date_defaults(job))):
        raise SystemExit(f"{options.job} has no day called {', '.join(unknown)}.")
    rows = job(_get_session(), options.feeds, **days)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    lake, batch, files = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument(
        "--lake", required=True, metavar="FOLDER", help="the lake's root folder"
    )
    batch.add_argument(
        "--batch",
        required=True,
        metavar="ID",
        help="names the run; a table takes each id once",
    )
    batch.add_argument(
        "--executed-at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="ISO time; default now",
    )
    files.add_argument(
        "--format", default="parquet", help="any format that Spark reads"
    )
    files.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="reader option",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=shared,
        )
        own.set_defaults(command=command)
        return own

    loading = add(load, lake, batch, files)
    for feed in medallion.FEEDS:
        loading.add_argument(
            f"--{feed}", metavar="PATH", help="the feed's landed files"
        )
    following = add(follow, lake, files)
    following.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="where transaction files land",
    )
    following.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )
    add(report, lake, batch).add_argument(
        "--database", default="tallyhouse", help="where to publish the tables"
    )
    add(jobs)
    running = add(run)
    running.add_argument("job", choices=JOBS, metavar="JOB")
    running.add_argument(
        "--feeds",
        required=True,
        metavar="FOLDER",
        help="holds one <feed>.parquet per feed",
    )
    running.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    running.add_argument(
        "--day",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "DATE"),
        help="see 'jobs'",
    )
    return parser


def _get_date_defaults(job: Job) -> dict[str, date]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, date)
    }


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_lake(options: argparse.Namespace) -> Lake:
    return Lake(_get_session(), options.lake)


def _build_batch(options: argparse.Namespace) -> Batch:
    return Batch(options.batch, options.executed_at or datetime.now(UTC))


def _build_file_source(options: argparse.Namespace, feed: str, path: str) -> Files:
    return Files(path, options.format, SCHEMAS[feed], dict(options.option))
