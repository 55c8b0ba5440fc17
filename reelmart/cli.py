"""Command-line interface for scheduled and manual runs: ``python -m reelmart --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog import JOBS
from reelmart.plans.daily import catch_up, run_daily
from reelmart.plans.erasure import erase
from reelmart.plans.export import export_reporting_table
from reelmart.plans.extraction import extract
from reelmart.plans.mart import create_tables, load_mart
from reelmart.plans.retry import retry_quarantined
from reelmart.plans.rollback import roll_back_batch
from reelmart.quality.integrity import count_mart_violations
from reelmart.session import build_session
from reelmart.settings import MIN_SUBSCRIBERS
from reelmart.sources.inputs import Inputs
from reelmart.sources.older_mart import OlderMart
from reelmart.sources.warehouse import LAYERS, Mart, Staging
from reelmart.streaming.mart import stream_into_mart


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    return args.command(args) or 0


def _extract(args: Namespace) -> None:
    """Extract landed API responses into staging."""
    extract(
        _build_inputs(args),
        Staging(_get_spark(), args.staging),
        args.min_subscribers,
        args.batches,
    )


def _load_mart(args: Namespace) -> None:
    """Load staged rows into the star schema."""
    staged = Inputs(_get_spark(), args.staging).staged.of_batches(args.batches)
    load_mart(_mart(args), staged, args.load_date, args.refresh_channel_counts)


def _daily_run(args: Namespace) -> None:
    """Run an incremental search, stage the results, load the mart and log the run."""
    mart = _mart(args, with_run_log=True)
    staging = Staging(_get_spark(), args.staging)
    run_daily(
        _build_inputs(args),
        staging,
        mart,
        args.started_at,
        args.min_subscribers,
        args.batch_id,
    )


def _catch_up(args: Namespace) -> None:
    """Backfill landed runs missing from the run log: stage, load and log them."""
    mart = _mart(args, with_run_log=True)
    loaded_runs = catch_up(
        _build_inputs(args),
        Staging(_get_spark(), args.staging),
        mart,
        args.min_subscribers,
    )
    print(f"loaded runs: {loaded_runs}")


def _stream(args: Namespace) -> None:
    """Load the search responses that arrived since this command last ran."""
    stream_into_mart(
        _build_inputs(args), _mart(args), args.load_date, args.min_subscribers
    )


def _retry_quarantined(args: Namespace) -> None:
    """Load the quarantined pairs and facts whose video or channel has since arrived."""
    retry_quarantined(_open_existing_mart(args), args.load_date)


def _roll_back(args: Namespace) -> None:
    """Roll back one run from staging and the mart."""
    mart = _open_existing_mart(args)
    staging = Staging(_get_spark(), args.staging)
    roll_back_batch(staging, mart, args.run, args.load_date, _prior(args))


def _erase(args: Namespace) -> None:
    """Erase the channels on the takedown list and print the old folders that must be deleted."""
    mart = _open_existing_mart(args)
    staging = Staging(_get_spark(), args.staging)
    for folder in erase(
        Inputs(_get_spark(), args.input).takedown_channels, staging, mart
    ):
        print(folder)


def _export(args: Namespace) -> None:
    """Export the mart as a single denormalized table of videos."""
    export_reporting_table(_get_spark(), _open_existing_mart(args).folder, args.export)


def _compact(args: Namespace) -> None:
    """Compact each table and print the superseded folders."""
    for table in (
        table for layer in LAYERS for table in layer(_get_spark(), args.folder).tables
    ):
        table.compact()
        for folder in table.superseded():
            print(folder)


def _check_mart(args: Namespace) -> int:
    """Check the mart's key constraints and referential integrity; exit with 1 on any violation."""
    failed_checks = (
        count_mart_violations(_open_existing_mart(args))
        .filter("violations > 0")
        .collect()
    )
    for table_name, rule_name, violations in failed_checks:
        print(f"{table_name}: {rule_name}: {violations} violations")
    return 1 if failed_checks else 0


def _run(args: Namespace) -> None:
    """Run a job by name and show or write its result."""
    job = JOBS[args.job]
    _write_or_show(
        job(
            _get_spark(),
            args.input,
            **dict(_parse_assignment(job, text) for text in args.set),
        ),
        args,
    )


def _sql(args: Namespace) -> None:
    """Run a SQL query against the tables in a folder and show or write the result."""
    for layer in LAYERS:
        layer(_get_spark(), args.folder).create_views()
    _write_or_show(_get_spark().sql(args.statement), args)


def _list(_: Namespace) -> None:
    """List the jobs available to "run"."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe(args: Namespace) -> None:
    """Show a job's description and the parameters that --set can override."""
    job = JOBS[args.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, parameter in _get_job_parameters(job).items():
        print(f"{name}={parameter.default}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _build_inputs(args: Namespace) -> Inputs:
    return Inputs(_get_spark(), args.input, args.topics_file)


def _mart(args: Namespace, with_run_log: bool = False) -> Mart:
    mart = Mart(_get_spark(), args.mart)
    tables = [*mart.star, mart.run_log] if with_run_log else mart.star
    create_tables(mart, _prior(args), tables)
    return mart


def _open_existing_mart(args: Namespace) -> Mart:
    return Mart(_get_spark(), args.mart).existing()


def _prior(args: Namespace) -> Inputs | None:
    return OlderMart(_get_spark(), args.prior) if args.prior else None


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_assignment(job: Callable, assignment: str) -> tuple[str, Any]:
    """Parse ``name=value``, converting the value to the job parameter's annotated type."""
    converters = {
        int: int,
        int | None: int,
        float: float,
        date: date.fromisoformat,
        datetime: _instant,
        Sequence[int]: lambda text: [int(part) for part in text.split(",")],
    }
    name, _, text = assignment.partition("=")
    job_params = _get_job_parameters(job)
    if name not in job_params:
        raise SystemExit(
            f"{job.__name__} has no parameter {name!r}; it takes {list(job_params)}"
        )
    return name, converters.get(job_params[name].annotation, str)(text)


def _build_parser() -> ArgumentParser:
    now = datetime.now(timezone.utc)
    options = {
        "job": dict(choices=JOBS, metavar="JOB", help='a name from "list"'),
        "statement": dict(help="a Spark SQL query"),
        "run": dict(type=int, metavar="ID", help="the batch_id of the run"),
        "--export": dict(required=True, help="folder of the flat table"),
        "--batch-id": dict(
            type=int, metavar="ID", help="default: one above every known run"
        ),
        "--folder": dict(
            required=True, help="folder of staging, the mart, streams or all"
        ),
        "--input": dict(required=True, help="folder of input tables"),
        "--staging": dict(required=True, help="folder of the staging tables"),
        "--mart": dict(
            required=True, help="folder of the mart; may be the staging folder"
        ),
        "--prior": dict(
            help="folder with the prior tables that a new mart starts from"
        ),
        "--topics-file": dict(
            help='JSON file with a "queries" array, not the topics table'
        ),
        "--min-subscribers": dict(
            type=int, default=MIN_SUBSCRIBERS, help="default: %(default)s"
        ),
        "--batches": dict(type=int, nargs="+", metavar="ID", help="only these runs"),
        "--load-date": dict(
            type=date.fromisoformat, default=now.date(), help="default: today"
        ),
        "--started-at": dict(
            type=_instant, default=now, help="give the same time to retry a run"
        ),
        "--refresh-channel-counts": dict(
            action="store_true", help="replace first-seen counts"
        ),
        "--output": dict(help="new folder for the result as Parquet"),
        "--set": dict(
            action="append", default=[], metavar="NAME=VALUE", help="a job parameter"
        ),
    }
    input_flags = ("--input", "--topics-file", "--min-subscribers")
    mart_flags = ("--mart", "--prior")
    commands = {
        "extract": (_extract, [*input_flags, "--staging", "--batches"]),
        "load-mart": (
            _load_mart,
            [
                "--staging",
                *mart_flags,
                "--batches",
                "--load-date",
                "--refresh-channel-counts",
            ],
        ),
        "daily-run": (
            _daily_run,
            [*input_flags, "--staging", *mart_flags, "--started-at", "--batch-id"],
        ),
        "catch-up": (_catch_up, [*input_flags, "--staging", *mart_flags]),
        "stream": (_stream, [*input_flags, *mart_flags, "--load-date"]),
        "retry-quarantined": (_retry_quarantined, ["--mart", "--load-date"]),
        "roll-back": (_roll_back, ["run", "--staging", *mart_flags, "--load-date"]),
        "erase": (_erase, ["--input", "--staging", "--mart"]),
        "export": (_export, ["--mart", "--export"]),
        "compact": (_compact, ["--folder"]),
        "check-mart": (_check_mart, ["--mart"]),
        "sql": (_sql, ["statement", "--folder", "--output"]),
        "run": (_run, ["job", "--input", "--output", "--set"]),
        "list": (_list, []),
        "describe": (_describe, ["job"]),
    }
    parser = ArgumentParser(
        prog="reelmart", description="Stage, load and analyse video metadata."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    return parser
