"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from sharesift.catalog import entry_points
from sharesift.session import build_session
from sharesift.settings import DEFAULT_SETTINGS, Settings

log = logging.getLogger(__name__)

# Environment variables for database credentials, so they can be kept out of config files.
CREDENTIAL_ENV_VARS = {"user": "SHARESIFT_DB_USER", "password": "SHARESIFT_DB_PASSWORD"}
# Job-specific options, exposed only for jobs that have a parameter with the same name.
JOB_OPTIONS = {
    "stage": {"help": "run only this stage"},
    "report_path": {"help": "file to write the report to"},
    "again": {
        "help": "finished days to run again",
        "type": date.fromisoformat,
        "nargs": "+",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write or display its result."""
    jobs = entry_points()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sharesift").setLevel(logging.INFO)
    settings = _load_settings(args)
    log.info("starting %s; to resume it, pass --run-id %s", args.job, settings.run_id)
    spark = build_session(f"sharesift {args.job}", args.local_cores)
    job_kwargs = {
        name: value for name in JOB_OPTIONS if (value := getattr(args, name, None))
    }
    result = jobs[args.job](spark, args.data, settings, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--store", help="folder of the tables that jobs write; else a trial run"
    )
    common.add_argument(
        "--run-id", help="name of this run; repeat it to resume after a stop"
    )
    common.add_argument("--settings", help="TOML file with further settings")
    common.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    common.add_argument("--rows", type=int, default=30, help="how many rows to show")
    common.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser = argparse.ArgumentParser(
        prog="sharesift", description="Equity screening on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, parents=[common], help=doc.splitlines()[0], description=doc
        )
        for option in JOB_OPTIONS.keys() & inspect.signature(job).parameters.keys():
            command.add_argument(f"--{option.replace('_', '-')}", **JOB_OPTIONS[option])
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULT_SETTINGS
    database = settings.database
    if database:
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        database = replace(database, options={**database.options, **credentials})
    return replace(
        settings,
        store=args.store or settings.store,
        run_id=args.run_id or settings.run_id or uuid.uuid4().hex,
        database=database,
    )
