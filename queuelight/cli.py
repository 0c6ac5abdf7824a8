"""Command-line interface to list jobs, ingest a landing directory, run a job, or show published table status."""

import argparse
import inspect
import logging
import re
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from queuelight.jobs import JOBS
from queuelight.plans.arrivals import ingest_arrivals
from queuelight.plans.ingest import ingest_folder
from queuelight.plans.refresh import table_freshness
from queuelight.session import build_session
from queuelight.settings import FcrRules, Settings


def _parse_sheet(text: str) -> str | int:
    """Parse a sheet name, or a 1-based index such as ``#2``. Bare digits, such as ``2024``, are treated as a name."""
    return int(text[1:]) if re.fullmatch(r"#[1-9][0-9]*", text) else text


# Options of the ``run`` command that are forwarded to the job, keyed by job parameter name.
_JOB_OPTIONS = {
    "destinations": (
        "--to",
        {"nargs": "+", "metavar": "DIR", "help": "the folders to publish in"},
    ),
    "run_id": (
        "--run-id",
        {"help": "a restart under the same id skips finished tables"},
    ),
    "state_dir": (
        "--state",
        {
            "metavar": "DIR",
            "help": "where an incremental job or stream keeps its tables",
        },
    ),
    "tables_dir": (
        "--tables",
        {
            "metavar": "DIR",
            "help": "where a job stores the Parquet tables it reports on",
        },
    ),
    "landing_dir": (
        "--landing",
        {"metavar": "DIR", "help": "read the files of this folder, not the archive"},
    ),
    "sheet": (
        "--sheet",
        {
            "type": _parse_sheet,
            "help": "the sheet to read, by name or by position as in #2",
        },
    ),
    "date_cells": (
        "--date-cells",
        {
            "action": "store_true",
            "help": "read date cells as times, not as stored digits",
        },
    ),
    "quarantine_dir": (
        "--quarantine",
        {"metavar": "DIR", "help": "where a loader lists the files it skipped"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "status":
        table_freshness(build_session(), args.destination).show(truncate=False)
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("queuelight").setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings, args.as_of)
    except (OSError, TypeError, ValueError, KeyError) as error:
        parser.error(f"cannot use the settings: {error}")

    if args.command == "ingest":
        sheets = {folder: _parse_sheet(sheet) for folder, sheet in args.sheet}
        extensions = {
            folder: ext_list.split(",") for folder, ext_list in args.extensions
        }
        ingest = ingest_arrivals if args.only_changes else ingest_folder
        sizes_df = ingest(
            build_session(),
            args.landing_dir,
            args.data_dir,
            sheets,
            settings,
            extensions=extensions,
        )
        sizes_df.show(truncate=False)
        return

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    if unsupported_flags := [
        _JOB_OPTIONS[name][0] for name in options if name not in job_params
    ]:
        parser.error(f"{args.job} does not take {', '.join(unsupported_flags)}")
    if "settings" in job_params:
        options["settings"] = settings

    result_df = job(build_session(f"queuelight {args.job}"), args.data_dir, **options)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def load_settings(path: Path | None, as_of: date | None = None) -> Settings:
    """Load ``Settings`` from a TOML file. The reporting date defaults to today in the configured time zone."""

    def lists_to_tuples(table: dict) -> dict:
        return {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in table.items()
        }

    config = (
        lists_to_tuples(tomllib.loads(path.read_text(encoding="utf-8"))) if path else {}
    )
    settings = Settings(
        **config | {"fcr": FcrRules(**lists_to_tuples(config.get("fcr", {})))}
    )
    return replace(
        settings,
        as_of=as_of
        or config.get("as_of")
        or datetime.now(ZoneInfo(settings.zone)).date(),
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", type=Path, metavar="FILE", help="a TOML file of settings"
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DAY",
        help="the reporting day (default: today)",
    )

    parser = argparse.ArgumentParser(
        prog="queuelight", description="Contact-centre reporting on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    status = commands.add_parser(
        "status", help="show the size and latest date of the published tables"
    )
    status.add_argument("destination")

    ingest = commands.add_parser(
        "ingest", parents=[common], help="turn folders of exports into input tables"
    )
    ingest.add_argument("landing_dir")
    ingest.add_argument("data_dir")
    ingest.add_argument(
        "--only-changes",
        action="store_true",
        help="go on from the last run that had this option",
    )
    pair_opts = {"nargs": 2, "action": "append", "default": []}
    ingest.add_argument(
        "--sheet",
        metavar=("FOLDER", "SHEET"),
        help="by name, or by position as in #2",
        **pair_opts,
    )
    ingest.add_argument(
        "--extensions",
        metavar=("FOLDER", "LIST"),
        help="what to load, as in xlsx,txt",
        **pair_opts,
    )

    run = commands.add_parser(
        "run", parents=[common], help="run a job on the input tables"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--out",
        metavar="DIR",
        help="a new folder for the result, as Parquet (default: print its head)",
    )
    for name, (flag, kwargs) in _JOB_OPTIONS.items():
        run.add_argument(flag, dest=name, **kwargs)
    return parser
