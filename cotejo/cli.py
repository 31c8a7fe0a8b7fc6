"""The command line: run the day's audit, list the jobs, or run one of them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin, get_type_hints

from cotejo.jobs import JOBS
from cotejo.operators.periods import Unit
from cotejo.plans.audit.inputs import (
    AuditSources,
    portal_reader,
    report_view_reader,
    star_schema_reader,
)
from cotejo.plans.audit.run import run_audit
from cotejo.plans.calendars.schedule import DAILY, FULL, build_statutory_calendar
from cotejo.session import build_session
from cotejo.sources.jdbc import Database
from cotejo.sources.paging import HttpPortalClient, Pager

# JDBC credentials are read from environment variables to keep them off the command line.
_JDBC_VARIABLES = {"user": "COTEJO_JDBC_USER", "password": "COTEJO_JDBC_PASSWORD"}


def _build_sources(options: argparse.Namespace) -> AuditSources:
    """Build the audit sources, using live sources where configured and ``--tables`` for the rest.

    Without ``--tables``, holidays come from the statutory calendar.
    """
    if bool(options.jdbc) != bool(options.star_schema or options.report_view):
        raise SystemExit("--jdbc goes together with --star-schema or --report-view.")
    if not options.tables and not (options.jdbc and options.portal):
        raise SystemExit("Give --tables, or both --jdbc and --portal.")
    spark, live_readers = build_session(), {}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _JDBC_VARIABLES.items()
        if env_var in os.environ
    }
    if options.star_schema:
        live_readers["report"] = star_schema_reader(
            spark,
            Database(options.jdbc, credentials),
            options.star_schema,
            options.slice,
        )
    if options.report_view:
        live_readers["report"] = report_view_reader(
            spark,
            Database(options.jdbc, credentials),
            options.report_view,
            options.slice,
        )
    if options.portal:
        live_readers["records"] = portal_reader(
            spark,
            Pager(HttpPortalClient(options.portal), options.page_size),
            options.slice,
        )
    if options.tables:
        return replace(
            AuditSources.from_tables(spark, options.tables, options.parsed),
            **live_readers,
        )
    return AuditSources(
        build_statutory_calendar(
            spark, options.run_date.year - 1, options.run_date.year + 1
        ),
        **live_readers,
    )


def _audit(options: argparse.Namespace) -> None:
    outcome = run_audit(
        _build_sources(options),
        options.run_date,
        options.output_dir,
        options.mode,
        datetime.now(),
    )
    print(json.dumps(outcome.as_dict(), default=str, indent=2))


def _get_job_parameters(job_name: str) -> dict[str, object]:
    """Return a job's parameter types by name, excluding the Spark session and input directory."""
    hints = get_type_hints(JOBS[job_name])
    return {
        name: hints[name]
        for name in list(inspect.signature(JOBS[job_name]).parameters)[2:]
    }


def _parse_value(text: str, param_type: object) -> object:
    """Parse a command-line value as ``param_type``. Dates use ISO format and sequences are comma-separated."""
    if get_origin(param_type) is Sequence:
        return [_parse_value(item, *get_args(param_type)) for item in text.split(",")]
    if get_origin(param_type) is UnionType:
        return _parse_value(text, get_args(param_type)[0])
    if get_origin(param_type) is Literal:
        if text not in get_args(param_type):
            raise ValueError(f"{text!r} is none of {get_args(param_type)}")
        return text
    return (
        param_type.fromisoformat(text)
        if param_type in (date, datetime)
        else param_type(text)
    )


def _list_jobs(_: argparse.Namespace) -> None:
    lines = []
    for name, job in JOBS.items():
        lines += [
            f"{name}({', '.join(_get_job_parameters(name))})",
            f"    {job.__doc__.splitlines()[0].replace('``', '')}",
        ]
    print("\n".join(lines))


def _run_job(options: argparse.Namespace) -> None:
    param_types = _get_job_parameters(options.job)
    job_kwargs = {}
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        if name not in param_types:
            raise SystemExit(
                f"{options.job} has no parameter {name!r}. It takes: {', '.join(param_types) or 'none'}."
            )
        try:
            job_kwargs[name] = _parse_value(raw_value, param_types[name])
        except ValueError as error:
            raise SystemExit(f"Cannot read {name}: {error}") from error
    result_df = JOBS[options.job](build_session(), options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cotejo", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    audit = subparsers.add_parser(
        "audit", help="do what is due on a run date and print the outcome as JSON"
    )
    audit.set_defaults(command=_audit)
    audit.add_argument("output_dir", help="folder under which runs are filed by date")
    audit.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    audit.add_argument("--mode", choices=[DAILY, FULL], help="default: by the calendar")
    audit.add_argument(
        "--tables",
        metavar="DIR",
        help="read the holidays, and any side that is not live, from here",
    )
    audit.add_argument(
        "--parsed",
        metavar="DIR",
        help="keep the records of --tables here, and parse only new files",
    )
    audit.add_argument(
        "--jdbc", metavar="URL", help="read the warehouse from a SQL database"
    )
    layout_group = audit.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--star-schema",
        metavar="SCHEMA",
        help="database schema of the five warehouse tables",
    )
    layout_group.add_argument(
        "--report-view",
        metavar="VIEW",
        help="database table or view of the finished report",
    )
    audit.add_argument(
        "--portal", metavar="URL", help="read the records from the live portal"
    )
    audit.add_argument(
        "--page-size",
        type=int,
        default=50_000,
        help="records asked of the portal at a time",
    )
    audit.add_argument(
        "--slice",
        choices=get_args(Unit),
        default="month",
        help="dates per task of a live source",
    )

    subparsers.add_parser(
        "list", help="list the jobs with their parameters"
    ).set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job and show or save its result")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from the list")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Audit findings are not treated as failures; only a run that cannot complete raises."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cotejo").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
    return 0
