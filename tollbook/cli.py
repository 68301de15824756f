"""Command-line interface: ``report`` on log files, ``watch`` a folder, list the ``jobs``, or ``run`` one."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError

from tollbook.catalog import jobs
from tollbook.plans.reports.file_report import run_report
from tollbook.session import get_session
from tollbook.streaming.folder import (
    folder_report_writer,
    report_on_folder,
    watch_folder,
)

_log = logging.getLogger(__name__)

_METRIC_HELP = {
    "mfip": "the client address with the most requests",
    "lfip": "the client address with the fewest requests",
    "eps": "highest, mean and lowest number of events per second",
    "bytes": "the sum of header and response sizes",
}
# Parsers for job settings, keyed by the type of the setting's default value.
_SETTING_TYPES = {
    str: str,
    int: int,
    float: float,
    tuple: lambda text: text.split(","),
    dt.date: dt.date.fromisoformat,
    dt.datetime: lambda text: dt.datetime.strptime(text, "%Y-%m-%dT%H:%M%z"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Default to ``report`` if only options are given."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tollbook").setLevel(logging.INFO)
    raw_args = list(sys.argv[1:] if argv is None else argv)
    if raw_args and raw_args[0].startswith("--") and raw_args[0] != "--help":
        raw_args.insert(0, "report")
    arguments = _parser().parse_args(raw_args)
    return arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tollbook", description="Analyze web-proxy access logs with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, fail=subparser.error)
        return subparser

    report = add_command("report", _run_report)
    report.add_argument(
        "--input",
        nargs="+",
        required=True,
        metavar="PATH",
        help="files, folders or patterns",
    )
    report.add_argument(
        "--output", required=True, metavar="FILE", help="where to write the JSON report"
    )
    report.add_argument(
        "--quarantine", metavar="FOLDER", help="a new folder for the malformed lines"
    )
    for name, help_text in _METRIC_HELP.items():
        report.add_argument(
            f"--{name}",
            dest="operations",
            action="append_const",
            const=name,
            help=help_text,
        )

    watch = add_command("watch", _run_watch)
    watch.add_argument("folder", help="the folder in which log files arrive")
    watch.add_argument(
        "--state",
        required=True,
        metavar="FOLDER",
        help="holds report.json and the progress",
    )
    watch.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; the default is to look once",
    )

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", help="a name that the jobs command lists")
    run.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of the input tables"
    )
    run.add_argument(
        "--state",
        metavar="FOLDER",
        help="where a job that stores tables keeps them between runs",
    )
    run.add_argument(
        "--result",
        metavar="FOLDER",
        help="a new folder for the result; the default is a preview",
    )
    run.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="of the result",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        dest="settings",
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    return parser


def _run_report(arguments: argparse.Namespace) -> int:
    """Write a JSON report of the chosen metrics over plain and gzip log files."""
    try:
        report = run_report(
            get_session(),
            arguments.input,
            arguments.output,
            arguments.operations or [],
            arguments.quarantine,
        )
    except (OSError, Py4JJavaError) as error:
        _log.error(
            "Could not write the report to %s: %s",
            arguments.output,
            getattr(error, "java_exception", error),
        )
        return 1
    return 0 if report.succeeded else 1


def _run_watch(arguments: argparse.Namespace) -> int:
    """Keep a JSON report of the four metrics current as log files arrive in a folder."""
    if arguments.every is None:
        report_on_folder(get_session(), arguments.folder, arguments.state)
    else:
        writer = folder_report_writer(
            watch_folder(get_session(), arguments.folder), arguments.state
        )
        writer.trigger(
            processingTime=f"{arguments.every} seconds"
        ).start().awaitTermination()
    return 0


def _list_jobs(arguments: argparse.Namespace) -> int:
    """List the jobs that run on the input tables, with their settings."""
    for name, job in jobs().items():
        settings = "".join(f" [{setting}]" for setting in _get_default_settings(job))
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}{settings}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    """Run one job on a folder of input tables."""
    job = jobs().get(arguments.job) or arguments.fail(
        f"there is no job named {arguments.job}"
    )
    options = {"output_dir": arguments.state} if arguments.state else {}
    if options and "output_dir" not in inspect.signature(job).parameters:
        arguments.fail(f"{arguments.job} stores no tables, so it takes no --state")
    for setting in arguments.settings:
        name, _, raw_value = setting.partition("=")
        if name not in _get_default_settings(job):
            arguments.fail(f"{arguments.job} has no setting named {name}")
        try:
            options[name] = _SETTING_TYPES[type(_get_default_settings(job)[name])](
                raw_value
            )
        except ValueError as error:
            arguments.fail(f"{name}: {error}")
    result_df = job(get_session(), arguments.data, **options)
    if arguments.result:
        result_df.write.save(arguments.result, arguments.format, header=True)
    else:
        result_df.show(truncate=60)
    return 0


def _get_default_settings(job: Callable) -> dict[str, object]:
    """Return a job's parameter defaults by name, limited to the types that the CLI can parse."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _SETTING_TYPES
    }
