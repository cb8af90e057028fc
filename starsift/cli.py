"""CLI: ``starsift JOB TABLES [options]``. Options are generated from each job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starsift.jobs import JOBS, Jobs
from starsift.sources.tables import Store, write_table
from starsift.streaming.runner import TriggerConfig

DESCRIPTION = "Review and product catalogue analytics on Apache Spark."

# Jobs build many expressions and plans. On small tables, capturing call sites and recompiling
# generated code would dominate the runtime.
SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 2000,
}


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> None:
    args = _build_parser(jobs, purpose).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)

    job = jobs[args.job]
    if "interval" in args:
        args.pace = TriggerConfig(
            files_per_batch=args.files_per_batch, interval=args.interval
        )
    tables = Store(args.tables, args.format, dict(args.option), args.table_option)
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result = job(_session(args.job, args.conf), tables, **job_kwargs)
    if args.save:
        result = write_table(result, args.save, args.job)
    result.show(args.show, truncate=60)


def _session(job_name: str, settings: Sequence[tuple[str, str]]) -> SparkSession:
    builder = SparkSession.builder.appName(f"starsift {job_name}")
    return builder.config(map=SESSION_SETTINGS | dict(settings)).getOrCreate()


def _build_parser(jobs: Jobs, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("tables", help="the folder that holds the tables")
        for parameter in _get_job_parameters(job):
            _add_job_option(subparser, parameter)
        _add_common_options(subparser)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, TriggerConfig):
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument("--interval", help="such as '5 minutes', to keep running")
    elif default is None or default is parameter.empty:
        parser.add_argument(flag, required=default is not None)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help="default: " + " ".join(default)
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of all jobs")
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    group.add_argument(
        "--format", default="parquet", help="the tables' format or connector"
    )
    group.add_argument(
        "--option", **key_value_kwargs, help="passed to every read and write of a table"
    )
    group.add_argument(
        "--table-option", help="the connector's option that names a table"
    )
    group.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    group.add_argument(
        "--save", metavar="FOLDER", help="write the result there as a table"
    )
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many to print"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
