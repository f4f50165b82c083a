"""Command-line interface: run a job, list a landing folder, and query or compact the warehouse."""

import argparse
import inspect
import pkgutil
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame

from replaylake.dates import DateRange
from replaylake.jobs import JOBS, JOBS_BY_SUBJECT, Job
from replaylake.plans.ingest.derive import Bands
from replaylake.plans.ingest.load import LoadOptions
from replaylake.runtime import build_session
from replaylake.sources.landing import list_landing_files
from replaylake.sources.warehouse import Warehouse


def _bands(text: str) -> Bands:
    entries = (entry.split(":") for entry in text.split(","))
    return tuple((float(bound), label) for label, bound in entries)


# A job's CLI options come from its signature. These parameters each expand to several options.
_OPTION_GROUPS = {"dates": DateRange, "options": LoadOptions}
_JOB_OPTIONS = {
    "warehouse_dir": {
        "required": True,
        "help": "folder of the tables that the job keeps",
    },
    "first_date": {
        "type": date.fromisoformat,
        "help": "first date to process, as YYYY-MM-DD",
    },
    "last_date": {"type": date.fromisoformat, "help": "last date to process"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "train before this date and score from it on",
    },
    "top": {"type": int, "help": "how many leading teams count"},
    "alone": {
        "action": "store_true",
        "help": "take the earlier stages' lists from the warehouse",
    },
    "parse_rate": {"type": int, "help": "keep one frame per player and so many ticks"},
    "trade_seconds": {
        "type": float,
        "help": "how soon a kill must be avenged to be traded",
    },
    "buy_bands": {
        "type": _bands,
        "help": "names and upper bounds, as eco:5000,full_buy:inf",
    },
    "wide_keys": {"action": "store_true", "help": "keep all events that share a tick"},
    "strict": {"action": "store_true", "help": "fail at the first broken link or row"},
    "skip_loaded": {
        "action": "store_true",
        "help": "do not repeat rows that have no whole key",
    },
    "decoder": {
        "type": pkgutil.resolve_name,
        "help": "recording decoder, as MODULE:FUNCTION",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="replaylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result; without it a sample is shown"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse-dir", required=True, help="folder of the tables"
    )

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name,
            help=_get_job_summary(job),
            description=job.__doc__,
            parents=[output_parser],
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        for option in _get_job_options(job):
            flag = "--" + option.replace("_", "-")
            job_parser.add_argument(
                flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[option]
            )
        job_parser.set_defaults(command=_run_job, job=job)

    landing_parser = subparsers.add_parser(
        "landing", help="list a folder as landed_files", parents=[output_parser]
    )
    landing_parser.add_argument("folder")
    landing_parser.set_defaults(command=_list_landing)

    sql_parser = subparsers.add_parser(
        "sql", help="query the warehouse", parents=[warehouse_parser, output_parser]
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--camel-case", action="store_true", help="use names such as roundNum"
    )
    sql_parser.set_defaults(command=_run_sql)

    compact_parser = subparsers.add_parser(
        "compact", help="merge tables' batches", parents=[warehouse_parser]
    )
    compact_parser.add_argument("tables", nargs="+")
    compact_parser.set_defaults(command=_compact)
    return parser


def _get_job_summary(job: Job) -> str:
    return job.__doc__.splitlines()[0]


def _get_job_options(job: Job) -> list[str]:
    parameters = list(inspect.signature(job).parameters)[2:]
    return [
        option for parameter in parameters for option in _expand_option_group(parameter)
    ]


def _expand_option_group(parameter: str) -> list[str]:
    group = _OPTION_GROUPS.get(parameter)
    return [field.name for field in fields(group)] if group else [parameter]


def _list_jobs(_: argparse.Namespace) -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:27}{_get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(options, name)
        for name in _get_job_options(options.job)
        if name in options
    }
    if (
        "first_date" in job_kwargs
        and "dates" in inspect.signature(options.job).parameters
    ):
        job_kwargs.setdefault("last_date", job_kwargs["first_date"])
    for name, parameter in inspect.signature(options.job).parameters.items():
        if name in _OPTION_GROUPS:
            overrides = {
                option: job_kwargs.pop(option)
                for option in _expand_option_group(name)
                if option in job_kwargs
            }
            job_kwargs[name] = replace(parameter.default, **overrides)
    _write_or_show(
        options.job(build_session(), options.data_dir, **job_kwargs), options.output
    )


def _list_landing(options: argparse.Namespace) -> None:
    _write_or_show(list_landing_files(build_session(), options.folder), options.output)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    Warehouse(spark, options.warehouse_dir).register_views(
        underscores=not options.camel_case
    )
    _write_or_show(spark.sql(options.query), options.output)


def _compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse_dir)
    for name in options.tables:
        warehouse.table(name).compact()


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)
