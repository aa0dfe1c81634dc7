"""Command-line interface to list and run jobs, test sources, query a warehouse and run streaming jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from funnelwright import plans
from funnelwright.functions.periods import Period
from funnelwright.plans.catalog import register_warehouse
from funnelwright.plans.quality import run_source_tests
from funnelwright.session import get_session
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.warehouse import Warehouse
from funnelwright.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

# Each keyword parameter of a job becomes a CLI option, parsed according to its type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int, "metavar": "N"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    datetime
    | None: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "default: the present time in UTC",
    },
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "nargs": "*",
    },
    Period: {"type": Period.parse, "metavar": "FIRST..LAST"},
    str: {"metavar": "FOLDER", "required": True, "help": "the warehouse to read from"},
    str
    | None: {
        "metavar": "FOLDER",
        "help": "the warehouse to write to; a scratch folder by default",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return all plan and streaming job functions with the signature ``(spark, data_dir, ...)``, keyed by name."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        *(importlib.import_module(module.name) for module in plan_modules),
        streaming_jobs,
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _list(_: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_keyword_parameters(options.job)
    }
    result = options.job(get_session(), options.data, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)
    return 0


def _test(options: argparse.Namespace) -> int:
    spark = get_session()
    passed, results = run_source_tests(
        Dataset(spark, options.data), Warehouse(spark, options.target)
    )
    results.orderBy("source_table", "column_name", "test_name").show(
        results.count(), truncate=False
    )
    return 0 if passed else 1


def _sql(options: argparse.Namespace) -> int:
    register_warehouse(get_session(), options.target).spark.sql(options.statement).show(
        options.show, truncate=40
    )
    return 0


def _follow(options: argparse.Namespace) -> int:
    spark = get_session()
    dataset = Dataset(spark, options.data or options.landing)
    job = streaming_jobs.STREAMING_JOBS[options.job](
        Warehouse(spark, options.target), dataset
    )
    if options.every is None:
        job.catch_up(options.landing)
    else:
        job.follow(options.landing, options.every)
    return 0


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run, job=job)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the input tables, CSV files or warehouse",
    )
    for parameter in _get_keyword_parameters(job):
        option = "--" + parameter.name.replace("_", "-")
        argparse_kwargs = {"help": "default: %(default)s"} | _ARGPARSE_KWARGS_BY_TYPE[
            parameter.annotation
        ]
        parser.add_argument(option, default=parameter.default, **argparse_kwargs)
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; without it, it is printed",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="how many rows to print"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelwright", description="Acquisition-funnel analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        command=_list
    )

    job_subparsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        _add_job_options(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    test_parser = subparsers.add_parser(
        "test", help="run the source tests; the exit status is 1 if any fails"
    )
    test_parser.set_defaults(command=_test)
    test_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    test_parser.add_argument("--target", **_ARGPARSE_KWARGS_BY_TYPE[str | None])

    sql_parser = subparsers.add_parser(
        "sql", help="query the staging views and marts of a built warehouse by name"
    )
    sql_parser.set_defaults(command=_sql)
    sql_parser.add_argument(
        "statement", help="for example: SELECT * FROM main_marts.mart_cac_by_channel"
    )
    sql_parser.add_argument("--target", **_ARGPARSE_KWARGS_BY_TYPE[str])
    sql_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="how many rows to print"
    )

    follow_parser = subparsers.add_parser(
        "follow", help="feed a streaming job from a landing folder"
    )
    follow_parser.set_defaults(command=_follow)
    follow_parser.add_argument("job", choices=streaming_jobs.STREAMING_JOBS)
    follow_parser.add_argument(
        "--landing", required=True, help="where loads appear, below <table name>/"
    )
    follow_parser.add_argument(
        "--target",
        required=True,
        help="the warehouse that holds the job's tables and checkpoints",
    )
    follow_parser.add_argument(
        "--data",
        help="the folder with the stored signups, for the jobs that start from them",
    )
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else catch up and stop",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("funnelwright").setLevel(logging.INFO)
    return options.command(options)
