"""Command-line entry point: ``python -m shelfwise JOB ...``. Options are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfwise.plans import (
    categories,
    dashboard,
    extraction,
    loading,
    maintenance,
    predictions,
    publishing,
    quality,
    reviews,
    similar,
    updates,
    uploads,
)
from shelfwise.session import build_session
from shelfwise.sources.exports import write_report_csv
from shelfwise.streaming import deliveries, tables
from shelfwise.streaming import reviews as review_streams
from shelfwise.streaming.runner import Pace

JOB_MODULES = (
    loading,
    extraction,
    uploads,
    updates,
    maintenance,
    quality,
    dashboard,
    publishing,
    reviews,
    categories,
    similar,
    predictions,
    review_streams,
    deliveries,
    tables,
)

_CONVERTERS = {
    int: int,
    int | None: int,
    Sequence[int]: int,
    float: float,
    date: date.fromisoformat,
}


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs by name: public functions in ``JOB_MODULES`` that return a DataFrame or a completion flag."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation in (DataFrame, bool)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Product-catalogue and review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="export the result to FOLDER/JOB instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = discover_jobs()[args.pop("job")]
    csv_dir = args.pop("csv")
    rows_to_show = args.pop("show")
    if "every" in args:
        args["pace"] = Pace(args.pop("files_per_batch"), args.pop("every"))
    if args.get("target", "") is None or args.get("out_dir", "") is None:
        print("No output folder was given, so this is a trial run and nothing is kept.")
    result = job(build_session(), **args)
    if isinstance(result, bool):
        print("complete" if result else "stopped before the end")
    elif csv_dir:
        write_report_csv(result, f"{csv_dir}/{job.__name__}")
    else:
        result.show(rows_to_show, truncate=60)


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if annotation is Pace:
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files to take in one micro-batch",
        )
        subparser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
    elif annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        subparser.add_argument(
            parameter.name,
            type=_CONVERTERS.get(annotation),
            nargs="+" if annotation == Sequence[int] else None,
        )
    else:
        subparser.add_argument(
            flag,
            type=_CONVERTERS.get(annotation),
            default=parameter.default,
            help="default: %(default)s",
        )
