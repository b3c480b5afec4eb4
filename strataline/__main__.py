"""Command-line interface for running a job by name or listing the available jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from strataline import plans
from strataline.session import build_session
from strataline.sources.outputs import OutputFolder


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `strataline.plans` whose required parameters are exactly `spark` and `data_dir`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            is_public_in_module = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_in_module and required == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strataline", description="Well-log and horizon analytics on Apache Spark."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; without one, all jobs are listed"
    )
    parser.add_argument(
        "--describe",
        action="store_true",
        help="show what the job does instead of running it",
    )
    parser.add_argument(
        "--data",
        help="the folder with the input tables, or the top of a delivered folder tree",
    )
    parser.add_argument(
        "--output", help="the folder for the result and whatever else the job writes"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a parameter",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    return parser


def _get_default_params(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _run(job: Callable[..., DataFrame], args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strataline").setLevel(logging.INFO)
    outputs = OutputFolder(build_session(args.master), args.output)
    job_params = dict(args.set)
    if "output_dir" in _get_default_params(job):
        job_params["output_dir"] = outputs.root
    outputs.write(args.job, job(outputs.spark, args.data, **job_params)).show()


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    jobs = jobs or find_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    elif (job := jobs.get(args.job)) is None:
        parser.error(f"there is no job named {args.job}")
    elif args.describe:
        defaults = {
            name: json.dumps(value)
            for name, value in _get_default_params(job).items()
            if name != "output_dir"
        }
        print(
            inspect.getdoc(job),
            "",
            *(f"--set {name}={value}" for name, value in defaults.items()),
            sep="\n",
        )
    elif not args.data:
        parser.error("--data is required")
    elif unknown_params := dict(args.set).keys() - _get_default_params(job).keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown_params))}")
    else:
        _run(job, args)


if __name__ == "__main__":
    main()
