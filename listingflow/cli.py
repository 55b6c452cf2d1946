"""Run a job by name: ``python -m listingflow JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from listingflow import plans
from listingflow.runtime import scratch_scope
from listingflow.session import build_session
from listingflow.sources.outputs import JobOutput

type Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose required parameters are exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        required_params = [
            p.name
            for p in inspect.signature(function).parameters.values()
            if p.default is p.empty
        ]
        if (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and required_params == ["spark", "data_dir"]
        ):
            jobs[name] = function
    return jobs


def available_jobs() -> Jobs:
    """Return all jobs defined in :mod:`listingflow.plans`."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: job
        for module in map(importlib.import_module, module_names)
        for name, job in discover_jobs(module).items()
    }


def _parameter(assignment: str) -> tuple[str, object]:
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {assignment!r}")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the requested job, write its output to the 'result' table, and clean up intermediate data."""
    jobs = jobs or available_jobs()
    job_summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="listingflow",
        epilog=f"jobs:\n{job_summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result, tables, models and reports",
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, JSON or text",
    )
    args = parser.parse_args(argv)

    job, job_params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(job_params.keys() - accepted_params):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown_params)}; it takes {accepted_params}"
        )
    if "output_dir" in accepted_params:
        job_params["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("listingflow").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        JobOutput(spark, args.output).table(
            "result", job(spark, args.data, **job_params)
        )
