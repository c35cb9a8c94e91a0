"""Command-line interface for listing jobs, or running one and writing its result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from chartloom import plans, streaming
from chartloom.session import build_session
from chartloom.sources.workspace import Workspace

Job = Callable[..., DataFrame]

_INJECTED_PARAMETERS = ("spark", "data_dir", "out_dir")


def discover_jobs() -> dict[str, Job]:
    """Return the jobs exported by the ``plans`` subpackages and ``streaming``, keyed by name."""
    pkg_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "chartloom.plans.")
        if module.ispkg
    ]
    packages = [*map(importlib.import_module, pkg_names), streaming]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def _get_job_options(job: Job) -> list[str]:
    return [
        name
        for name in inspect.signature(job).parameters
        if name not in _INJECTED_PARAMETERS
    ]


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Spark jobs on hospital records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose and options")
    run = subparsers.add_parser(
        "run", help="run a job and store its result as OUT/results/JOB"
    )
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", required=True, help="folder for stages, models, reports and the result"
    )
    run.add_argument("--config", type=Path, help="JSON file with the job's options")
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one option",
    )
    run.add_argument("--master", help="Spark master, if not chosen by spark-submit")
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the CLI. ``jobs`` defaults to the library's built-in jobs."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(
                f"{name}({', '.join(_get_job_options(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
            )
        return

    job = jobs[args.job]
    options = (json.loads(args.config.read_text()) if args.config else {}) | dict(
        args.set
    )
    unknown = sorted(set(options) - set(_get_job_options(job)))
    if unknown:
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it takes {_get_job_options(job)}"
        )
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    spark = build_session(f"chartloom {args.job}", args.master)
    Workspace(spark, args.out).write(
        f"results/{args.job}", job(spark, args.data, **options)
    )
