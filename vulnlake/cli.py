"""Run any job from the command line: `python -m vulnlake JOB --data FOLDER [--output FOLDER] [options]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from vulnlake import plans, streaming
from vulnlake.errors import InputError
from vulnlake.session import build_session
from vulnlake.sources.workspace import Workspace

GATE_FAILED, BAD_INPUT = 1, 2
QUALITY_GATE_JOBS = ("ci_quality_gate", "ci_combined_scan")

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and name[0] != "_"
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def _infer_argument_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    """Infer the `add_argument` kwargs for a job's keyword-only parameter from its default value."""
    if isinstance(param.default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(param.default, tuple):
        return {"nargs": "+"}
    if isinstance(param.default, Mapping) or param.name == "settings":
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": str if param.default is None else type(param.default)}


def _build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vulnlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data",
            default=".",
            help="folder of input tables; default: the working folder",
        )
        subparser.add_argument(
            "--output",
            help="folder for results and models; without it, the first rows are shown",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **_infer_argument_kwargs(param),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, 1 if a repository fails a quality gate, 2 on invalid input."""
    available = available or discover_jobs()
    options = vars(_build_parser(available).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    job, spark = available[name], build_session()
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    try:
        result_df = job(spark, data_dir, **options)
    except InputError as error:
        print(f"vulnlake {name}: {error}", file=sys.stderr)
        return BAD_INPUT
    if output_dir:
        with Workspace(spark, data_dir, output_dir).publish(
            f"results/{name}"
        ) as folder:
            result_df = folder.write_table("rows", result_df)
        print(f"The result is in {(folder / 'rows').path}")
    else:
        result_df.show()
    if name in QUALITY_GATE_JOBS and not result_df.filter("NOT passed").isEmpty():
        print("At least one repository has critical findings.", file=sys.stderr)
        return GATE_FAILED
    return 0
