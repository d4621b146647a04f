"""Run any job from the command line. Job parameters are exposed as command-line options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from seqlytics import plans, streaming
from seqlytics.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def collect_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the modules' jobs by name: public functions that take ``spark`` first, excluding ``read_*`` functions."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_session = (
                next(iter(inspect.signature(function).parameters), None) == "spark"
            )
            if (
                takes_session
                and function.__module__ == module.__name__
                and not name.startswith(("_", "read_"))
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def find_jobs() -> Jobs:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    return collect_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    if isinstance(hint, UnionType):
        hint = next(
            member for member in typing.get_args(hint) if member is not NoneType
        )
    type_kwargs = (
        {"type": typing.get_args(hint)[0], "nargs": "+"}
        if typing.get_origin(hint) is list
        else {"type": hint}
    )
    if hint is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    # Always require out_dir: without it, results would be lost when the command exits.
    if parameter.default is parameter.empty or parameter.name == "out_dir":
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seqlytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--save",
            help="write the returned rows to this new Parquet folder instead of showing the first ones",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(job.__name__), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
