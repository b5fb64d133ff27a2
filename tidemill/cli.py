"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from tidemill import jobs
from tidemill.session import build_session
from tidemill.sources.formats import PARQUET
from tidemill.streaming.options import StreamOptions

Job = Callable[..., DataFrame]

_STREAM_PREFIX = "stream_"


def find_jobs() -> dict[str, Job]:
    """Find public functions in ``tidemill.jobs`` that take only ``spark`` and optionally ``data_dir`` positionally."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            positional = [
                parameter.name
                for parameter in parameters
                if parameter.kind is not parameter.KEYWORD_ONLY
            ]
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and positional in (
                ["spark"],
                ["spark", "data_dir"],
            ):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, prefix: str = ""
) -> None:
    """Add a CLI argument for each parameter of ``target``. Omitted options fall back to the target's defaults."""
    type_hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = type_hints[name]
        if isinstance(param_type, UnionType):
            (param_type,) = set(typing.get_args(param_type)) - {NoneType}
        if name == "data_dir":
            parser.add_argument(name, help="the folder that holds the tables")
        elif param_type is StreamOptions:
            _add_options(parser, StreamOptions, _STREAM_PREFIX)
            parser.epilog = f"The --stream options: {inspect.getdoc(StreamOptions)}"
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{prefix}{name}".replace("_", "-"),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_get_argument_kwargs(param_type),
            )


def _get_argument_kwargs(param_type: Any) -> dict[str, Any]:
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(param_type) is Sequence:
        return {"nargs": "*", "type": typing.get_args(param_type)[0]}
    return {"type": param_type}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemill", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows there as Parquet instead of showing some",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    stream_kwargs = {
        name.removeprefix(_STREAM_PREFIX): options.pop(name)
        for name in list(options)
        if name.startswith(_STREAM_PREFIX)
    }
    if stream_kwargs:
        options["stream"] = StreamOptions(**stream_kwargs)
    result_df = job(build_session(), **options)
    if output_path:
        PARQUET.write(result_df, output_path)
    else:
        result_df.show(truncate=False)
