"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, timedelta
from types import ModuleType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from doorpulse import plans, streaming
from doorpulse.reporting import log
from doorpulse.session import build_session
from doorpulse.sources.database import Database
from doorpulse.sources.tables import Tables
from doorpulse.sources.warehouse import Warehouse
from doorpulse.streaming.runtime import Streams

JOB_PACKAGES = (plans, streaming)

# Maps each parameter type to its argparse converter and metavar.
_ARGUMENT_CONVERTERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    timedelta: (lambda hours: timedelta(hours=float(hours)), "HOURS"),
    Database: (str, "SETTINGS.json"),
}


class _Pairs(argparse.Action):
    """Collects NAME=VALUE arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Callable]:
    """Return jobs by name: public functions that take a session and a directory, or a ``Streams``."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(func)
                    and func.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    leading_params = list(inspect.signature(func).parameters)[:2]
                    returns_df = func.__annotations__.get("return") == "DataFrame"
                    if leading_params[:1] == ["streams"] or (
                        leading_params == ["spark", "data_dir"] and returns_df
                    ):
                        jobs[name] = func
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "doorpulse", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=job_doc.partition("\n")[0].replace("%", "%%"),
            description=job_doc,
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        if "streams" in inspect.signature(job).parameters:
            command.set_defaults(run=_follow)
            command.add_argument(
                "inbox", help="folder in which each table's new files arrive"
            )
            command.add_argument(
                "output_dir", help="folder for the results and the checkpoint"
            )
            command.add_argument(
                "--every",
                help='keep running, with a batch every so often, such as "5 minutes"',
            )
        else:
            command.set_defaults(run=_run)
            command.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result to a new folder of Parquet files",
            )
            command.add_argument(
                "--show",
                metavar="N",
                type=int,
                default=20,
                help="rows to print if not saving",
            )
        command.add_argument(
            "--conf",
            nargs="+",
            action=_Pairs,
            metavar="NAME=VALUE",
            help="Spark settings",
        )
        _add_job_arguments(command, job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run_job = options.pop("run")
    spark_conf = options.pop("conf")
    run_job(
        SparkSession.getActiveSession() or build_session(settings=spark_conf), **options
    )


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = get_type_hints(job)[name]
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        required = parameter.default is parameter.empty
        kwargs = {"default": argparse.SUPPRESS, "required": required}
        if (
            not required
            and parameter.default is not None
            and not isinstance(parameter.default, Mapping)
        ):
            defaults = (
                parameter.default
                if isinstance(parameter.default, tuple)
                else [parameter.default]
            )
            kwargs["help"] = f"default: {', '.join(map(str, defaults))}"
        if get_origin(param_type) is Sequence:
            param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
        flag = "--" + name.replace("_", "-")
        if get_origin(param_type) is Mapping and get_args(param_type)[1] in (
            str,
            str | None,
        ):
            command.add_argument(
                flag, nargs="+", action=_Pairs, metavar="NAME=VALUE", **kwargs
            )
        elif is_dataclass(parameter.default):
            command.add_argument(
                flag, nargs="+", action=_Pairs, metavar="NAME=N", **kwargs
            )
        elif param_type in _ARGUMENT_CONVERTERS and name != "data_dir":
            command.add_argument(
                flag,
                type=_ARGUMENT_CONVERTERS[param_type][0],
                metavar=_ARGUMENT_CONVERTERS[param_type][1],
                **kwargs,
            )


def _run(
    spark: SparkSession,
    job: Callable,
    save: str | None,
    show: int,
    **parameters: object,
) -> None:
    if "database" in parameters:
        parameters["database"] = Database.from_settings(spark, parameters["database"])
    result = job(spark, **_apply_config_overrides(job, parameters))
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=40)


def _follow(
    spark: SparkSession,
    job: Callable,
    data_dir: str,
    inbox: str,
    output_dir: str,
    every: str | None,
    **more: object,
) -> None:
    context = Streams(
        inbox, Tables(spark, data_dir), Warehouse(spark, output_dir), every
    )
    job(context, **_apply_config_overrides(job, more)).awaitTermination()


def _apply_config_overrides(
    job: Callable, parameters: dict[str, object]
) -> dict[str, object]:
    """Apply field overrides, such as ``--forest max_depth=12``, to the job's dataclass defaults."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in parameters and is_dataclass(parameter.default):
            parameters[name] = replace(
                parameter.default,
                **{field: int(n) for field, n in parameters[name].items()},
            )
    return parameters
