"""Command-line interface that exposes each job in :mod:`nearkin.jobs` as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nearkin.jobs import (
    benchmarks,
    end_to_end,
    indexing,
    preparation,
    reports,
    search,
    streams,
    upkeep,
)
from nearkin.session import build_session
from nearkin.settings import LshSetting
from nearkin.sources.months import Month
from nearkin.sources.tables import read_stop_words


def month(text: str) -> Month:
    year, month_number = text.split("-")
    return int(year), int(month_number)


def setting(text: str) -> LshSetting:
    k, r = text.split(",")
    return LshSetting(int(k), int(r))


# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Month": {"type": month, "metavar": "YYYY-MM"},
    "Sequence[Month]": {"type": month, "metavar": "YYYY-MM", "nargs": "+"},
    "Sequence[LshSetting]": {"type": setting, "metavar": "K,R", "nargs": "+"},
}


def discover_commands() -> dict[str, Callable]:
    return {
        name.replace("_", "-"): job
        for module in (
            preparation,
            search,
            indexing,
            upkeep,
            streams,
            reports,
            end_to_end,
            benchmarks,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearkin", description="Jaccard similarity search over text on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in discover_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.name == "stop_words":
                subparser.add_argument(
                    flag,
                    metavar="TABLE",
                    help="Parquet with a column 'word'; default: English",
                )
            else:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    flag,
                    **kwargs,
                    **_ARGPARSE_KWARGS_BY_TYPE[
                        parameter.annotation.removesuffix(" | None")
                    ],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("nearkin").setLevel(logging.INFO)
    command = arguments.pop("command")
    spark = build_session(f"nearkin {command}")
    if "stop_words" in arguments:
        arguments["stop_words"] = read_stop_words(spark, arguments["stop_words"])
    result = discover_commands()[command](spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
