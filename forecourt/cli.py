"""CLI for ``python -m forecourt <job> <paths>`` and ``python -m forecourt query``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from forecourt.catalog import JOBS, QUERIES
from forecourt.errors import ForecourtError
from forecourt.plans.reports import log
from forecourt.pricing.boosting import Booster
from forecourt.session import build_session
from forecourt.sources.store import publish_table
from forecourt.streaming.runner import StreamConfig

_DEFAULT_HELP = "[%(default)s]"


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str = ""
) -> DataFrame:
    """Run a named query on a data directory, and publish the result if an output path is given."""
    result = QUERIES[name](spark, data_dir)
    return publish_table(result, output_path) if output_path else result


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job: paths are positional, other parameters options."""
    parser = argparse.ArgumentParser(
        "forecourt", description="Price analytics for vehicle ads."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("queries", help="List the named queries.")
    for name, job in (JOBS | {"query": run_query}).items():
        summary = _get_doc_summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                choices = QUERIES if parameter.name == "name" else None
                subparser.add_argument(
                    parameter.name, metavar=parameter.name, choices=choices
                )
            elif isinstance(parameter.default, StreamConfig):
                for field, default in asdict(parameter.default).items():
                    _add_option(subparser, field, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:<30}{_get_doc_summary(query)}")
        return 0

    if stream_args := {
        key: options.pop(key) for key in asdict(StreamConfig()) if key in options
    }:
        options["pace"] = StreamConfig(**stream_args)
    if "candidates" in options:
        options["candidates"] = dict(options["candidates"])
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    job = options.pop("job")
    try:
        job(build_session(f"forecourt {command}"), **options).show(truncate=32)
    except (ForecourtError, ValueError) as error:
        print(f"forecourt {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=type(default[0]), nargs="+", default=default, help=_DEFAULT_HELP
        )
    elif name == "candidates":
        parser.add_argument(flag, type=_parse_candidate, nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=_DEFAULT_HELP
        )


def _parse_candidate(text: str) -> tuple[str, Booster]:
    name, depth, learning_rate, num_trees = text.replace("=", ",").split(",")
    return name, Booster(int(depth), float(learning_rate), int(num_trees))


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
