"""Command-line interface: ``quayside JOB DATA_DIR [options]``.

Each job entry point is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

import quayside.jobs
import quayside.streaming
from quayside.session import build_session
from quayside.streaming.runner import TriggerConfig


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": _parse_timestamp},
    Sequence[str]: {"nargs": "*"},
    Sequence[date]: {"nargs": "*", "type": date.fromisoformat},
}


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch and streaming entry points, keyed by name."""
    return {
        name: getattr(package, name)
        for package in (quayside.jobs, quayside.streaming)
        for name in package.__all__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry point."""
    parser = argparse.ArgumentParser("quayside", description=quayside.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_commands().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the landed tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="a new folder to write the result to, as Parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        parser.add_argument(
            "--every", help="keep running, with a batch every e.g. '1 minute'"
        )
        return
    # Require out_dir because the default scratch directory is deleted when the command exits.
    required = parameter.default is parameter.empty or parameter.name == "out_dir"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=parameter.default,
        help=None if required else "default: %(default)r",
        **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = get_commands()[job_name](build_session(job_name), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
