"""Command-line interface. Each job in ``riskloom.plans`` is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from riskloom.plans import (
    chains,
    features,
    ingestion,
    live,
    lookups,
    macro,
    news,
    options,
    prices,
    risk,
    training,
    upkeep,
)
from riskloom.session import build_session
from riskloom.settings import DEFAULT_RUN_DATE

_MODULES = (
    upkeep,
    ingestion,
    news,
    prices,
    options,
    macro,
    features,
    training,
    risk,
    lookups,
    chains,
    live,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Market sentiment and risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--out-dir", help="folder of the warehouse; default: new scratch space"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_kwargs(parameter),
                )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if type(None) in typing.get_args(annotation):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    is_sequence = typing.get_origin(annotation) is Sequence
    item_type = typing.get_args(annotation)[0] if is_sequence else annotation
    converter = (
        date.fromisoformat
        if item_type is date
        else getattr(item_type, "parse", item_type)
    )
    kwargs = {"type": converter, "nargs": "*" if is_sequence else None}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    # The CLI is the only place that reads the system clock.
    default = (
        date.today() if parameter.default is DEFAULT_RUN_DATE else parameter.default
    )
    return kwargs | {
        "default": default,
        "help": None if default is None else "default: %(default)s",
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
