"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from tillroll.loyalty.comparison import NamedSchemes
from tillroll.loyalty.points import PointsScheme
from tillroll.plans.jobs import JOBS
from tillroll.pricing.comparison import NamedTariffs
from tillroll.pricing.tariff import Tariff
from tillroll.scenarios import parse_named
from tillroll.session import build_session
from tillroll.sources.feeds import AVAILABLE_NOW, Pace
from tillroll.sources.outputs import publish


class _Option(NamedTuple):
    parse: Callable[[str], object]
    help: str = "default: %(default)s"
    several: bool = False


_TARIFF_EXAMPLE = "Meatlovers=13.50,Vegetarian=11,extra=0.75,km=0.45"
_RULES_EXAMPLE = "per_dollar=8,multiplier=3,bonus_products=2+5,welcome_days=14"

# Maps a job parameter's type annotation to its CLI option definition.
_OPTIONS = {
    int: _Option(int),
    str: _Option(str),
    str | None: _Option(str),
    Fraction: _Option(Fraction),
    date: _Option(date.fromisoformat),
    date | None: _Option(date.fromisoformat, "the last day that counts; default: none"),
    datetime | None: _Option(datetime.fromisoformat, "e.g. '2021-03-01 12:00'"),
    Collection[str] | None: _Option(str, "default: all", several=True),
    Tariff: _Option(Tariff.parse, f"e.g. {_TARIFF_EXAMPLE}"),
    PointsScheme: _Option(PointsScheme.parse, f"e.g. {_RULES_EXAMPLE}"),
    NamedTariffs: _Option(
        partial(parse_named, Tariff.parse), f"e.g. NAME:{_TARIFF_EXAMPLE}", several=True
    ),
    NamedSchemes: _Option(
        partial(parse_named, PointsScheme.parse),
        f"e.g. NAME:{_RULES_EXAMPLE}",
        several=True,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options["job"]
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options["interval"], options["files_per_batch"])
    spark = build_session(options["master"], dict(options["conf"]))
    try:
        result_df = job(
            spark, **{name: options[name] for name in parameters if name in options}
        )
        if options["output"] and "output" not in parameters:
            result_df = publish(result_df, options["output"], job.__name__)
    except ValueError as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    if options["show"]:
        result_df.show(options["show"], truncate=80)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll",
        description="Restaurant loyalty and pizza delivery analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    subparser.set_defaults(job=job)
    add_argument = subparser.add_argument
    add_argument(
        "--input",
        dest="source",
        required=True,
        help="folder of the tables, or catalog:DATABASE",
    )
    add_argument(
        "--output", required="output" in parameters, help="folder to write tables into"
    )
    for name, parameter in parameters.items():
        if option := _OPTIONS.get(parameter.annotation):
            multi_value_kwargs = {
                "nargs": "+",
                "action": "extend",
                "default": argparse.SUPPRESS,
            }
            add_argument(
                f"--{name.replace('_', '-')}",
                type=partial(_parsed, option.parse),
                help=option.help,
                **(
                    multi_value_kwargs
                    if option.several
                    else {"default": parameter.default}
                ),
            )
    if "pace" in parameters:
        add_argument(
            "--interval",
            help="keep running and look for new files this often, e.g. '1 minute'",
        )
        add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
    add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: %(default)s",
    )
    add_argument("--master", help="Spark master, unless spark-submit sets it")
    add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )


def _parsed(parse: Callable[[str], object], text: str) -> object:
    try:
        return parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
