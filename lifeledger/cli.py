"""Mortality statistics from a national death register: download, ingest, analyse and map."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from lifeledger import queries
from lifeledger.commands import COMMANDS
from lifeledger.plans.report import ReportOptions
from lifeledger.session import build_session
from lifeledger.sources.tables import Register

# argparse settings for command parameters. Boolean flags default to False.
SWITCHES = {
    "offline": "take the files from the table death_lines instead of the web",
    "json": "also write the table as JSON lines",
    "refresh": "rebuild the table even if it is there",
    "pictures": "also draw the maps as SVG files",
    "corrected_dates": "keep the dates of January to September 2000",
    "islands": "keep the populations of 2A and 2B",
    "include_age_zero": "count infant deaths in life expectancy",
    "clamped": "take a negative chance of survival as 0",
}
VALUES = {
    "data": {"help": "the folder of the stored tables"},
    "downloads": {"help": "the folder of the published text files"},
    "output": {"help": "the folder for the results"},
    "address": {"help": "of the catalogue, with {page} for the page number"},
    "source": {"help": "a web address, file, folder or pattern"},
    "values": {"help": "the table to draw, such as the stored result of a query"},
    "metric": {"help": "the column to colour by"},
    "layer": {"help": "draw one picture for each value of this column, such as annee"},
    "table": {"help": "any table; by default the deaths"},
    "name": {
        "help": "see `queries`",
        "choices": queries.get_queries(),
        "metavar": "name",
    },
    "interval": {
        "help": "such as '10 minutes'; by default, take what has arrived and stop"
    },
    "year": {"help": "map life expectancy for this year only", "type": int},
    "thresholds": {
        "help": "the numbers of records that a place must exceed to get a mean age",
        "type": int,
        "nargs": "+",
        "default": ReportOptions.thresholds,
    },
}
REPORT_OPTIONS = [field.name for field in fields(ReportOptions)]


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command, master, conf = (
        arguments.pop(name) for name in ("command", "master", "conf")
    )
    if command is None:
        for name, query in queries.get_queries().items():
            print(f"{name:33}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lifeledger").setLevel(logging.INFO)
    arguments["data"] = Register(build_session(master, dict(conf)), arguments["data"])
    if options := {
        name: arguments.pop(name) for name in REPORT_OPTIONS if name in arguments
    }:
        arguments["options"] = ReportOptions(**options)
    command(**arguments)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lifeledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.__doc__
        _add_command_arguments(
            command,
            subparsers.add_parser(
                command.__name__, help=help_text, description=help_text
            ),
        )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _add_command_arguments(
    command: Callable[..., None], parser: argparse.ArgumentParser
) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, **VALUES[name])
        elif parameter.annotation is ReportOptions:
            for option in REPORT_OPTIONS:
                _add_option(parser, option)
        else:
            _add_option(parser, name)


def _add_option(parser: argparse.ArgumentParser, name: str) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name in SWITCHES:
        parser.add_argument(flag, action="store_true", help=SWITCHES[name])
    else:
        parser.add_argument(flag, **VALUES[name])
