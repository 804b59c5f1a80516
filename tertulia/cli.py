"""Command-line interface: ``python -m tertulia COMMAND --option ...``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from tertulia.catalog import discover_queries
from tertulia.clock import parse_utc, utc_now
from tertulia.commands import BOOKING_RULES, COMMANDS, SIGNALS
from tertulia.session import build_session
from tertulia.streaming.jobs import STREAMS

_ROWS_SHOWN = 200


def _argument_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each command parameter."""
    return {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "see the command queries",
        },
        "statement": {"help": "SQL over dim_users, fact_messages and the other tables"},
        "snapshot": {"help": "folder with the service's tables and feeds"},
        "source": {"help": "snapshot folder, or JDBC URL of the service's database"},
        "origin": {"help": "warehouse folder, or JDBC URL of the service's database"},
        "plan": {
            "help": "Parquet table with the chat_id and page of each page to fetch"
        },
        "cutoff": {
            "type": parse_utc,
            "help": "ISO 8601 time from which changes are asked for",
        },
        "warehouse": {"help": "folder of the warehouse"},
        "reports": {"help": "folder for the reports"},
        "api": {"help": "base URL of the service"},
        "url": {"help": "JDBC URL of the reporting database"},
        "run_time": {
            "type": parse_utc,
            "default": utc_now(),
            "help": "ISO 8601; by default now",
        },
        "since": {"help": "watermark:auto or an ISO 8601 time; by default everything"},
        "chat_id": {"type": int},
        "chat_ids": {"type": int, "nargs": "+"},
        "user_ids": {"type": int, "nargs": "+"},
        "first_day": {"type": date.fromisoformat},
        "last_day": {"type": date.fromisoformat},
        "first_page": {"type": int},
        "last_page": {"type": int},
        "page_size": {"type": int},
        "connections": {"type": int, "help": "requests in flight at once"},
        "batch": {
            "help": "name of this batch of requests; use it again to finish a stopped run"
        },
        "rule": {"choices": BOOKING_RULES},
        "confirm": {"action": "store_true", "help": "have the bot confirm in the chat"},
        "signal": {"choices": SIGNALS},
        "hours": {"type": float},
        "job": {"choices": STREAMS},
        "every": {
            "help": "interval such as '5 minutes'; by default stop when caught up"
        },
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tertulia")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    specs = _argument_specs()
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            spec = {"default": parameter.default, **specs[parameter.name]}
            required = spec["default"] is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", required=required, **spec
            )
        subparser.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    output = args.pop("output")
    result = command(build_session(args.pop("master")), **args)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show(_ROWS_SHOWN, truncate=False)
