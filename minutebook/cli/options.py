"""Shared CLI options, with helpers to parse and apply them."""

from __future__ import annotations

import importlib
import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.calendar import GRANULARITIES
from minutebook.functions.instants import DAY, HOUR, MINUTE, SECOND, as_utc
from minutebook.operators.requests import AGGREGATE_FUNCTIONS, SETTLED_AGE
from minutebook.operators.specs import Rule, parse_spec
from minutebook.sources.loads import Load
from minutebook.streaming.system import MAINTENANCE_INTERVAL


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``10m``, ``168h`` or ``60d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise ArgumentTypeError(f"{text!r} is not a number followed by s, m, h or d")
    return int(match[1]) * {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}[match[2]]


def spec(text: str) -> list[Rule]:
    """Parse a rollup spec, failing before Spark starts if it is malformed."""
    try:
        return parse_spec(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


def plan(text: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve a ``module.function`` name to a predefined plan."""
    module, _, function = text.partition(".")
    try:
        return getattr(importlib.import_module(f"minutebook.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ArgumentTypeError(f"minutebook.plans has no {text}") from error


def _build_option(description: str, **kwargs: object) -> dict:
    return {"help": description, **kwargs}


def _build_flag(description: str) -> dict:
    return _build_option(description, action="store_true")


def _build_location_option(description: str, relative_path: str) -> dict:
    return _build_option(
        f"{description} (default: WORKSPACE/{relative_path})",
        dest=relative_path,
        metavar="ADDRESS",
    )


_LOCATION_OPTIONS = {
    "--source": _build_location_option(
        "the raw messages: a folder or kafka://host:port/topic", "topics/raw_messages"
    ),
    "--topic": _build_location_option(
        "the republished events: a folder or kafka://host:port/topic", "topics/events"
    ),
    "--requests": _build_location_option(
        "the folder of series requests", "topics/interval_requests"
    ),
    "--events-table": _build_location_option("the event table", "tables/events"),
    "--invalid-table": _build_location_option(
        "the table of invalid messages", "tables/invalid_messages"
    ),
    "--store": _build_location_option("the interval table", "tables/intervals_minutes"),
}

OPTIONS = {
    "--workspace": _build_option("the folder of the deployment", required=True),
    **_LOCATION_OPTIONS,
    "--input": _build_option("the file or folder to read", required=True),
    "--to": _build_option("the folder to write", required=True),
    "--output": _build_option(
        "a new folder for the result as Parquet (default: print JSON lines)"
    ),
    "--load": _build_option(
        "a name under which this load takes effect only once, however often it is run",
        type=Load,
    ),
    "--shards": _build_option(
        "write tasks per load (default: by the size of the load)", type=int
    ),
    "--every": _build_option(
        "time between batches, such as 90s (default: the job's usual interval)",
        type=duration,
    ),
    "--drain": _build_flag("handle what is there, then stop"),
    "--read-option": _build_option(
        "an option of Spark's stream source, such as maxFilesPerTrigger=5000",
        type=setting,
        action="append",
    ),
    "--memory": _build_option(
        "how long ids are remembered to drop repeats (default: for good)", type=duration
    ),
    "--spec": _build_option(
        "rollup rules type:function:attribute,... (default: counts only)",
        type=spec,
        default="",
    ),
    "--no-counts": _build_flag(
        "only the series of the rules, for rules that are added later"
    ),
    "--settled-age": _build_option(
        "age from which series are settled (default: 168h)",
        type=duration,
        default=SETTLED_AGE,
    ),
    "--no-answer-store": _build_flag("compute every answer"),
    "--start": _build_option("start of the time range", type=moment, required=True),
    "--end": _build_option("end of the time range", type=moment, required=True),
    "--since": _build_option(
        "look for repeated events only from this time on (default: in all days)",
        type=moment,
    ),
    "--exclude-end": _build_flag("leave out rows at exactly the end of the range"),
    "--now": _build_option("the clock (default: the present)", type=moment),
    "--no-expiry": _build_flag("let no day expire by itself, for replays of history"),
    "--upkeep-every": _build_option(
        "time between compactions (default: 6h)",
        type=duration,
        default=MAINTENANCE_INTERVAL,
    ),
    "--customer": _build_option(
        "a customer to erase; may be repeated", action="append", required=True
    ),
    "--name": _build_option("the name of the series", required=True),
    "--prefix": _build_option("the literal start of the series names", default=""),
    "--zone": _build_option("an IANA time zone (default: UTC)", default="UTC"),
    "--granularity": _build_option(
        "the intervals (default: MINUTE)", choices=GRANULARITIES, default="MINUTE"
    ),
    "--function": _build_option(
        "default: NONE, the series' own function",
        choices=AGGREGATE_FUNCTIONS,
        default="NONE",
    ),
    "--event-lifetime": _build_option(
        "how long events are kept from now on (at first: 730d)", type=duration
    ),
    "--invalid-lifetime": _build_option(
        "how long invalid messages are kept from now on (at first: 60d)", type=duration
    ),
    "plan": _build_option(
        "a function of minutebook.plans, such as series.series_catalog", type=plan
    ),
}


def present(args: Namespace) -> datetime:
    """Return ``--now`` if set, otherwise the current UTC time."""
    return args.now or datetime.now(UTC)


def get_location_overrides(args: Namespace) -> dict[str, str]:
    """Return the addresses overridden by CLI options, keyed by workspace-relative path."""
    addresses = {
        option["dest"]: getattr(args, option["dest"], None)
        for option in _LOCATION_OPTIONS.values()
    }
    return {
        relative_path: address
        for relative_path, address in addresses.items()
        if address
    }


def write_result(result: DataFrame, args: Namespace) -> None:
    """Write the result to ``--output`` as Parquet if set, otherwise print JSON lines one partition at a time."""
    if args.output:
        result.write.parquet(args.output)
        return
    for (line,) in result.select(
        F.to_json(F.struct("*"), {"timeZone": "UTC"})
    ).toLocalIterator():
        print(line)
