"""Helpers for declaring subcommands, and shared command-line options."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import timedelta

from pyspark.sql import SparkSession

from paysieve.records import DIALECTS, Dialect
from paysieve.rules import DEFAULT_RULES, Rules

Option = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its job function's name and docstring."""

    run: Job
    options: Sequence[Option]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return self.run.__doc__.splitlines()[0]


def command(*options: Option) -> Callable[[Job], Command]:
    return lambda job: Command(job, options)


def option(flag: str, metavar: str | None, help_text: str, **kwargs) -> Option:
    if "default" in kwargs:
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(
        flag, metavar=metavar, help=help_text, **kwargs
    )


def required_option(flag: str, metavar: str, help_text: str, **kwargs) -> Option:
    return option(flag, metavar, help_text, required=True, **kwargs)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def dialect(name: str) -> Dialect:
    if name not in DIALECTS:
        raise ArgumentTypeError(f"expected one of {', '.join(DIALECTS)}, not {name!r}")
    return DIALECTS[name]


def dialect_option(flag: str, applies_to: str, **kwargs) -> Option:
    return option(
        flag, "|".join(DIALECTS), f"spelling of {applies_to}", type=dialect, **kwargs
    )


AMOUNT_LIMIT_OPTION = option(
    "--amount-limit",
    "DOLLARS",
    "reject amounts above this",
    type=float,
    default=DEFAULT_RULES.amount_limit,
)
MAX_REJECTIONS_OPTION = option(
    "--max-rejections",
    "N",
    "alert on windows with more rejections than this",
    type=int,
    default=DEFAULT_RULES.max_rejections,
)
WINDOW = option(
    "--window", "SECONDS", "window length", type=seconds, default=DEFAULT_RULES.window
)
WATERMARK_DELAY_OPTION = option(
    "--delay",
    "SECONDS",
    "keep windows open this far behind the newest event",
    type=seconds,
    default=DEFAULT_RULES.delay,
)
RULE_OPTIONS = (
    AMOUNT_LIMIT_OPTION,
    MAX_REJECTIONS_OPTION,
    WINDOW,
    WATERMARK_DELAY_OPTION,
)


def build_rules(settings: Namespace) -> Rules:
    """Build `Rules` from a subcommand's options, using defaults for the remaining fields."""
    field_names = (field.name for field in fields(Rules))
    return Rules(
        **{name: getattr(settings, name) for name in field_names if name in settings}
    )
