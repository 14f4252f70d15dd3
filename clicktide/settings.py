"""Expose a job's keyword-only parameters as command-line flags."""

import argparse
import inspect
import re
from collections.abc import Callable
from dataclasses import astuple, fields, is_dataclass
from datetime import timedelta
from types import NoneType
from typing import Any, get_args

from clicktide.functions.time import DAY, HOUR, MINUTE, SECOND
from clicktide.sources.formats import FORMATS, LineFormat

DURATION_UNITS = {
    "d": DAY,
    "h": HOUR,
    "m": MINUTE,
    "s": SECOND,
    "ms": timedelta(milliseconds=1),
}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``5s``, ``15m``, ``1h`` or ``2d``."""
    match = re.fullmatch(r"([0-9]+)([a-z]+)", text)
    if not match or match[2] not in DURATION_UNITS:
        raise ValueError(
            f"{text!r} is not a whole number followed by one of {', '.join(DURATION_UNITS)}"
        )
    return int(match[1]) * DURATION_UNITS[match[2]]


def parse_setting(value_type: type, text: str) -> Any:
    """Parse text as the given type. Windows, bands and lateness take two durations: ``1h/5m``."""
    if value_type is timedelta:
        return parse_duration(text)
    if value_type is dict:
        pairs = (part.partition("=") for part in text.split(","))
        return {int(key): int(value) for key, _, value in pairs}
    if value_type is LineFormat:
        if text not in FORMATS:
            raise ValueError(f"{text!r} is not one of {', '.join(FORMATS)}")
        return FORMATS[text]
    if is_dataclass(value_type):
        durations = [parse_duration(part) for part in text.split("/")]
        if len(durations) != len(fields(value_type)):
            raise ValueError(f"{text!r} is not of the form {_get_metavar(value_type)}")
        return value_type(*durations)
    return value_type(text)


def format_setting(value: Any) -> str:
    """Format a value in the syntax that ``parse_setting`` accepts."""
    if isinstance(value, timedelta):
        suffix = next(
            (
                name
                for name, unit in DURATION_UNITS.items()
                if value and not value % unit
            ),
            "s",
        )
        return f"{value // DURATION_UNITS[suffix]}{suffix}"
    if is_dataclass(value):
        return "/".join(map(format_setting, astuple(value)))
    return str(value)


def add_setting_flags(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a flag for each keyword-only parameter of a function or class."""
    for parameter in _get_keyword_only_params(target):
        annotated_types = get_args(parameter.annotation) or [parameter.annotation]
        value_type = next(t for t in annotated_types if t is not NoneType)
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_argument_type(value_type),
            required=required,
            default=parameter.default,
            metavar=_get_metavar(value_type),
            help=None if required else f"default: {format_setting(parameter.default)}",
        )


def collect_settings(args: argparse.Namespace, target: Callable) -> dict[str, Any]:
    """Collect the values of the flags added by ``add_setting_flags``."""
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_only_params(target)
    }


def _get_keyword_only_params(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_metavar(value_type: type) -> str:
    if is_dataclass(value_type):
        return "/".join(field.name.upper() for field in fields(value_type))
    metavars = {
        timedelta: "DURATION",
        int: "N",
        dict: "N=N,...",
        LineFormat: "|".join(FORMATS),
    }
    return metavars.get(value_type, "TEXT")


def _argument_type(value_type: type) -> Callable[[str], Any]:
    def convert(text: str) -> Any:
        try:
            return parse_setting(value_type, text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert
