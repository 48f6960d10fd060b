"""Generate command-line options from a function's annotated parameters."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime, timedelta
from types import NoneType
from typing import Any, get_args, get_origin

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``3h`` or ``1d``."""
    if text[-1:] not in _UNITS:
        raise ArgumentTypeError(f"{text!r} is not a duration like 90s, 30m, 3h or 1d")
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def duration_or_none(text: str) -> timedelta | None:
    return None if text == "none" else duration(text)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def add_options(parser: ArgumentParser, function: Callable, skip: int = 0) -> None:
    """Add an option for each parameter after the first ``skip``, expanding dataclass fields."""
    for parameter in _get_parameters(function, skip):
        if is_dataclass(parameter.annotation):
            add_options(parser, parameter.annotation)
            continue
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
            **_get_argparse_kwargs(parameter.annotation),
        )


def call_with_options(function: Callable, options: Namespace, *args: object) -> Any:
    """Call ``function`` with ``args``, filling its remaining parameters from ``options``."""
    kwargs = {
        parameter.name: (
            call_with_options(parameter.annotation, options)
            if is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_parameters(function, len(args))
    }
    return function(*args, **kwargs)


def _get_parameters(function: Callable, skip: int) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[skip:]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if annotation == timedelta | None:
        return {"type": duration_or_none}
    value_type = (
        get_args(annotation)[0] if NoneType in get_args(annotation) else annotation
    )
    return {
        "type": {timedelta: duration, datetime: instant}.get(value_type, value_type)
    }
