"""Validation helpers for job arguments."""

from __future__ import annotations

import re


def validate_integer(value: object, name: str, least: int) -> int:
    """Return ``value`` if it is an integer >= ``least``; otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < least:
        raise ValueError(
            f"{name} must be an integer of at least {least}, not {value!r}"
        )
    return value


def positive_count(value: int | str, name: str = "a count") -> int:
    """Parse a positive integer from an int or a digit string with optional underscores (``1_000_000``)."""
    if isinstance(value, str) and re.fullmatch(r"[0-9][0-9_]*", value.strip()):
        value = int(value.replace("_", ""))
    return validate_integer(value, name, least=1)
