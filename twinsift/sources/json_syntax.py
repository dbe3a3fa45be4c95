"""Strict validation of a JSON line, with no limit on nesting depth, key length or number length.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Collection

from pyspark import cloudpickle

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ATOM_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null"
)
_TOKEN_RE = re.compile(
    rf"(?P<string>{_STRING_PATTERN})|(?P<atom>{_ATOM_PATTERN})|[^ \t\r\n]"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def select_top_level_keys(line: str, keys: Collection[str]) -> str | None:
    """Return the line with only ``keys``, or None if it is not a single valid object with unique top-level keys.

    Nested values and numbers too long for 64 bits become empty arrays, since they are invalid for any column anyway.
    """
    members = _parse_members(line)
    if members is None or len(dict(members)) < len(members):
        return None
    return (
        "{"
        + ",".join(
            f"{json.dumps(key)}:{value}" for key, value in members if key in keys
        )
        + "}"
    )


def _parse_members(line: str) -> list[tuple[str, str]] | None:
    members, bracket_stack, key = [], [], ""
    expected, can_close = "{", False
    for token in _TOKEN_RE.finditer(line):
        token_type = token.lastgroup or token[0]
        if can_close and token_type == bracket_stack[-1]:
            bracket_stack.pop()
            expected = "," if bracket_stack else "end"
            can_close = bool(bracket_stack)
        elif expected == "key" and token_type == "string":
            key, expected, can_close = token[0], ":", False
        elif token_type == expected and token_type in ",:":
            expected = (
                "key" if token_type == "," and bracket_stack[-1] == "}" else "value"
            )
            can_close = False
        elif (
            token_type == expected
            or expected == "value"
            and token_type in ("string", "atom", *_CLOSING_BRACKETS)
        ):
            if len(bracket_stack) == 1:
                is_supported_scalar = (
                    token_type == "string"
                    or token_type == "atom"
                    and len(token[0]) <= _MAX_INTEGER_LENGTH
                )
                members.append(
                    (json.loads(key), token[0] if is_supported_scalar else "[]")
                )
            bracket_stack.extend(_CLOSING_BRACKETS.get(token_type, ""))
            expected = {"{": "key", "[": "value"}.get(token_type, ",")
            can_close = True
        else:
            return None
    return members if expected == "end" else None


cloudpickle.register_pickle_by_value(sys.modules[__name__])
