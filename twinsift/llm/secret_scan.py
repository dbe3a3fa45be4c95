"""Detect and redact credentials, with all rules compiled into one deterministic finite automaton (DFA).

A single backward pass over the bytes finds every position where a rule's match starts. A forward DFA then runs
from only those few positions to find the end of each match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from twinsift.llm.arrays import flatten_bytes, run_starts, chunk_slices
from twinsift.llm.automaton import compile_patterns
from twinsift.llm.corpus import limit_arrow_batch_size, text_or_empty


class Rule(NamedTuple):
    """Detection rule: the longest match of prefix ``lead`` and ``value``, if the value has ``min_length`` bytes or more."""

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Rule("access", "", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", "", r"[0-9a-f]{24,}"),
)
# Well-known key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\r\n]+", 32
    ),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"Bearer +", r"[A-Za-z0-9+/_.=-]+", 24),
    Rule("service_token", "", r"(gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9_-]+", 24),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SCANNED_BYTES = 2 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each match, in code points.

    Each rule finds non-overlapping matches from left to right, then drops those whose value is too short.
    Matches of different rules may overlap; they are ordered by start, then by rule.

    Null or empty text has no matches. Rows are scanned independently, with no shuffle. An existing ``secrets``
    column is replaced, and all other columns are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scanner = _Scanner(rules)

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, text, matches in scanner.matches(texts):
            char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
            char_spans = np.searchsorted(
                char_offsets, [(match.start, match.end) for match in matches]
            ).tolist()
            spans_by_row[row] = [
                (rules[match.rule].kind, *span)
                for match, span in zip(matches, char_spans, strict=True)
            ]
        return pa.array(spans_by_row, _SPANS_TYPE)

    return docs.withColumn(
        "secrets",
        arrow_udf(find_spans, from_arrow_type(_SPANS_TYPE))(
            text_or_empty().cast("binary")
        ),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, using one mask for overlapping or adjacent values.

    Texts without secrets, including nulls, and all other columns are unchanged.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scanner = _Scanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts: list[bytes | None] = [None] * len(texts)
        for row, text, matches in scanner.matches(texts):
            unmasked_parts, cursor = [], 0
            for start, end in sorted(
                (match.value_start, match.end) for match in matches
            ):
                if start > cursor or not unmasked_parts:
                    unmasked_parts.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted_texts[row] = mask.encode().join([*unmasked_parts, text[cursor:]])
        return pa.array(redacted_texts, pa.binary())

    redacted_col = arrow_udf(redact_batch, "binary")(text_or_empty().cast("binary"))
    return docs.withColumn("text", coalesce(redacted_col.cast("string"), "text"))


class _Match(NamedTuple):
    start: int
    rule: int
    value_start: int
    end: int


class _Scanner:
    """Scanner for compiled rules. In the forward DFA, pattern 2r is all of rule r and pattern 2r + 1 is its prefix."""

    def __init__(self, rules: Sequence[Rule]):
        full_patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        if any(re.fullmatch(pattern, "") for pattern in full_patterns):
            raise ValueError("a rule must not match the empty text")
        self._starts = compile_patterns(full_patterns, backwards=True, anywhere=True)
        forward_dfa = compile_patterns(
            list(chain(*zip(full_patterns, (rule.lead for rule in rules), strict=True)))
        )
        reachable = forward_dfa.accepts
        while not np.array_equal(
            expanded := reachable
            | np.bitwise_or.reduce(reachable[forward_dfa.transitions[:, :-1]], 1),
            reachable,
        ):
            reachable = expanded
        self._classes, self._transitions, self._accepts, self._hopes = (
            table.tolist() for table in (*forward_dfa, reachable)
        )
        self._min_lengths = [rule.min_length for rule in rules]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, bytes, list[_Match]]]:
        """Yield the row index, bytes and sorted matches of each text that contains secrets."""
        for rows in chunk_slices(flatten_bytes(texts)[1], _SCANNED_BYTES):
            data, offsets = flatten_bytes(texts[rows])
            reversed_positions, rule_masks = self._starts.scan(
                data[::-1], len(data) - offsets[::-1]
            )
            starts = len(data) - 1 - reversed_positions[::-1]
            rule_masks = rule_masks[::-1]
            match_rows = np.searchsorted(offsets, starts, "right") - 1
            for lo, hi in pairwise([*run_starts(match_rows).tolist(), len(match_rows)]):
                row = match_rows[lo]
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                if matches := sorted(
                    self._leftmost(
                        text, starts[lo:hi] - offsets[row], rule_masks[lo:hi]
                    )
                ):
                    yield rows.start + row, text, matches

    def _leftmost(
        self, text: bytes, starts: np.ndarray, rule_masks: np.ndarray
    ) -> Iterator[_Match]:
        for rule_idx, min_length in enumerate(self._min_lengths):
            candidate_starts = starts[rule_masks >> rule_idx & 1 == 1]
            while len(candidate_starts):
                match = self._longest(text, int(candidate_starts[0]), rule_idx)
                if match.end - match.value_start >= min_length:
                    yield match
                candidate_starts = candidate_starts[
                    np.searchsorted(candidate_starts, match.end) :
                ]

    def _longest(self, text: bytes, start: int, rule_idx: int) -> _Match:
        full_match_bit = 1 << 2 * rule_idx
        prefix_bit = 2 << 2 * rule_idx
        state = 0
        prefix_end = start
        value_start = start
        end = start
        for position in range(start, len(text)):
            state = self._transitions[state][self._classes[text[position]]]
            if not self._hopes[state] & full_match_bit:
                break
            if self._accepts[state] & full_match_bit:
                value_start, end = prefix_end, position + 1
            if self._accepts[state] & prefix_bit:
                prefix_end = position + 1
        return _Match(start, rule_idx, value_start, end)
