"""Compilation of multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, character classes, ``.``, groups, ``(?i:...)``, alternation and greedy quantifiers. They are
converted to a position (Glushkov) automaton, determinised by subset construction, and minimised by Moore's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

MAX_STATES = 100_000
MAX_PATTERNS = 63
# Number of bytes processed by each lane of a vectorised scan.
_LANE_BYTES = 256


class Automaton(NamedTuple):
    """A DFA with start state 0, where ``transitions[state, classes[byte]]`` is the next state.

    Bit ``p`` of ``accepts[state]`` is set if pattern ``p`` has matched. The last class represents the separator
    between two texts rather than a byte, and resets the DFA to state 0.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def scan(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan the texts delimited by ``offsets``; return the byte positions where matches end and their pattern masks.

        The input is split into lanes that advance in lockstep, each speculatively starting from state 0. A lane
        that should have started in another state is rescanned, but only until it converges with its previous pass.
        """
        num_classes = self.transitions.shape[1]
        flat_transitions = (self.transitions * num_classes).astype(np.int32).ravel()
        stream = np.insert(self.classes[data], offsets[:-1], num_classes - 1)
        symbols = np.pad(
            stream, (0, -len(stream) % _LANE_BYTES), constant_values=num_classes - 1
        )
        symbols = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        states = np.empty(symbols.shape, np.int32)
        start_states = state = np.zeros(symbols.shape[1], np.int32)
        for step in range(_LANE_BYTES):
            states[step] = state = flat_transitions.take(state + symbols[step])
        while len(lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1):
            start_states[lanes] = state = states[-1, lanes - 1]
            for step in range(_LANE_BYTES):
                state = flat_transitions.take(state + symbols[step, lanes])
                differs = state != states[step, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                states[step, lanes] = state

        step, lane = np.nonzero(np.repeat(self.accepts > 0, num_classes).take(states))
        positions = np.sort(lane * _LANE_BYTES + step)
        separators_before = np.searchsorted(
            offsets[:-1] + np.arange(len(offsets) - 1), positions
        )
        return (
            positions - separators_before,
            self.accepts[
                states[positions % _LANE_BYTES, positions // _LANE_BYTES] // num_classes
            ],
        )


def compile_patterns(
    patterns: Sequence[str], backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile patterns into a DFA that matches at the first byte or ``anywhere``, reading forwards or ``backwards``."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(backwards)
    fragments = [
        nfa.fragment(syntax.parse(f"(?:{pattern})".encode())) for pattern in patterns
    ]
    nfa.follows[0] = _union(fragment.first for fragment in fragments) | anywhere
    byte_masks = [
        _union(
            1 << position
            for position, byte_set in enumerate(nfa.reads)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))

    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = _union(nfa.follows[position] for position in _iter_set_bits(subset))
        for successor in (reachable & class_mask for class_mask in class_masks):
            if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                subsets.append(successor)
        transitions.append(
            [*(state_ids[reachable & class_mask] for class_mask in class_masks), 0]
        )
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; avoid long counted repeats"
            )
    accepts = [
        _union(
            bool(subset & fragment.last) << bit
            for bit, fragment in enumerate(fragments)
        )
        for subset in subsets
    ]
    classes = np.array(
        [class_masks.index(byte_mask) for byte_mask in byte_masks],
        np.min_scalar_type(len(class_masks)),
    )
    return Automaton(
        classes, *_minimise_states(np.array(transitions), np.array(accepts, np.int64))
    )


def _minimise_states(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement, numbering the merged states in order of first occurrence."""
    groups, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [
                group_ids.setdefault(signature.tobytes(), len(group_ids))
                for signature in signatures
            ]
        )
        if len(group_ids) == num_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        num_groups = len(group_ids)


class _Fragment(NamedTuple):
    """A subpattern: whether it matches the empty string, and its sets of first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PositionAutomaton:
    """A Glushkov NFA in which each position ``reads`` a set of bytes. Position sets are bitmasks; position 0 is the start."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.reads, self.follows = [set(range(256))], [0]

    def fragment(self, nodes: Iterable[tuple], ignore_case: bool = False) -> _Fragment:
        fragments = [
            self._item(opcode, argument, ignore_case) for opcode, argument in nodes
        ]
        return reduce(
            self._chain,
            reversed(fragments) if self._backwards else fragments,
            _Fragment(),
        )

    def _item(self, opcode: object, argument: object, ignore_case: bool) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, added_flags, removed_flags, nodes = argument
            return self.fragment(
                nodes,
                bool(ignore_case or added_flags & re.IGNORECASE)
                and not removed_flags & re.IGNORECASE,
            )
        if opcode is syntax.BRANCH:
            return _Fragment(
                *map(
                    _union,
                    zip(
                        *(self.fragment(nodes, ignore_case) for nodes in argument[1]),
                        strict=True,
                    ),
                )
            )
        if opcode is syntax.MAX_REPEAT:
            min_repeats, max_repeats, nodes = argument
            is_unbounded = max_repeats is syntax.MAXREPEAT
            copies = [
                self.fragment(nodes, ignore_case)
                for _ in range(max(min_repeats, 1) if is_unbounded else max_repeats)
            ]
            if is_unbounded:
                self._chain(copies[-1], copies[-1])
            optional_copies = (
                copy._replace(optional=True) for copy in copies[min_repeats:]
            )
            return reduce(
                self._chain, [*copies[:min_repeats], *optional_copies], _Fragment()
            )
        self.reads.append(
            _byte_set(
                argument if opcode is syntax.IN else [(opcode, argument)], ignore_case
            )
        )
        self.follows.append(0)
        return _Fragment(False, *[1 << len(self.reads) - 1] * 2)

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follows[position] |= tail.first
        first = head.first | tail.first * head.optional
        last = tail.last | head.last * tail.optional
        return _Fragment(head.optional and tail.optional, first, last)


def _byte_set(nodes: Iterable[tuple], ignore_case: bool) -> set[int]:
    listed_bytes, is_negated = bytearray(), False
    for opcode, argument in nodes:
        is_negated |= opcode in (syntax.NEGATE, syntax.NOT_LITERAL, syntax.ANY)
        if opcode in (syntax.LITERAL, syntax.NOT_LITERAL, syntax.ANY):
            listed_bytes.append(ord("\n") if opcode is syntax.ANY else argument)
        elif opcode is syntax.RANGE:
            listed_bytes.extend(range(argument[0], argument[1] + 1))
        elif opcode is not syntax.NEGATE:
            raise ValueError(f"patterns cannot use {opcode}")
    byte_set = set(
        listed_bytes + listed_bytes.swapcase() if ignore_case else listed_bytes
    )
    return set(range(256)) - byte_set if is_negated else byte_set


def _union(masks: Iterable[int]) -> int:
    return reduce(or_, masks, 0)


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1
