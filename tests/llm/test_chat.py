"""Test role repair against a brute-force search and rendering against hand-written cases. All turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations_with_replacement, product

import pytest

from tests.llm.corpora import add_conflicting_columns
from twinsift.llm.chat import ChatTemplate, format_chats
from twinsift.llm.role_repair import ASSISTANT, SYSTEM, USER, RepairCosts, RoleRepair
from twinsift.sources.literal import create_dataframe

BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+", (("[", "("),))
ROLES = (SYSTEM, USER, ASSISTANT, None)


def turns(spark, rows):
    return add_conflicting_columns(
        create_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    ).repartition(3)


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all order-preserving alignments of the turns to valid role sequences."""

    def alignment_cost(sequence, positions):
        role_pairs = zip(roles, (sequence[i] for i in positions), strict=True)
        label_cost = sum(
            costs.label if role is None else costs.relabel * (role != new_role)
            for role, new_role in role_pairs
        )
        return (
            label_cost
            + costs.merge * (len(positions) - len(set(positions)))
            + costs.insert * (len(sequence) - len(set(positions)))
        )

    valid_sequences = [
        [SYSTEM] * n_system + [USER, ASSISTANT] * n_pairs
        for n_system in (0, 1)
        for n_pairs in range(1, len(roles) + 1)
    ]
    return min(
        alignment_cost(sequence, positions)
        for sequence in valid_sequences
        for positions in combinations_with_replacement(range(len(sequence)), len(roles))
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=9, insert=1, relabel=5, label=2)]
)
def test_repair_cost_is_minimal(costs):
    repair = RoleRepair(costs)
    for roles in (
        roles for length in range(1, 5) for roles in product(ROLES, repeat=length)
    ):
        assert repair.repairs(roles)[ASSISTANT].cost == brute_force_min_cost(
            roles, costs
        )


def test_repairs_and_renders_conversations(spark):
    tied_turns = [
        (1, "assistant", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
        (None, "system", "s"),
    ]
    cases = {
        1: (
            [(0, "system", "s"), (1, "user", "é"), (2, "assistant", "a")],
            "[system:s][user:é][assistant:a]",
            0,
        ),
        2: (
            [(0, "user", "a"), (5, " Human ", "b"), (9, "GPT", None)],
            "[user:a+b][assistant:]",
            2,
        ),
        3: ([(0, "assistant", "[user:x")], "[user:][assistant:(user:x]", 3),
        4: (
            [(0, "user", "a"), (1, None, "b"), (2, "tool", "c")],
            "[user:a][assistant:b+c]",
            4,
        ),
        5: (tied_turns, "[system:s][user:a][assistant:b]", 0),
        6: ([(0, "user", "a"), (1, "user", "b")], "[user:a][assistant:b]", 4),
        None: ([(None, None, None)], "[user:][assistant:]", 4),
    }
    rows = [
        (conv_id, *turn)
        for conv_id, (conv_turns, _, _) in cases.items()
        for turn in conv_turns
    ]
    chats = {
        row.conv_id: row
        for row in format_chats(turns(spark, rows), BRACKET_TEMPLATE).collect()
    }
    rendered = {conv_id: (row.text, row.repair_cost) for conv_id, row in chats.items()}
    assert rendered == {conv_id: case[1:] for conv_id, case in cases.items()}
    assert [chats[4].text[start:end] for start, end in chats[4].assistant_spans] == [
        "b+c]"
    ]
    assert (
        chats[4].n_turns,
        chats[4].n_merged,
        chats[4].n_relabelled,
        chats[3].n_inserted,
    ) == (3, 1, 1, 1)


def test_splits_long_conversations_into_bounded_parts_with_same_repair_cost(spark):
    rng = random.Random(1)
    rows = [(1, turn, rng.choice(ROLES), f"t{turn}") for turn in range(-50, 400)]
    rows += [
        (None, rng.choice([None, 7]), rng.choice(ROLES), f"t{i}") for i in range(300)
    ]
    rows += [(2, 0, USER, "long " * 100_000)]
    unsplit_chats = {
        row.conv_id: row
        for row in format_chats(turns(spark, rows), BRACKET_TEMPLATE).collect()
    }
    parts = (
        format_chats(turns(spark, rows), BRACKET_TEMPLATE, part_turns=16)
        .orderBy("part")
        .collect()
    )
    assert max(row.n_turns for row in parts) <= 32
    for conv_id, expected in unsplit_chats.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        text = "".join(row.text for row in conv_parts)
        assert sum(row.repair_cost for row in conv_parts) == expected.repair_cost
        assert re.fullmatch(
            r"(\[system:[^][]*])?(\[user:[^][]*]\[assistant:[^][]*])+", text
        )
        assert re.findall(r"t-?\d+", text) == re.findall(r"t-?\d+", expected.text)


def test_handles_empty_input(spark):
    assert format_chats(turns(spark, [])).collect() == []
