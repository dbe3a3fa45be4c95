"""Render conversations for training after applying a minimum-cost repair to their role sequences.

Long conversations are split into *parts* so that no single task holds a whole one. The cost of every state machine
transition is computed for each part, and a shortest-path search over these small cost tables fixes the states at the
part boundaries. Each part is then repaired and rendered independently, and the total cost is still optimal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    expr,
    floor,
    lit,
    lower,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from twinsift.arguments import validate_integer
from twinsift.llm.corpus import text_or_empty
from twinsift.llm.role_repair import (
    ASSISTANT,
    INSERT,
    MERGE,
    RELABEL,
    START,
    STATES,
    SYSTEM,
    USER,
    Move,
    RepairCosts,
    RoleRepair,
    find_min_cost_paths,
)
from twinsift.plans.lineage import spool
from twinsift.plans.running import SortedRows
from twinsift.plans.skew import skew_join

# Common aliases for the three roles in chat datasets.
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"entry": pa.string(), "exit": pa.string(), "cost": pa.int64()})
)
_ROUTE_TYPE = pa.list_(pa.struct({"entry": pa.string(), "exit": pa.string()}))
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(
            ("n_turns", "n_merged", "n_relabelled", "n_inserted", "repair_cost"),
            pa.int64(),
        ),
    }
)


class ChatTemplate(NamedTuple):
    """The prefix and suffix of a turn, the separator for merged turns, and escape rules for markers in the text."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "< |im_"),)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation, with ``part`` 0. Conversations with more than ``part_turns`` input rows are split
    across several rows; concatenate their texts in ``part`` order to get the full conversation. Each row contains the
    rendered ``text``, the ``roles`` of the turns that start in it, the ``assistant_spans`` to train on (code points,
    end exclusive), the input turn count, a count per edit type and the ``repair_cost``. The repair never drops or
    reorders text.

    Turns are sorted by ``turn``, nulls first, with ties broken by role (unknown, system, user, assistant) and then by
    text hash. Input rows are deduplicated. Role matching ignores case and surrounding spaces; a null or unrecognised
    role is treated as unknown and assigned the lowest-cost role. Null text is treated as empty. Rows with a null
    ``conv_id`` form a single conversation. Other columns are ignored.
    """
    repair = RoleRepair(costs)
    keyed_turns = _assign_part_keys(
        _clean_turns(turns), validate_integer(part_turns, "part_turns", least=2)
    )
    routes = spool(_plan_routes(keyed_turns.where("is_long"), repair, part_turns))
    parts = (
        keyed_turns.repartition("key")
        .groupBy("key")
        .agg(_collect_sorted_turns("text").alias("turns"))
    )
    rows = parts.join(routes, "key", "left").select(
        col("key.conv_id"),
        coalesce("part", lit(0)).alias("part"),
        coalesce("entry", lit(START)).alias("entry"),
        coalesce("exit", lit(ASSISTANT)).alias("exit"),
        coalesce("closes", lit(True)).alias("closes"),
        col("turns.role").alias("roles"),
        col("turns.text").alias("texts"),
    )
    return rows.mapInArrow(
        partial(_render_parts, repair=repair, template=template),
        from_arrow_schema(_RENDERED_SCHEMA),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    map_entries = (
        lit(name)
        for role, aliases in ROLE_NAMES.items()
        for alias in aliases
        for name in (alias, role)
    )
    role = try_element_at(create_map(*map_entries), lower(trim("role")))
    return turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce(array_position(lit(list(ROLE_NAMES)), role), lit(0)).alias("rank"),
        shiftrightunsigned(xxhash64(text_or_empty()), 1).alias("tie"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _collect_sorted_turns(*extra_columns: str) -> Column:
    return sort_array(
        collect_set(struct("turn", "rank", "tie", "role", *extra_columns))
    )


def _assign_part_keys(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``key`` column that identifies each turn's part and sorts in part order.

    Long conversations are bucketed by ranges of turn numbers. Buckets that are oversized because of duplicate turn
    numbers are split further by turn number, role and ranges of the tie-breaking hash.
    """
    long_chats = turns.groupBy("conv_id").count().where(col("count") > part_turns)
    flagged = skew_join(
        turns,
        spool(long_chats.select("conv_id", lit(True).alias("is_long"))),
        ["conv_id"],
        "left",
        True,
    )
    bucket = when(col("is_long"), shiftright("turn", part_turns.bit_length() - 1))
    bucketed = flagged.withColumn("stretch", bucket)
    keys = ["conv_id", "stretch"]
    slice_counts = (
        bucketed.where("is_long")
        .groupBy(*keys)
        .agg(ceil(count("*") / part_turns).alias("slices"))
    )
    sliced = skew_join(
        bucketed, spool(slice_counts.where("slices > 1")), keys, "left", null_safe=True
    )
    subkey = struct(
        "turn", "rank", floor(col("tie") / 2.0**63 * col("slices")).alias("slice")
    )
    return sliced.withColumn(
        "key", struct(*keys, when(col("slices") > 1, subkey).alias("within"))
    )


def _plan_routes(turns: DataFrame, repair: RoleRepair, chain_length: int) -> DataFrame:
    """Return the index, ``entry`` and ``exit`` states and last-part flag (``closes``) of each long-conversation part."""

    def compute_transitions(roles: pa.Array, closes: pa.Array) -> pa.Array:
        parts = zip(roles.to_pylist(), closes.to_pylist(), strict=True)
        return pa.array(
            [
                _ways(partial(repair.repairs, part_roles, closes=is_last))
                for part_roles, is_last in parts
            ],
            _TRANSITIONS_TYPE,
        )

    parts = turns.groupBy("key").agg(_collect_sorted_turns()["role"].alias("roles"))
    indexed = (
        SortedRows(parts, ["key"])
        .numbered("place")
        .withColumn("chat", struct("key.conv_id"))
    )
    bounds = indexed.groupBy("chat").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    numbered = skew_join(indexed, bounds, ["chat"]).selectExpr(
        "*", "place - first AS part", "place = last AS closes"
    )
    part_costs = spool(
        numbered.withColumn(
            "ways",
            arrow_udf(compute_transitions, from_arrow_type(_TRANSITIONS_TYPE))(
                "roles", "closes"
            ),
        )
    )
    return part_costs.join(
        _resolve_boundary_states(part_costs, chain_length), ["chat", "part"]
    ).select("key", "part", "entry", "exit", "closes")


def _resolve_boundary_states(parts: DataFrame, chain_length: int) -> DataFrame:
    """Return the ``entry`` and ``exit`` states of each part on its conversation's minimum-cost path.

    Parts are grouped into chains of at most ``chain_length``. If a conversation has several chains, they are resolved
    recursively by treating each chain as a single part.
    """

    def compute_transitions(chains: pa.Array) -> pa.Array:
        return pa.array(
            [_ways(partial(_find_chain_paths, chain.as_py())) for chain in chains],
            _TRANSITIONS_TYPE,
        )

    def find_routes(chains: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        rows = zip(chains, entries.to_pylist(), exits.to_pylist(), strict=True)
        state_paths = (
            [*_find_chain_paths(chain.as_py(), start)[end].choices, end]
            for chain, start, end in rows
        )
        return pa.array([list(pairwise(states)) for states in state_paths], _ROUTE_TYPE)

    sorted_transitions = sort_array(collect_list(struct("part", "ways")))["ways"].alias(
        "chain"
    )
    chains = (
        parts.groupBy("chat", expr(f"part DIV {chain_length}"))
        .agg(sorted_transitions)
        .toDF("chat", "part", "chain")
    )
    if parts.where(col("part") >= chain_length).isEmpty():
        chains = chains.withColumns({"entry": lit(START), "exit": lit(ASSISTANT)})
    else:
        chains = spool(
            chains.withColumn(
                "ways",
                arrow_udf(compute_transitions, from_arrow_type(_TRANSITIONS_TYPE))(
                    "chain"
                ),
            )
        )
        chains = chains.join(
            _resolve_boundary_states(chains, chain_length), ["chat", "part"]
        )
    routes = chains.withColumn(
        "route",
        arrow_udf(find_routes, from_arrow_type(_ROUTE_TYPE))("chain", "entry", "exit"),
    )
    part_states = routes.select(
        "chat", "part", posexplode("route").alias("link", "states")
    )
    return part_states.selectExpr(
        "chat", f"part * {chain_length} + link AS part", "states.*"
    )


def _ways(find_paths: Callable[[str], dict[str, Move]]) -> list[tuple[str, str, int]]:
    """Return ``(entry, exit, minimum cost)`` for every entry state and each exit state reachable from it."""
    return [
        (entry, path.state, path.cost)
        for entry in STATES
        for path in find_paths(entry).values()
    ]


def _find_chain_paths(chain: list[list[dict]], entry: str) -> dict[str, Move]:
    """Find the minimum-cost paths through a chain of parts. A path's ``choices`` are the entry states of the parts."""

    def group_by_entry(transitions: list[dict]) -> dict[str, list[Move]]:
        by_entry: dict[str, list[Move]] = {}
        for edge in transitions:
            by_entry.setdefault(edge["entry"], []).append(
                Move(edge["exit"], edge["cost"], (edge["entry"],))
            )
        return by_entry

    return find_min_cost_paths(entry, map(group_by_entry, chain))


def _render_parts(
    batches: Iterator[pa.RecordBatch], repair: RoleRepair, template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rendered = [
                _render(part, repair, template)
                for part in batch.slice(start, 256).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA)


def _render(part: dict, repair: RoleRepair, template: ChatTemplate) -> dict:
    """Repair and render one part.

    A turn's closing marker is deferred until the next turn or the end of the conversation, because the next part may
    still merge text into the turn.
    """
    _, cost, edits = repair.repairs(part["roles"], part["entry"], part["closes"])[
        part["exit"]
    ]
    segments: list[tuple[str, str | None]] = []
    last_role = part["entry"]
    texts = iter(part["texts"])
    for action, role in edits:
        text = "" if action == INSERT else next(texts)
        for marker, escaped in template.escapes:
            text = text.replace(marker, escaped)
        if action == MERGE:
            segments.append((template.joiner + text, role))
        else:
            segments += [
                (template.closing * (last_role != START), last_role),
                (template.opening.format(role=role), None),
            ]
            segments.append((text, role))
        last_role = role
    segments.append((template.closing * part["closes"], last_role))

    spans, end = [], 0
    for segment, segment_role in segments:
        start, end = end, end + len(segment)
        if segment_role == ASSISTANT and segment:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
    action_counts = Counter(edit.action for edit in edits)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(segment for segment, _ in segments),
        "roles": [edit.role for edit in edits if edit.action != MERGE],
        "assistant_spans": spans,
        "n_turns": len(part["roles"]),
        "n_merged": action_counts[MERGE],
        "n_relabelled": action_counts[RELABEL],
        "n_inserted": action_counts[INSERT],
        "repair_cost": cost,
    }
