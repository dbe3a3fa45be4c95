"""Graph algorithms that run in Python inside a single task, each on a subgraph of bounded size.

The module is pickled by value, so executors need NumPy and pandas but not this package.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Relation types between the subject and object of a cut_clusters input row.
LINKED_TO, BORN_ON, APART_FROM = _FACTS = range(3)


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node of the edges ``node_1``-``node_2`` with the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        edges[["node_1", "node_2"]].to_numpy().ravel(), return_inverse=True
    )
    src, dst = endpoints[0::2], endpoints[1::2]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return pd.DataFrame({"node": nodes, "leader": nodes[parent]})


def walk_groups(members: pd.DataFrame, adjacent: pd.DataFrame) -> pd.DataFrame:
    """Run a breadth-first search from the frontier; see :func:`twinsift.plans.traversal.compute_hops_from_roots`."""
    groups_by_node = defaultdict(list)
    nodes_by_group = defaultdict(list)
    adjacency = defaultdict(list)
    for node, group in zip(
        members["node"].tolist(), members["group"].tolist(), strict=True
    ):
        groups_by_node[node].append(group)
        nodes_by_group[group].append(node)
    for group, neighbour in zip(
        adjacent["group"].tolist(), adjacent["other"].tolist(), strict=True
    ):
        adjacency[group].append(neighbour)

    seeds = members[members["is_frontier"]]
    root_by_node = dict(
        zip(seeds["node"].tolist(), seeds["root"].tolist(), strict=True)
    )
    frontier, hops, paths = list(root_by_node), 0, []
    while frontier:
        next_frontier, hops = [], hops + 1
        # Visit nodes in ascending order and consume each group once, so the smallest node becomes the parent.
        for parent in sorted(frontier):
            neighbours = (
                neighbour
                for group in groups_by_node[parent]
                for neighbour in adjacency.pop(group, ())
            )
            for node in (
                node
                for neighbour in neighbours
                for node in nodes_by_group.pop(neighbour, ())
                if node not in root_by_node
            ):
                root_by_node[node] = root_by_node[parent]
                paths.append((node, root_by_node[parent], hops, parent))
                next_frontier.append(node)
        frontier = next_frontier
    return pd.DataFrame(paths, columns=["node", "root", "hops", "via"], dtype="int64")


def cut_clusters(facts: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the smallest node in its subcluster; see :mod:`twinsift.operators.splitting`."""
    sorted_facts = facts.sort_values("cluster_id")[
        ["cluster_id", "fact", "subject", "object", "weight"]
    ].to_numpy()
    uncut_edges = []
    for cluster in np.split(
        sorted_facts, np.flatnonzero(sorted_facts[1:, 0] != sorted_facts[:-1, 0]) + 1
    ):
        edges, birth_dates, constraints = (
            cluster[cluster[:, 1] == fact, 2:] for fact in _FACTS
        )
        nodes = np.unique(edges[:, :2])
        adjacency = _build_matrix(edges, nodes, nodes)
        constraint_matrix = _build_matrix(constraints, nodes, nodes)
        is_linked = adjacency > 0
        date_matrix = _build_matrix(birth_dates, nodes, np.unique(birth_dates[:, 1]))
        same_date = date_matrix @ date_matrix.T > 0
        cannot_link = (
            np.outer(date_matrix.any(1), date_matrix.any(1)) & ~same_date
        ) | (constraint_matrix + constraint_matrix.T > 0)
        # A small extra weight breaks ties between equal cuts in favour of keeping matching birth dates together.
        weights = (
            adjacency * (1 + same_date / adjacency.sum()) * (1 - np.eye(len(nodes)))
        )
        labels = cut_cluster(weights, cannot_link)
        uncut_edges.append(
            nodes[np.argwhere(np.triu(is_linked & (labels[:, None] == labels)))]
        )
    return label_components(
        pd.DataFrame(np.concatenate(uncut_edges), columns=["node_1", "node_2"])
    )


def _build_matrix(
    entries: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(rows), len(columns)))
    matrix[
        np.searchsorted(rows, entries[:, 0]), np.searchsorted(columns, entries[:, 1])
    ] = entries[:, 2]
    return matrix


def cut_cluster(weights: np.ndarray, cannot_link: np.ndarray) -> np.ndarray:
    """Assign nodes to subclusters that satisfy the ``cannot_link`` constraints while keeping the cut weight low.

    Subclusters are merged greedily while the constraints allow it (Keuper et al., 2015). The boundary
    between each adjacent pair is then refined with a minimum cut (Boykov, Veksler and Zabih, 2001).
    """
    labels = np.arange(len(weights))
    # Penalize merges that force other cuts: each node loses its edges to the other's cannot-link nodes.
    affinity = weights / (
        1 + (weights @ cannot_link + cannot_link @ weights) / len(weights)
    )
    merge_scores = np.where(
        cannot_link | np.eye(len(weights), dtype=bool), -np.inf, affinity
    )
    while merge_scores.max() > 0:
        target, merged = np.unravel_index(merge_scores.argmax(), merge_scores.shape)
        merge_scores[target] = merge_scores[:, target] = (
            merge_scores[target] + merge_scores[merged]
        )
        merge_scores[merged] = merge_scores[:, merged] = -np.inf
        labels[labels == merged] = target

    adjacent_labels = np.unique(
        np.sort(labels[np.argwhere((weights > 0) & (labels[:, None] < labels))]), axis=0
    )
    for source_label, sink_label in adjacent_labels:
        nodes = np.flatnonzero((labels == source_label) | (labels == sink_label))
        is_constrained = cannot_link[np.ix_(nodes, nodes)].any(axis=1)
        if not is_constrained.all():
            # Constrained nodes cannot change subcluster, so contract them into a single source and a single sink.
            source = is_constrained & (labels[nodes] == source_label)
            sink = is_constrained & (labels[nodes] == sink_label)
            contraction = np.vstack([source, sink, np.eye(len(nodes))[~is_constrained]])
            on_source_side = _min_cut_source_side(
                contraction @ weights[np.ix_(nodes, nodes)] @ contraction.T
            )[2:]
            labels[nodes[~is_constrained]] = np.where(
                on_source_side, source_label, sink_label
            )
    return labels


def _min_cut_source_side(capacity: np.ndarray) -> np.ndarray:
    """Return the source-side mask of a minimum cut between nodes 0 (source) and 1 (sink), using Edmonds-Karp."""
    while True:
        parent = np.full(len(capacity), -1)
        frontier = np.array([0])
        parent[0] = 0
        while len(frontier) and parent[1] < 0:
            residual_edges = (capacity[frontier] > 1e-12) & (parent < 0)
            reached = np.flatnonzero(residual_edges.any(axis=0))
            parent[reached], frontier = (
                frontier[residual_edges.argmax(axis=0)[reached]],
                reached,
            )
        if parent[1] < 0:
            return parent >= 0
        path = [1]
        while path[-1]:
            path.append(parent[path[-1]])
        flow = capacity[path[1:], path[:-1]].min()
        capacity[path[1:], path[:-1]] -= flow
        capacity[path[:-1], path[1:]] += flow


cloudpickle.register_pickle_by_value(sys.modules[__name__])
