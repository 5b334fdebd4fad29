"""In-memory graph algorithms that run inside a single task, on a partition of bounded size."""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in the connected component of each node 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def component_roots(links: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the smallest node in its component, so task retries are deterministic."""
    codes, nodes = pd.factorize(
        pd.concat([links["node"], links["neighbour"]]), sort=True
    )
    roots = find_component_roots(*np.split(codes, 2), len(nodes))
    return pd.DataFrame({"node": nodes, "parent": nodes[roots]})


def _make_propagation_step(
    sources: np.ndarray, targets: np.ndarray, num_labels: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that propagates integer-encoded (vertex, label) pairs along the edges."""
    order = np.argsort(sources)
    sources, targets = sources[order], targets[order]

    def propagate(frontier: np.ndarray) -> np.ndarray:
        vertex_codes, label_codes = np.divmod(frontier, num_labels)
        end_offsets = np.searchsorted(sources, vertex_codes, "right")
        out_degrees = end_offsets - np.searchsorted(sources, vertex_codes, "left")
        edge_indices = np.arange(out_degrees.sum()) + np.repeat(
            end_offsets - out_degrees.cumsum(), out_degrees
        )
        return pd.unique(
            targets[edge_indices] * num_labels + np.repeat(label_codes, out_degrees)
        )

    return propagate


def nearest_holders(facts: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source breadth-first search for all labels at once.

    Each input row is either a membership (``node`` is in ``group``) or a seed distance (``node`` is
    at most ``hops`` away from ``label``).
    """
    node_codes, nodes = pd.factorize(facts["node"])
    label_codes, labels = pd.factorize(facts["label"])
    group_codes, _ = pd.factorize(facts["group"])
    is_member = group_codes >= 0
    propagate_to_groups = _make_propagation_step(
        node_codes[is_member], group_codes[is_member], len(labels)
    )
    propagate_to_nodes = _make_propagation_step(
        group_codes[is_member], node_codes[is_member], len(labels)
    )

    seeds = node_codes[~is_member] * len(labels) + label_codes[~is_member]
    seed_hops = facts["hops"].to_numpy()[~is_member]
    levels = [seeds[seed_hops == 0]]
    while len(levels[-1]) or len(seeds):
        is_unvisited = ~np.isin(seeds, levels[-1])
        seeds = seeds[is_unvisited]
        seed_hops = seed_hops[is_unvisited]
        reached = np.append(
            propagate_to_nodes(propagate_to_groups(levels[-1])),
            seeds[seed_hops == len(levels)],
        )
        # The graph is undirected, so a hop can only revisit nodes from the last two levels.
        visited = np.concatenate(levels[-2:])
        levels.append(np.setdiff1d(pd.unique(reached), visited, assume_unique=True))

    node_indices, label_indices = np.divmod(np.concatenate(levels), len(labels))
    hops = np.repeat(
        np.arange(len(levels), dtype="int32"), [len(level) for level in levels]
    )
    return pd.DataFrame(
        {"node": nodes[node_indices], "label": labels[label_indices], "hops": hops}
    )
