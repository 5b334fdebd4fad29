import random
from unittest.mock import Mock

import pytest

from serialis.operators import networks
from serialis.operators.networks import connected_components, compute_label_distances
from tests.support import to_multiset, make_df


def compute_hop_distances(start_nodes, groups):
    hops, frontier = {}, set(start_nodes) & {node for group in groups for node in group}
    for level in range(len(groups) + 1):
        hops |= dict.fromkeys(frontier, level)
        frontier = {
            node for group in groups if frontier & set(group) for node in group
        } - set(hops)
    return hops


def make_chain_edges(prefix, length):
    return [[f"{prefix}{i:03d}", f"{prefix}{i + 1:03d}"] for i in range(length)]


def make_groups_df(spark, groups):
    return make_df(spark, "nodes array<string>", [(group,) for group in groups])


@pytest.mark.parametrize("most_links_per_task", [0, 20, 10_000])
def test_connected_components_match_reference_bfs(spark, most_links_per_task):
    rng = random.Random(1)
    random_edges = [[f"r{rng.randrange(150)}" for _ in range(2)] for _ in range(70)]
    star_edges = [["hub", f"leaf{i}"] for i in range(50)]
    groups = [
        *make_chain_edges("c", 60),
        *random_edges,
        *star_edges,
        ["alone"],
        ["x", "y", "z"],
        [],
    ]

    components = {}
    for node, component in connected_components(
        make_groups_df(spark, groups), most_links_per_task
    ).collect():
        components.setdefault(component, []).append(node)
    expected = {
        tuple(sorted(compute_hop_distances(group, groups))) for group in groups if group
    }
    assert to_multiset(map(sorted, components.values())) == to_multiset(expected)
    assert all(component_id == min(nodes) for component_id, nodes in components.items())


@pytest.mark.parametrize("most_links_per_task", [2, 10_000])
def test_label_distances_match_reference_bfs(spark, most_links_per_task, monkeypatch):
    monkeypatch.setattr(networks, "STEPS_PER_TASK", 10)
    ring = [*make_chain_edges("c", 6), ["c006", "c000"], ["c003", "p", "q"]]
    groups = [*ring, ["a", "b"], ["alone"], ["no", "labels"]]
    nodes_by_label = {
        "one": ["c000", "a", "outsider"],
        "two": ["c001", "q", "q", "alone"],
    }
    label_rows = [
        (node, label) for label, nodes in nodes_by_label.items() for node in nodes
    ]

    labels_df = make_df(spark, "node string, label string", label_rows)
    distances_df = compute_label_distances(
        make_groups_df(spark, groups), labels_df, most_links_per_task
    )
    assert to_multiset(distances_df) == to_multiset(
        (node, label, hops)
        for label, nodes in nodes_by_label.items()
        for node, hops in compute_hop_distances(nodes, groups).items()
    )


def test_chain_exceeding_task_limit_needs_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    search_spy = Mock(wraps=networks._search_shares)
    monkeypatch.setattr(networks, "_search_shares", search_spy)
    labels_df = make_df(spark, "node string, label string", [("c000", "one")])
    distances_df = compute_label_distances(
        make_groups_df(spark, make_chain_edges("c", 40)),
        labels_df,
        most_links_per_task=30,
    )
    assert to_multiset(distances_df) == to_multiset(
        (f"c{hops:03d}", "one", hops) for hops in range(41)
    )
    assert search_spy.call_count <= 10
