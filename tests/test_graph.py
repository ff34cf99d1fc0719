"""Test graph algorithms on topologies missing from the sample data: long chains, cycles and hubs."""

from random import Random

import pytest

from shelfwise.operators import graph
from tests.support import create_df, rows

EDGE_SCHEMA = "src long, dst long"


def random_ids(count: int) -> list[int]:
    return Random(5).sample(range(-count, count), count)


def test_connected_components_handles_long_chains(spark):
    ids = random_ids(900)
    chain = ids[:600]
    star = ids[600:897]
    pair = ids[897:899]
    singleton = ids[899:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        (singleton[0], singleton[0]),
    ]
    labels_df = graph.connected_components(
        create_df(spark, "node long", zip(ids)), create_df(spark, EDGE_SCHEMA, edges)
    )
    components = {}
    for node, label in rows(labels_df):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == sorted(
        map(sorted, [chain, star, pair, singleton])
    )


@pytest.mark.parametrize(
    ("length", "max_shortcuts"), [(graph.STRIDE + 1, 10**6), (140, 10**6), (30, 300)]
)
def test_shortest_paths_cover_entire_chain(spark, monkeypatch, length, max_shortcuts):
    monkeypatch.setattr(graph, "DEEP_STRIDES", 1)
    monkeypatch.setattr(graph, "SHORTCUTS_PER_ARC", 0)
    monkeypatch.setattr(graph, "FREE_SHORTCUTS", max_shortcuts)
    chain = random_ids(length)
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [*zip(chain[1:], chain), *zip(chain, chain[1:]), (chain[0], 10**6)],
    )
    paths_df = graph.find_shortest_paths_to(
        create_df(spark, "node long", [chain[:1]]), edges_df
    )
    assert rows(paths_df) == sorted(zip(chain, range(length), [None, *chain]))


def test_shortcut_edges_are_added_after_dense_subgraph_is_visited(spark, monkeypatch):
    monkeypatch.setattr(graph, "DEEP_STRIDES", 1)
    monkeypatch.setattr(graph, "FREE_SHORTCUTS", 0)
    edge_counts = []
    double_paths = graph._twice_as_far
    monkeypatch.setattr(
        graph,
        "_twice_as_far",
        lambda edges_df: edge_counts.append(edges_df.count()) or double_paths(edges_df),
    )
    hub_edges = [edge for leaf in range(100, 300) for edge in ((7, leaf), (leaf, 7))]
    paths_df = graph.find_shortest_paths_to(
        create_df(spark, "node long", [(0,)]),
        create_df(spark, EDGE_SCHEMA, hub_edges + [(n + 1, n) for n in range(18)]),
    )
    assert rows(paths_df.filter("node IN (18, 100)")) == [(18, 18, 17), (100, 8, 7)]
    assert len(edge_counts) == 1 and edge_counts[0] < 20


def test_pointer_chains_resolve_to_root_unless_cyclic(spark):
    chain = [(n, n - 1 if n else None, str(n)) for n in range(70)]
    cyclic = [
        (100, 101, "a"),
        (101, 102, "b"),
        (102, 100, "c"),
        (103, 100, "tail"),
        (104, 104, "loop"),
    ]
    resolved_df = graph.resolve_pointer_chains(
        create_df(spark, "node long, next long, name string", chain + cyclic), "/"
    )
    expected = [(n, 0, n, "/".join(map(str, range(n + 1)))) for n in range(70)]
    assert rows(resolved_df) == expected + [
        (n, None, None, None) for n in range(100, 105)
    ]


def test_transitive_closure_of_cycle_has_shortest_distances(spark):
    size = 19
    closure_df = graph.transitive_closure(
        create_df(spark, EDGE_SCHEMA, [(n, (n + 1) % size) for n in range(size)])
    )
    assert rows(closure_df) == [
        (src, dst, (dst - src) % size)
        for src in range(size)
        for dst in range(size)
        if src != dst
    ]


RNG = Random(3)
GRAPHS = {
    "with dead ends": (
        range(40),
        sorted({(RNG.randrange(25), RNG.randrange(35)) for _ in range(90)}),
    ),
    "a ring": (range(5), [(n, (n + 1) % 5) for n in range(5)]),
    "without dead ends": ([1, 2, 3], [(1, 2), (2, 1), (3, 1)]),
    "without links": ([1, 2], []),
    "extreme ids": ([-(2**63), 0, 2**63 - 1], [(-(2**63), 2**63 - 1), (0, -(2**63))]),
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_pagerank_matches_power_iteration(spark, shape):
    nodes, edges = GRAPHS[shape]
    out_neighbors = {node: [dst for src, dst in edges if src == node] for node in nodes}
    scores = dict.fromkeys(nodes, 1.0)
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(nodes, 0.15)
        for node in nodes:
            for target in out_neighbors[node] or nodes:
                scores[target] += (
                    0.85 * previous_scores[node] / len(out_neighbors[node] or nodes)
                )
    ranks = rows(
        graph.pagerank(
            create_df(spark, "node long", zip(nodes)),
            create_df(spark, EDGE_SCHEMA, edges),
            7,
            0.85,
        )
    )
    assert len(ranks) == len(nodes) and dict(ranks) == pytest.approx(scores, rel=1e-12)
    assert (
        sum(dict(ranks).values()) == pytest.approx(len(nodes))
        and min(dict(ranks).values()) >= 0.15
    )


def test_label_propagation_supports_full_64_bit_id_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    nodes = [min_id, max_id - 1, max_id]
    edges = [(min_id, max_id), (max_id - 1, max_id)]
    labels_df = graph.propagate_labels(
        create_df(spark, "node long", zip(nodes)),
        create_df(spark, EDGE_SCHEMA, edges),
        1,
    )
    assert rows(labels_df) == [
        (min_id, min_id),
        (max_id - 1, max_id - 1),
        (max_id, min_id),
    ]
