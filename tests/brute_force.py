"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

Edges = Iterable[tuple[Hashable, Hashable]]


def make_edge_case_graph(seed: int = 0, size: int = 60) -> list[tuple[int, int]]:
    """Return edges covering high in-degree and out-degree nodes, duplicates, self-loops, cycles,
    disconnected components and extreme ids."""
    rng = random.Random(seed)
    edges = [(rng.randrange(size), rng.randrange(size)) for _ in range(2 * size)]
    edges += [(page, 0) for page in range(0, size, 2)] + [
        (1, page) for page in range(0, size, 3)
    ]
    edges += [(a, b) for a in range(5, 11) for b in range(5, 11) if a < b]
    edges += [(2, 100), (100, 101), (101, 102), (102, 100)]
    edges += [(3, 200), (200, 201), (201, 200), (201, 202), (202, 203)]
    edges += [(300, 300), (-(2**63), 2**63 - 1), (-5, -6), (-6, -5)]
    return edges + [(400, 401)] * 30


def build_adjacency(edges: Edges) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return dict(adjacency)


def get_nodes(edges: Edges) -> set:
    return {node for edge in edges for node in edge}


def symmetrize_edges(edges: Edges) -> set[tuple]:
    return {
        pair for src, dst in edges if src != dst for pair in ((src, dst), (dst, src))
    }


def parse_dump_edges(lines: Iterable[str]) -> set[tuple[str, str]]:
    tokenized = (line.encode().split() for line in lines)
    return {
        (t[0].decode(), t[2].decode())
        for t in tokenized
        if len(t) > 2 and t[0][:1] != b"#"
    }


def pagerank(edges: Edges, iterations: int) -> dict[Hashable, float]:
    adjacency = build_adjacency(edges)
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for src in ranks.keys() & adjacency.keys():
            contributions.update(
                dict.fromkeys(adjacency[src], ranks[src] / len(adjacency[src]))
            )
        ranks = {node: 0.15 + 0.85 * total for node, total in contributions.items()}
    return ranks


def reference_pagerank(edges: Edges) -> dict[Hashable, float]:
    node_index = {node: i for i, node in enumerate(get_nodes(edges))}
    n_nodes = len(node_index)
    transitions = np.full((n_nodes, n_nodes), 1 / n_nodes)
    for src, targets in build_adjacency(edges).items():
        transitions[:, node_index[src]] = 0
        transitions[[node_index[dst] for dst in targets], node_index[src]] = 1 / len(
            targets
        )
    ranks = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions, np.full(n_nodes, 0.15 / n_nodes)
    )
    return dict(zip(node_index, ranks, strict=True))


def shortest_path_lengths(
    adjacency: dict[Hashable, set], source: Hashable
) -> dict[Hashable, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for target in adjacency.get(node, set()) - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def strongly_connected_components(edges: Edges) -> dict[Hashable, set]:
    adjacency = build_adjacency(edges)
    reachable = {
        node: shortest_path_lengths(adjacency, node) for node in get_nodes(edges)
    }
    return {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }


def core_numbers(edges: Edges) -> dict[Hashable, int]:
    neighbours = build_adjacency(symmetrize_edges(edges))
    cores, remaining, k = {}, set(neighbours), 0
    while remaining:
        min_degree_node = min(
            remaining, key=lambda node: len(neighbours[node] & remaining)
        )
        k = cores[min_degree_node] = max(
            k, len(neighbours[min_degree_node] & remaining)
        )
        remaining.remove(min_degree_node)
    return cores


def modularity(edges: Edges, community: dict) -> float:
    pairs = symmetrize_edges(edges)
    n_internal = sum(community[src] == community[dst] for src, dst in pairs)
    volumes = Counter(community[src] for src, _ in pairs)
    return n_internal / len(pairs) - sum(
        (volume / len(pairs)) ** 2 for volume in volumes.values()
    )
