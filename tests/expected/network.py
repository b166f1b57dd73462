"""Reference implementation of the membership graph that computes each metric by definition using dense matrices."""

import itertools
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, cached_property

import numpy as np
import pytest

from tests.support import assert_same_rows, load_rows, to_tuples

ORGANISATION, MEMBER = "organisation", "member"


class ReferenceNetwork:
    def __init__(self, pairs):
        self.edges = {
            (org, member)
            for org, member in pairs
            if org is not None and member not in (None, "None")
        }
        self.neighbours = defaultdict(set)
        self.linked = defaultdict(set)
        for organisation, member in self.edges:
            self.neighbours[ORGANISATION, organisation].add((MEMBER, member))
            self.neighbours[MEMBER, member].add((ORGANISATION, organisation))
        for organisation, member in self.edges:
            for _, other in self.neighbours[MEMBER, member] - {
                (ORGANISATION, organisation)
            }:
                self.linked[organisation].add(other)
        self.components = self._components()
        self.main = sorted(max(self.components.values(), key=len, default=[]))

    def _components(self):
        components, visited = {}, set()
        for start in sorted(
            node for node in self.neighbours if node[0] == ORGANISATION
        ):
            frontier = {start} - visited
            while frontier:
                components.setdefault(start[1], set()).update(frontier)
                visited |= frontier
                frontier = (
                    set().union(*(self.neighbours[node] for node in frontier)) - visited
                )
        return components

    def edge_count(self, nodes):
        return sum(len(self.neighbours[node]) for node in nodes) // 2

    @cached_property
    def adjacency(self):
        return np.array(
            [
                [other in self.neighbours[node] for other in self.main]
                for node in self.main
            ],
            float,
        )

    @cached_property
    def hops_and_paths(self):
        """All-pairs distances and shortest-path counts, found by counting the minimum-length walks between nodes."""
        size = len(self.main)
        hops = np.zeros((size, size), np.int16)
        path_counts = np.eye(size)
        walks = np.eye(size)
        for length in itertools.count(1):
            if path_counts.all():
                return hops, path_counts
            walks = np.where(path_counts == 0, walks @ self.adjacency, 0)
            hops[walks > 0] = length
            path_counts += walks

    @cached_property
    def scores(self):
        (hops, path_counts), size = self.hops_and_paths, len(self.main)
        degrees = self.adjacency.sum(axis=1)
        betweenness = np.zeros(size)
        for node in np.flatnonzero(degrees > 1):
            node_paths = path_counts[node] * (np.arange(size) != node)
            betweenness[node] = (
                node_paths
                @ ((hops[node][:, None] + hops[node] == hops) / path_counts)
                @ node_paths
            )
        measures = {
            "degree": degrees / (size - 1),
            "closeness": (size - 1) / hops.sum(axis=1),
            "betweenness": betweenness / max((size - 1) * (size - 2), 1),
            "eigenvector": np.abs(np.linalg.eigh(self.adjacency)[1][:, -1]),
        }
        return {
            name: dict(zip(self.main, values.tolist()))
            for name, values in measures.items()
        }

    @cached_property
    def distance_sums(self):
        return dict(zip(self.main, self.hops_and_paths[0].sum(axis=1).tolist()))

    @cached_property
    def organisation_hops(self):
        org_indices = [
            (name, index)
            for index, (kind, name) in enumerate(self.main)
            if kind == ORGANISATION
        ]
        return {
            (a, b): int(self.hops_and_paths[0][i, j])
            for (a, i), (b, j) in itertools.combinations(org_indices, 2)
        }

    def assert_shortest(self, source, target, path):
        assert (path[0], path[-1], len(path)) == (
            source,
            target,
            self.organisation_hops[source, target] + 1,
        )
        assert {
            *zip(path[0::2], path[1::2]),
            *zip(path[2::2], path[1::2]),
        } <= self.edges

    @cached_property
    def cliques(self):
        maximal_cliques = []
        stack = [((name,), neighbours) for name, neighbours in self.linked.items()]
        while stack:
            clique, candidates = stack.pop()
            if not candidates:
                maximal_cliques.append(clique)
            stack += [
                ((*clique, name), candidates & self.linked[name])
                for name in candidates
                if name > clique[-1]
            ]
        return maximal_cliques

    @cached_property
    def core_numbers(self):
        core_numbers, remaining, k = {}, set(self.linked), 0
        while remaining:
            low_degree_nodes = {
                name for name in remaining if len(self.linked[name] & remaining) <= k
            }
            core_numbers |= dict.fromkeys(low_degree_nodes, k)
            remaining -= low_degree_nodes
            k += not low_degree_nodes
        return core_numbers

    def core(self, k=None):
        k = k or max(self.core_numbers.values(), default=0)
        return {
            name for name, core_number in self.core_numbers.items() if core_number >= k
        }

    def links_among(self, names):
        return [(a, b) for a in names for b in self.linked[a] & names if a < b]


@cache
def network_of(folder):
    return ReferenceNetwork(
        (row[ORGANISATION], row[MEMBER]) for row in load_rows(folder, "memberships")
    )


def _estimates_and_truth(result, folder, measure):
    expected = network_of(folder).scores[measure]
    actual = {(kind, name): score for kind, name, score in to_tuples(result)}
    assert actual.keys() == expected.keys() and len(actual) == result.num_rows
    return np.array([actual[node] for node in expected]), np.array(
        list(expected.values())
    )


def check_connected_components(result, folder):
    network = network_of(folder)
    expected = []
    for name, nodes in network.components.items():
        component_fields = (
            name,
            len(nodes),
            network.edge_count(nodes),
            network.main[0] in nodes,
        )
        expected += [(*node, *component_fields) for node in nodes]
    assert_same_rows(result, expected)


def check_component_sizes(result, folder):
    network = network_of(folder)
    sizes = [
        (name, len(nodes), network.edge_count(nodes))
        for name, nodes in network.components.items()
    ]
    assert_same_rows(result, sizes)


def check_degree_centrality(result, folder):
    network = network_of(folder)
    degrees = {node: len(network.neighbours[node]) for node in network.main}
    assert_same_rows(
        result,
        [
            (*node, degree, degree / (len(degrees) - 1))
            for node, degree in degrees.items()
        ],
    )


def check_closeness_centrality(result, folder):
    sums = network_of(folder).distance_sums
    assert_same_rows(
        result,
        [(*node, total, (len(sums) - 1) / total) for node, total in sums.items()],
    )


def check_closeness_approx(result, folder):
    actual, expected = _estimates_and_truth(result, folder, "closeness")
    relative_errors = np.abs(actual / expected - 1)
    assert relative_errors.max() <= 0.1 and (relative_errors <= 0.05).mean() >= 0.99


def check_betweenness_centrality(result, folder):
    np.testing.assert_allclose(
        *_estimates_and_truth(result, folder, "betweenness"), rtol=1e-9
    )


def check_betweenness_approx(result, folder):
    actual, expected = _estimates_and_truth(result, folder, "betweenness")
    assert np.abs(actual - expected).max() <= 0.02
    assert actual.sum() == pytest.approx(expected.sum(), rel=0.05)
    assert actual.min() >= 0 and not actual[expected == 0].any()


def check_eigenvector_centrality(result, folder):
    actual, expected = _estimates_and_truth(result, folder, "eigenvector")
    assert np.linalg.norm(actual - expected) < 1e-4
    assert np.linalg.norm(actual) == pytest.approx(1, abs=1e-9)


def check_top_central_nodes(result, folder):
    tolerances = {
        "degree": (0, 1e-12),
        "closeness": (0.05, 0),
        "betweenness": (0, 0.02),
        "eigenvector": (0, 0.001),
    }
    for measure, expected in network_of(folder).scores.items():
        rel_tol, abs_tol = tolerances[measure]
        top_rows = sorted(row[1:] for row in to_tuples(result) if row[0] == measure)
        assert [rank for rank, *_ in top_rows] == list(
            range(1, min(15, len(expected)) + 1)
        )
        assert top_rows == sorted(top_rows, key=lambda row: (-row[3], row[1], row[2]))
        scores = {(kind, name): score for _, kind, name, score in top_rows}
        assert scores == pytest.approx(
            {node: expected[node] for node in scores}, rel=rel_tol, abs=abs_tol
        )
        max_omitted_score = max(
            (score for node, score in expected.items() if node not in scores), default=0
        )
        assert max_omitted_score <= top_rows[-1][3] * (1 + rel_tol) + abs_tol


def check_centrality_histogram(result, folder):
    network, expected = network_of(folder), []
    num_other_nodes = len(network.main) - 1
    measures = {
        "degree": [
            Fraction(len(network.neighbours[node]), num_other_nodes)
            for node in network.main
        ],
        "closeness": [
            Fraction(num_other_nodes, total) for total in network.distance_sums.values()
        ],
    }
    for measure, scores in measures.items():
        min_score, mean = min(scores), np.mean(scores, dtype=float)
        bins = Counter(int((score - min_score) * 100) for score in scores)
        expected += [
            (measure, bin_id, float(min_score) + bin_id / 100, count, mean)
            for bin_id, count in bins.items()
        ]
    assert_same_rows(result, expected)


def check_betweenness_histogram(result, folder):
    exact_scores = np.array(list(network_of(folder).scores["betweenness"].values()))
    bins = sorted(to_tuples(result))
    assert sum(count for *_, count in bins) == len(exact_scores)
    for (*_, upper_edge, _), cumulative_count in zip(
        bins, itertools.accumulate(count for *_, count in bins)
    ):
        assert (
            (exact_scores < upper_edge - 0.02).sum()
            <= cumulative_count
            <= (exact_scores <= upper_edge + 0.02).sum()
        )


def check_organisation_shortest_paths(result, folder):
    network = network_of(folder)
    rows = to_tuples(result)
    expected = [
        (*pair, hops, hops + 1) for pair, hops in network.organisation_hops.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for source, target, _, _, path in rows:
        network.assert_shortest(source, target, path)


def check_path_length_distribution(result, folder):
    counts = Counter(network_of(folder).organisation_hops.values())
    assert_same_rows(
        result, [(hops + 1, hops, num_pairs) for hops, num_pairs in counts.items()]
    )


def check_extreme_paths(result, folder):
    network = network_of(folder)
    rows = to_tuples(result)
    hops = network.organisation_hops
    pairs = (
        {"longest": max(hops, key=hops.get), "shortest": min(hops, key=hops.get)}
        if hops
        else {}
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [(name, *pair, hops[pair] + 1) for name, pair in pairs.items()],
    )
    for _, source, target, _, path in rows:
        network.assert_shortest(source, target, path)


def check_maximal_cliques(result, folder):
    assert_same_rows(
        result, [(clique, len(clique)) for clique in network_of(folder).cliques]
    )


def check_clique_summary(result, folder):
    cliques = network_of(folder).cliques
    sizes = Counter(map(len, cliques))
    examples = {len(clique): clique for clique in sorted(cliques, reverse=True)}
    totals = len(cliques), sum(len(clique) > 3 for clique in cliques)
    assert_same_rows(
        result,
        [
            (size, sizes[size], examples[size], size == max(sizes), *totals)
            for size in sizes
        ],
    )


def check_main_core(result, folder):
    network = network_of(folder)
    core = network.core()
    expected = [
        (name, len(network.linked[name]), k, name in core)
        for name, k in network.core_numbers.items()
    ]
    assert_same_rows(result, expected)


def check_main_core_links(result, folder):
    network = network_of(folder)
    assert_same_rows(result, network.links_among(network.core()))
