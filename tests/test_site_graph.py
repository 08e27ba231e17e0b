"""Compare the graph algorithms with small in-memory reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from footfall.operators.graphs import connected_components, shortest_distances
from footfall.plans.site_graph import (
    compute_conversion_probabilities,
    compute_depth_from_home,
    compute_page_importance,
    detect_page_communities,
    build_transition_graph,
)
from footfall.sources.requests import read_hits
from tests.support import (
    assert_same_rows,
    make_df,
    split_sessions,
    read_table_rows,
    to_tuples,
)

TRANSITIONS_SCHEMA = "source string, target string, weight bigint"


@pytest.fixture(scope="module")
def moves(spark, mixed_dir):
    return build_transition_graph(read_hits(spark, mixed_dir))


@pytest.fixture(scope="module")
def weights(mixed_dir):
    sessions = split_sessions(read_table_rows(mixed_dir, "requests")).values()
    return Counter(
        edge
        for hits in sessions
        for edge in pairwise([*(hit["page"] for hit in hits), None])
    )


def test_page_importance_matches_exact_pagerank(moves, weights):
    index = {page: n for n, page in enumerate({source for source, _ in weights})}
    adjacency = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        if target not in (None, source):
            adjacency[index[target], index[source]] = weight
    out_weights = adjacency.sum(axis=0)
    pagerank = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / np.maximum(out_weights, 1),
        np.ones(len(index)),
    )

    actual = sorted(
        to_tuples(compute_page_importance(moves)), key=lambda row: index[row[0]]
    )
    assert [row[1] for row in actual] == out_weights.tolist()
    assert [row[2] for row in actual] == pytest.approx(
        pagerank / pagerank.sum(), rel=1e-3
    )


def test_depth_from_home_matches_breadth_first_search(moves, weights):
    pages = {source for source, _ in weights}
    visited = {
        page: (0, None) for page in pages if re.fullmatch(r"(https?://[^/]+)?/", page)
    }
    frontier, depth = set(visited), 0
    while frontier:
        depth += 1
        edges = [
            (source, target)
            for source, target in weights
            if source in frontier and target in pages - set(visited)
        ]
        frontier = {target for _, target in edges}
        visited |= {
            target: (depth, source) for source, target in sorted(edges, reverse=True)
        }
    assert_same_rows(
        compute_depth_from_home(moves),
        [(page, *visited.get(page, (None, None))) for page in pages],
    )


def test_conversion_probabilities_match_ten_step_markov_chain(moves, weights):
    hit_counts = Counter()
    for (source, _), weight in weights.items():
        hit_counts[source] += weight
    probs = goal_probs = {
        page: 1.0 for page in hit_counts if page.endswith("/checkout/thanks")
    }
    for _ in range(10):
        next_probs = defaultdict(float)
        for (source, target), weight in weights.items():
            next_probs[source] += weight * probs.get(target, 0.0) / hit_counts[source]
        probs = next_probs | goal_probs
    assert_same_rows(
        compute_conversion_probabilities(moves),
        [(page, hit_counts[page], probs[page]) for page in hit_counts],
    )


def test_shortest_distances_handle_long_chains_and_unreachable_cycles(spark):
    edges = [
        *pairwise(range(200)),
        (100, 20),
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 150),
    ]
    nodes_df = make_df(
        spark, [(node, node == 0) for node in range(203)], "node int, is_root boolean"
    )
    distances_df = shortest_distances(
        nodes_df, make_df(spark, edges, "source int, target int")
    )
    assert_same_rows(
        distances_df, [(node, node if node < 200 else None) for node in range(203)]
    )


def test_connected_components_handle_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
    ]
    members = defaultdict(list)
    for node, component in sorted(
        to_tuples(connected_components(make_df(spark, edges, "source int, target int")))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(150)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_community_detection_recovers_synthetic_communities(spark):
    rng = random.Random(3)
    groups = [[f"/s{group}/{n}" for n in range(12)] for group in range(4)]
    intra_edges = [
        (a, b, 3)
        for group in groups
        for a, b in combinations(group, 2)
        if rng.random() < 0.7
    ]
    inter_edges = [
        (rng.choice(a), rng.choice(b), 1) for a, b in combinations(groups, 2)
    ]
    exit_edges = [(page, None, 1) for group in (*groups, ["/alone"]) for page in group]
    actual = detect_page_communities(
        make_df(spark, intra_edges + inter_edges + exit_edges, TRANSITIONS_SCHEMA)
    ).collect()
    assert len(actual) == len(exit_edges)
    assert (
        len({(row.section, row.community) for row in actual})
        == len({row.community for row in actual})
        == 5
    )
