"""Test communities, triangle counts and distances against single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from linkwalk import count_triangles, find_communities, modularity
from linkwalk.analysis import triangles
from linkwalk.runtime.session import TASK_ROWS, create_local_dataframe, scoped_settings
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows, collect_rows
from tests.samples import make_small_graph


def drop_zero_weight_edges(network):
    return plain.Network(
        network.nodes, {arc: weight for arc, weight in network.arcs.items() if weight}
    )


def reference_modularity(network, membership):
    volumes = Counter()
    total_weight = sum(network.arcs.values())
    for (src, _), weight in network.arcs.items():
        volumes[membership[src]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in network.arcs.items()
        if membership[src] == membership[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def test_recovers_planted_communities_regardless_of_partitioning(spark, request):
    rng = random.Random(1)
    pairs = combinations(range(120), 2)
    edges = [(a, b) for a, b in pairs if rng.random() < (0.02, 0.7)[a // 15 == b // 15]]
    ring_edges = [(200 + n, 200 + (n + 1) % 30, 20.0) for n in range(30)]
    graph = make_small_graph(
        spark, [*edges, *ring_edges, (0, 300, 0.0), (301, 301)], [302]
    )
    membership = as_dict(find_communities(graph))
    assert all(membership[n] == n - n % 15 for n in range(120)) and all(
        membership[n] == n for n in (300, 301, 302)
    )

    request.getfixturevalue("as_if_large")
    with scoped_settings(spark, {TASK_ROWS.key: 500}):
        assert as_dict(find_communities(graph)) == membership


def test_modularity_known_values_and_zero_weight_graph(spark):
    edges = [*combinations("abc", 2), *combinations("xyz", 2), ("c", "x")]
    barbell_graph = make_small_graph(spark, edges, directed=False)
    membership_df = create_local_dataframe(
        spark, [(v, v < "x") for v in "abcxyz"], "id string, side boolean"
    )
    assert modularity(barbell_graph, membership_df) == pytest.approx(6 / 7 - 1 / 2)
    assert modularity(barbell_graph, membership_df.withColumn("side", F.lit(True))) == 0
    zero_weight_graph = make_small_graph(spark, [("a", "b", 0.0)])
    assert modularity(zero_weight_graph, membership_df) is None
    assert_rows(find_communities(zero_weight_graph), [("a", "a", 1), ("b", "b", 1)])


def test_counts_hub_triangles_without_hub_adjacency_list(
    spark, as_if_large, monkeypatch
):
    adjacency_lists = []
    original = triangles.higher_neighbours

    def record_adjacency_lists(pairs_df):
        adjacency_lists.extend(collect_rows(original(pairs_df)))
        return original(pairs_df)

    monkeypatch.setattr(triangles, "higher_neighbours", record_adjacency_lists)
    wheel_edges = [
        *((-1, n) for n in range(500)),
        *((n, (n + 1) % 500, 0.0) for n in range(500)),
        (3, -1),
        (3, 3),
    ]
    counts_df = count_triangles(
        make_small_graph(
            spark, [*wheel_edges, *combinations(range(600, 606), 2)], [700]
        )
    )
    expected = [
        (-1, 500, 500, 2 / 499),
        (700, 0, 0, 0.0),
        *((n, 3, 2, 2 / 3) for n in range(500)),
    ]
    assert_rows(counts_df, [*expected, *((n, 5, 10, 1.0) for n in range(600, 606))])
    assert (
        -1 not in dict(adjacency_lists)
        and max(len(neighbours) for _, neighbours in adjacency_lists) == 5
    )


def check_profile(rows, network):
    successors = drop_zero_weight_edges(network).successors()
    pairs_by_distance = defaultdict(int)
    for start in network.nodes:
        visited, frontier, hops = {start}, {start}, 0
        while frontier:
            pairs_by_distance[hops] += len(frontier)
            frontier, hops = (
                set().union(*(successors[vertex] for vertex in frontier)) - visited,
                hops + 1,
            )
            visited |= frontier
    exact_counts = list(accumulate(pairs_by_distance.values()))
    hops, n_pairs, diameters = zip(*sorted(rows), strict=True)
    assert hops == tuple(range(len(rows))) and len(rows) <= len(exact_counts)
    assert exact_counts[hops[-1]] >= 0.999 * exact_counts[-1]
    assert n_pairs[0] == len(network.nodes) and list(n_pairs) == sorted(n_pairs)
    assert n_pairs == pytest.approx(exact_counts[: len(rows)], rel=0.07)
    min_diameter, max_diameter = (
        sum(n < q * exact_counts[-1] for n in exact_counts) for q in (0.85, 0.95)
    )
    assert len(set(diameters)) == 1 and min_diameter <= diameters[0] <= max_diameter
