"""Test array-based community detection, used for large graphs, against the row-based implementation."""

import random
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from linkwalk import find_communities
from linkwalk.analysis import communities
from linkwalk.runtime.session import TILE_ROWS, scoped_settings
from tests.compare import as_dict, assert_rows, collect_rows
from tests.samples import make_small_graph

TRIANGLES = [*combinations("abc", 2), *combinations("xyz", 2), ("c", "x")]


def test_array_based_communities_match_row_based(spark, monkeypatch):
    rng = random.Random(3)
    pairs = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if rng.random() < (0.04, 0.3)[a // 10 == b // 10]
    ]
    edges = [
        (f"t{a}", f"t{b}", rng.choice([0.0, 1.0, 1.0, 2.5]))
        for a, b in [*pairs, (4, 4), (99, 99)]
    ]
    # A ring exercises tie-breaking: each vertex's initial candidate communities score equally.
    ring_edges = [(f"r{n}", f"r{(n + 1) % 40}", 2.0) for n in range(40)]
    graph = make_small_graph(spark, [*edges, *ring_edges], directed=False)
    expected = collect_rows(find_communities(graph, min_gain=0.01))
    monkeypatch.setattr(communities, "packed_links", Mock(side_effect=AssertionError))
    with scoped_settings(spark, {TILE_ROWS.key: 250}):
        assert_rows(find_communities(graph, min_gain=0.01), expected)


def test_hub_exceeding_tile_size_is_not_packed_into_one_block(spark, monkeypatch):
    monkeypatch.setattr(communities, "neighbourhoods", Mock(side_effect=AssertionError))
    hub_edges_df = spark.range(1, 30).selectExpr(
        "0L AS src", "id AS dst", "1L AS weight"
    )
    arcs_df = hub_edges_df.union(hub_edges_df.select("dst", "src", "weight"))
    with scoped_settings(spark, {TILE_ROWS.key: 20}), communities._build_level(
        arcs_df, 1.0
    ) as level:
        assert level.total == 58


def test_hash_collisions_do_not_merge_vertices(spark, monkeypatch):
    original_hash = communities._hash
    monkeypatch.setattr(
        communities,
        "_hash",
        lambda key, salt: original_hash(key if salt else F.lit("same"), salt),
    )
    membership = as_dict(
        find_communities(make_small_graph(spark, TRIANGLES, directed=False))
    )
    assert membership == dict.fromkeys("abc", "a") | dict.fromkeys("xyz", "x")


@pytest.mark.parametrize("number", [0, 1, 37])
def test_rehash_matches_spark_xxhash64(spark, number):
    hash_exprs = [
        "xxhash64(string(id)) AS hash",
        f"xxhash64(string(id), {number}) AS draw",
    ]
    hashes = spark.range(50).selectExpr(*hash_exprs).toArrow()
    assert (
        communities.rehash(hashes["hash"].to_numpy(), number).tolist()
        == hashes["draw"].to_pylist()
    )
