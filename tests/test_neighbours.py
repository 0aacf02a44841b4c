"""Tests for k-nearest-neighbour search against a brute-force comparison of all pairs."""

import math
import random

import pytest

from linkwalk import neighbour_graph
from linkwalk.operators import neighbours
from linkwalk.runtime.session import create_local_dataframe
from tests.compare import assert_rows, collect_rows


def assert_nearest(spark, coords, k, cell_points):
    ids = random.Random(0).sample(range(len(coords)), len(coords))
    points = [(point_id, *coord) for point_id, coord in zip(ids, coords, strict=True)]
    expected = []
    for src, x, y in points:
        candidates = [
            ((x - a) * (x - a) + (y - b) * (y - b), dst)
            for dst, a, b in points
            if dst != src
        ]
        for position, (squared_distance, dst) in enumerate(sorted(candidates)[:k], 1):
            expected.append((src, dst, 1.0, position, math.sqrt(squared_distance)))
    df = create_local_dataframe(
        spark,
        [*points, (-1, None, 0.0), (-2, 0.0, math.nan)],
        "id long, x double, y double",
    )
    assert_rows(neighbour_graph(df, k, cell_points).edges, expected)


@pytest.mark.parametrize("joins", ["spark", "as_if_large"])
def test_dense_clusters_ties_and_outliers(spark, request, joins):
    request.getfixturevalue(joins)
    rng = random.Random(2)
    coords = [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(300)]
    coords += [(rng.gauss(1, 1e-4), rng.gauss(1, 1e-4)) for _ in range(150)]
    coords += [(n % 12 / 8, n // 12 / 8) for n in range(144)] + [(0.25, 0.25)] * 300
    coords += [
        (-0.0, 0.0),
        *((n * 1e-200, 0.0) for n in range(9)),
        *((7.0, n / 3) for n in range(60)),
    ]
    coords += [
        (3e9, -2e9),
        (0.0, 4e17),
        (1e200, 1e200),
        (-1.7e308, 1.7e308),
        (1.7e308, 0.0),
    ]
    assert_nearest(spark, coords, 4, cell_points=24)


@pytest.mark.parametrize("n_points", [1, 3])
def test_fewer_points_than_neighbours(spark, n_points):
    assert_nearest(
        spark, [(float(n // 2), 0.0) for n in range(n_points)], 10, cell_points=64
    )


def test_most_points_search_only_own_cell_and_duplicates_search_once(
    spark, monkeypatch
):
    query_counts = []
    original_search = neighbours._search

    def record_search(cells_df, k):
        query_counts.append(
            sum(n for (n,) in collect_rows(cells_df.selectExpr("size(asking)")))
        )
        return original_search(cells_df, k)

    monkeypatch.setattr(neighbours, "_search", record_search)
    coord_exprs = [
        f"IF(id < 6000, xxhash64(id, '{axis}') / 1e18, 0) AS {axis}" for axis in "xy"
    ]
    assert (
        neighbour_graph(
            spark.range(9000).selectExpr("id", *coord_exprs), 5
        ).edges.count()
        == 45_000
    )
    assert query_counts[0] == 6001 and query_counts[1] < 1200
