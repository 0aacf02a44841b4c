"""Tests that tiled ranking reduces per-iteration shuffle volume without changing scores."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

import linkwalk
from linkwalk.ranking import power, tiles
from linkwalk.ranking.collection import Study, run_study
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.runtime import lineage
from linkwalk.runtime.session import TILE_ROWS, scoped_settings
from tests import brute_force as plain
from tests.compare import assert_rows
from tests.samples import make_small_graph

FAN_EDGES = [
    *((0, n, 1.0 + n % 4) for n in range(1, 30)),
    *((n, n * n % 30, 1.0) for n in range(1, 30)),
]


def get_shuffle_columns(plan):
    """Yield the column names of each shuffle in a physical plan, starting with the most downstream."""
    if plan.nodeName() == "Exchange":
        yield set(plan.schema().fieldNames())
    for i in range(plan.children().size()):
        yield from get_shuffle_columns(plan.children().apply(i))


def test_partial_sums_per_target_do_not_grow_with_tile_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    edges = [
        (src, dst, 1.0 + (src + dst) % 3)
        for src in range(50 * n_cores)
        for dst in range(10)
    ]
    graph = make_small_graph(spark, edges)
    with scoped_settings(spark, {TILE_ROWS.key: 200}):
        with RankingGraph(graph).layout() as layout:
            (n_sums,) = layout.routes.selectExpr("sum(length(targets)) div 4").first()
        ranking = linkwalk.link_rank(graph, max_iterations=2)
    assert sum(layout.n_shards) >= 3 * n_cores and n_sums == 10 * n_cores
    assert_rows(
        ranking.with_outcome(), plain.walk(plain.Network.of(edges), limit=2).rows()
    )


@pytest.mark.parametrize("unit", [5e-324, 1e307])
def test_extreme_weights_normalize_correctly(spark, unit):
    edges = [(0, 1, unit), (0, 2, 3 * unit), (1, 2, 0.0), (2, 0, 1.0)]
    with scoped_settings(spark, {TILE_ROWS.key: 2}):
        ranking = linkwalk.link_rank(make_small_graph(spark, edges), max_iterations=2)
    rescaled_network = plain.Network.of([(0, 1, 1.0), (0, 2, 3.0), *edges[2:]])
    assert_rows(ranking.with_outcome(), plain.walk(rescaled_network, limit=2).rows())


def test_iteration_shuffles_only_partial_sums_and_updated_state(spark, monkeypatch):
    monkeypatch.setattr(
        power,
        "keep_and_measure",
        checkpoint_spy := Mock(wraps=lineage.keep_and_measure),
    )
    walks = {
        model: linkwalk.Walk.named(model, 0.85, 3)
        for model in ("traditional", "in_degree_teleport")
    }
    with scoped_settings(spark, {TILE_ROWS.key: 4}):
        rankings = linkwalk.rank_many(make_small_graph(spark, FAN_EDGES), walks)
    for model, ranking in rankings.items():
        assert_rows(
            ranking.scores,
            plain.run_jump_model(
                plain.Network.of(FAN_EDGES), model, limit=3
            ).scores.items(),
        )
    state_columns, sum_columns = get_shuffle_columns(
        checkpoint_spy.call_args.args[0]._jdf.queryExecution().executedPlan()
    )
    assert "figures" in state_columns and "in_degree" not in sum_columns


def test_byte_plane_encoding_is_lossless_and_improves_compression():
    sums = np.append(
        np.random.default_rng(1).lognormal(-18, 1, 20_000), [0.0, 5e-324, 1e308]
    )
    (encoded,) = tiles._encode_byte_planes(sums)
    assert tiles._decode_byte_planes(encoded).tobytes() == sums.tobytes()
    assert len(pa.compress(encoded.as_py(), "lz4")) < 0.93 * len(
        pa.compress(sums.tobytes(), "lz4")
    )


def test_run_study_unpacks_scores_once_for_all_tables(spark):
    study = Study("jump", "string", {"traditional": linkwalk.Walk(max_iterations=1)})
    with scoped_settings(spark, {TILE_ROWS.key: 10}):
        tables = run_study(make_small_graph(spark, FAN_EDGES), study)
    assert_rows(
        tables.scores.drop("jump"),
        plain.walk(plain.Network.of(FAN_EDGES), limit=1).scores.items(),
    )
    for table in (tables.scores, tables.summary):
        assert "InArrow" not in table._jdf.queryExecution().executedPlan().toString()
