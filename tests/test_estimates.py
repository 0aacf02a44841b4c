"""Test that approximate results stay within their documented error bounds."""

import os
from collections import defaultdict
from itertools import groupby, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from linkwalk.operators.inequality import estimate_distribution
from linkwalk.queries import sheets
from linkwalk.ranking import similar
from linkwalk.ranking.models import rank_until_top_k_converges
from linkwalk.ranking.sampling import random_walk_rank
from linkwalk.ranking.similar import similar_vertices
from linkwalk.runtime.session import PASS_BYTES, scoped_settings
from linkwalk.sources.tables import read_link_graph
from tests import brute_force as plain
from tests.compare import as_dict, collect_rows
from tests.samples import make_small_graph, write_tables


def check_distribution(scores, n_ids, quantiles, gini):
    scores, n = np.array(scores), len(scores)
    assert n_ids == n
    for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        assert value in scores
        assert (scores < value).sum() <= (q + 0.002) * n + 1
        assert (scores <= value).sum() >= (q - 0.002) * n - 1
    assert gini == pytest.approx(plain.gini(scores), abs=0.003)


def test_score_distribution(spark, folder):
    scores_by_edition = defaultdict(lambda: defaultdict(float))
    for page, sheet, edition, score in plain.table(folder, "score_sheets"):
        if plain.is_amount(score):
            scores_by_edition[sheet, edition][page] += score
    rows = collect_rows(sheets.approx_score_distribution(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(scores_by_edition)
    for sheet, edition, n_ids, *quantiles, gini in rows:
        check_distribution(
            list(scores_by_edition[sheet, edition].values()), n_ids, quantiles, gini
        )


def test_heavy_tailed_score_distribution(spark):
    scores_df = spark.range(1, 5000).selectExpr(
        "1 AS kind", "id", "1e9 / pow(id, 1.2) AS score"
    )
    ((_, n_ids, *quantiles, gini),) = collect_rows(
        estimate_distribution(scores_df, ["kind"])
    )
    check_distribution(
        [row[2] for row in collect_rows(scores_df)], n_ids, quantiles, gini
    )


def check_walk_estimates(estimates, exact_scores):
    assert estimates.keys() == exact_scores.keys()
    assert sum(estimates.values()) == pytest.approx(1)
    assert (
        sum(abs(estimates[page] - score) for page, score in exact_scores.items()) <= 0.1
    )
    high_scores = {
        page: score
        for page, score in exact_scores.items()
        if score >= 50 / len(exact_scores)
    }
    assert {page: estimates[page] for page in high_scores} == pytest.approx(
        high_scores, rel=0.2
    )


def test_random_walk_rank_approximates_link_farm_scores(spark, as_if_large):
    edges = [(page, 0) for page in range(1, 300)] + [(0, page) for page in range(1, 40)]
    estimates = as_dict(random_walk_rank(make_small_graph(spark, edges)))
    check_walk_estimates(estimates, plain.compute_exact_scores(plain.Network.of(edges)))


def test_top_k_converges_before_full_ranking(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    ranking = rank_until_top_k_converges(read_link_graph(spark, folder), 100, 0.04)
    top_rows = sorted(collect_rows(ranking.scores), key=lambda row: -row[1])[:100]
    check_top_pages(
        [(position, *row) for position, row in enumerate(top_rows, 1)], folder
    )
    assert ranking.converged and ranking.iterations < 0.8 * len(
        plain.walk(plain.links(folder)).steps
    )


def check_top_pages(rows, folder):
    exact_scores = plain.compute_exact_scores(plain.links(folder))
    positions, ids, estimates = zip(*sorted(rows), strict=True)
    k = min(100, len(exact_scores))
    cutoff_score = sorted(exact_scores.values())[-k]
    assert positions == tuple(range(1, k + 1)) and len(set(ids)) == k
    assert list(estimates) == sorted(estimates, reverse=True)
    assert estimates == pytest.approx([exact_scores[page] for page in ids], rel=0.05)
    assert min(exact_scores[page] for page in ids) >= 0.9 * cutoff_score
    assert {
        page for page, score in exact_scores.items() if score > 1.1 * cutoff_score
    } <= set(ids)


def check_similar(rows, network, k):
    nonzero_network = plain.Network(
        network.nodes, {arc: weight for arc, weight in network.arcs.items() if weight}
    )
    successors = nonzero_network.successors()
    rows_by_source = {
        source: list(group)
        for source, group in groupby(sorted(rows), key=lambda row: row[0])
    }
    assert set(rows_by_source) == {src for src, _ in nonzero_network.arcs}
    for source in list(rows_by_source)[:: 1 + len(rows_by_source) // 400]:
        _, positions, similar_ids, estimates = zip(*rows_by_source[source], strict=True)
        reachable = plain.find_reachable(successors, source) - {source}
        exact_scores = plain.compute_exact_scores(nonzero_network, jump={source: 1})
        assert positions == tuple(range(1, min(k, len(reachable)) + 1))
        assert (
            len(set(similar_ids)) == len(similar_ids) and set(similar_ids) <= reachable
        )
        assert list(estimates) == sorted(estimates, reverse=True) and min(estimates) > 0
        assert estimates == pytest.approx(
            [exact_scores[vertex] for vertex in similar_ids], abs=0.01
        )
        min_score = min(exact_scores[vertex] for vertex in similar_ids)
        assert all(
            exact_scores[vertex] <= min_score + 0.01
            for vertex in reachable - set(similar_ids)
        )


def test_similar_vertices_processes_targets_in_batches(spark, monkeypatch):
    monkeypatch.setattr(
        similar, "_push_backwards", push_spy := Mock(wraps=similar._push_backwards)
    )
    edges = [
        (a, b, 1.0 + a * b % 7) for a in range(8) for b in range(a // 4 * 4 + 4, 12)
    ]
    with scoped_settings(spark, {PASS_BYTES.key: 40_000}):
        rows = collect_rows(
            similar_vertices(make_small_graph(spark, edges, directed=False), 3)
        )
    check_similar(rows, plain.Network.of(edges, directed=False), 3)
    batch_sizes = [call.args[0].count() for call in push_spy.call_args_list]
    assert sum(batch_sizes) == 12 and max(batch_sizes) < 12


def test_similar_vertices_with_hub_and_disconnected_components(spark):
    edges = [(0, leaf) for leaf in range(1, 150)] + [
        (200, 201),
        (300, 300),
        (400, 401, 0.0),
    ]
    edges += [(a, b, 1e-4 ** (a - 500)) for a, b in pairwise(range(500, 507))]
    rows = collect_rows(
        similar_vertices(make_small_graph(spark, edges, directed=False), 5)
    )
    check_similar(
        rows,
        plain.Network.of([edge for edge in edges if edge[0] != 300], directed=False),
        5,
    )
