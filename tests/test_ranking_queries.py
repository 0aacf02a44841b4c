"""Tests for queries that rank a single large graph, checked against a reference power iteration."""

from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from linkwalk.queries import jobs, rankings, reports
from tests import brute_force as plain
from tests.compare import assert_rows, collect_rows

JUMPS = ("traditional", "in_degree", "out_degree")
ALL_JUMPS = (*JUMPS, "in_degree_teleport", "out_degree_teleport")


def test_link_rank_no_inlinks(spark, folder):
    run = plain.walk(plain.links(folder), spread="no_inlinks")
    mass = sum(run.scores.values())
    expected = [
        (page, raw_score, mass, raw_score / mass, *run.outcome)
        for page, raw_score in run.scores.items()
    ]
    assert_rows(rankings.link_rank_no_inlinks(spark, folder), expected, tiny=0)


def test_link_rank_to_accuracy(spark, folder):
    exact_scores = plain.compute_exact_scores(plain.links(folder))
    expected = [
        (page, score, score * len(exact_scores)) for page, score in exact_scores.items()
    ]
    assert_rows(
        rankings.link_rank_to_accuracy(spark, folder), expected, rel=1e-6, tiny=0
    )


def test_degree_teleport_rank(spark, folder):
    network = plain.links(folder).pruned()
    runs = {
        direction: plain.walk(network, jump=dict(network.degrees(direction)))
        for direction in ("in", "out")
    }
    expected = [row for direction, run in runs.items() for row in run.rows(direction)]
    assert_rows(rankings.degree_teleport_rank(spark, folder), expected)


def test_personalized_rank(spark, folder):
    network = plain.links(folder)
    topics = defaultdict(lambda: defaultdict(float))
    pages = set(network.nodes)
    for page, topic, weight in plain.filter_valid_edges(
        plain.table(folder, "jump_targets")
    ):
        if page in pages and weight > 0:
            topics[topic][page] += weight
    expected = [
        row
        for name, jump in topics.items()
        for row in plain.walk(network, jump=jump).rows(name)
    ]
    assert_rows(rankings.personalized_rank(spark, folder), expected)


@pytest.mark.parametrize("model", ["in_degree", "out_degree"])
def test_degree_rank(spark, folder, model):
    expected = plain.run_jump_model(plain.links(folder), model).rows()
    assert_rows(getattr(rankings, f"{model}_rank")(spark, folder), expected)


def test_league_rank_step(spark, folder):
    expected = plain.walk(
        plain.read_league_network(folder, listed=True), limit=1
    ).scores.items()
    assert_rows(rankings.league_rank_step(spark, folder), expected)


def test_no_inlinks_and_dangling_corrections_match_on_undirected_graph(spark, folder):
    expected = plain.walk(
        plain.read_league_network(folder, listed=True), spread="dangling"
    ).rows()
    assert_rows(rankings.league_rank_no_inlinks(spark, folder), expected)


def test_league_degree_teleport_rank(spark, folder):
    expected = plain.run_jump_model(
        plain.read_league_network(folder), "in_degree_teleport"
    ).rows()
    assert_rows(rankings.league_degree_teleport_rank(spark, folder), expected)


def test_league_mapreduce_rank(spark, folder):
    expected = plain.by_messages(plain.read_league_network(folder)).rows()
    assert_rows(rankings.league_mapreduce_rank(spark, folder), expected)


def test_convergence_trace(spark, folder):
    network = plain.read_league_network(folder)
    expected = [
        (d, *step) for d in plain.DAMPINGS for step in plain.walk(network, d).steps
    ]
    assert_rows(reports.convergence_trace(spark, folder), expected)


def test_damping_sensitivity(spark, folder):
    network = plain.read_league_network(folder)
    scores, ranks, n = {}, {}, len(network.nodes)
    for d in plain.DAMPINGS:
        scores[d] = np.array(list(plain.walk(network, d).scores.values()))
        order = np.argsort(
            [-float(f"{score:.8e}") for score in scores[d]], kind="stable"
        )
        ranks[d] = np.argsort(order)
    expected = [
        (
            a,
            b,
            float(abs(scores[a] - scores[b]).sum()),
            float(1 - 6 * ((ranks[a] - ranks[b]) ** 2).sum() / (n * (n * n - 1))),
            int(((ranks[a] < 100) & (ranks[b] < 100)).sum()),
        )
        for a, b in combinations(plain.DAMPINGS, 2)
    ]
    assert_rows(reports.damping_sensitivity(spark, folder), expected)


def test_jump_model_agreement(spark, folder):
    network = plain.links(folder).pruned()
    scores = {
        jump: np.array(list(plain.run_jump_model(network, jump).scores.values()))
        for jump in sorted(ALL_JUMPS)
    }
    expected = [
        (
            a,
            b,
            *(
                plain.zero_if_negligible(np.linalg.norm(scores[a] - scores[b], p))
                for p in (1, 2, np.inf)
            ),
        )
        for a, b in combinations(scores, 2)
    ]
    assert_rows(reports.jump_model_agreement(spark, folder), expected)


def test_pruning_effect(spark, folder):
    network = plain.links(folder)
    full = plain.walk(network).scores
    pruned = plain.walk(network.pruned()).scores
    expected = [
        (p, s, pruned.get(p), pruned[p] / s if p in pruned else None)
        for p, s in full.items()
    ]
    assert_rows(reports.pruning_effect(spark, folder), expected)


def test_quarterly_rank_history(spark, folder):
    games = [
        game
        for game in plain.filter_valid_edges(plain.table(folder, "games"))
        if game[3]
    ]
    quarterly_games = [
        (*game[:3], date(game[3].year, (game[3].month - 1) // 3 * 3 + 1, 1))
        for game in games
    ]
    expected, previous_scores = [], {}
    for quarter in sorted({game[3] for game in quarterly_games}):
        cumulative_network = plain.Network.of(
            [game for game in quarterly_games if game[3] <= quarter], directed=False
        )
        scores = plain.walk(cumulative_network).scores
        expected += [
            (quarter, team, score, previous_scores.get(team))
            for team, score in scores.items()
        ]
        previous_scores = scores
    assert_rows(reports.quarterly_rank_history(spark, folder), expected)


def test_damping_sweep(spark, folder):
    network = plain.read_league_network(folder)
    expected = [
        row
        for d in plain.DAMPINGS
        for row in plain.walk(network, d).rows(d, with_gini=True)
    ]
    assert_rows(jobs.damping_sweep(spark, folder), expected)


def test_jump_sweep(spark, folder):
    network = plain.links(folder).pruned()
    expected = [
        row
        for jump in JUMPS
        for row in plain.run_jump_model(network, jump).rows(jump, with_gini=True)
    ]
    assert_rows(jobs.jump_sweep(spark, folder), expected)


def test_mapreduce_rank_report(spark, folder):
    rows = sorted(
        collect_rows(jobs.mapreduce_rank_report(spark, folder)), key=lambda row: row[4]
    )
    assert_rows(
        [row[:4] for row in rows],
        plain.by_messages(plain.links(folder).pruned()).rows(),
    )
    assert [row[4] for row in rows] == list(range(1, len(rows) + 1))
    assert [row[1] for row in rows] == sorted((row[1] for row in rows), reverse=True)
    assert [row[5] for row in rows] == [f"Node {row[0]}: {row[1]:.6f}" for row in rows]


def test_rank_graph_requests(spark, folder):
    network = plain.links(folder).pruned()
    expected = []
    for run_id, *params in plain.table(folder, "run_requests"):
        defaults = ("traditional", 0.85, 1000)
        jump, d, limit = (
            default if value is None else value
            for value, default in zip(params, defaults, strict=True)
        )
        validation_errors = {
            "bad_jump": jump not in (*ALL_JUMPS, "uniform"),
            "bad_damping": not 0 <= d <= 1,
            "bad_limit": limit < 1,
        }
        if status := next(
            (name for name, failed in validation_errors.items() if failed), None
        ):
            expected.append((run_id, status, None, None, None, None))
        else:
            run = plain.run_jump_model(network, jump, d, limit)
            scores = run.scores.values()
            expected.append(
                (run_id, "ok", *run.outcome, max(scores), plain.gini(scores))
            )
    assert_rows(jobs.rank_graph_requests(spark, folder), expected)


def test_radius_graph_rank(spark, folder):
    pairs = [
        pair[:2]
        for pair in plain.find_pairs_within_radius(plain.table(folder, "points"), 0.125)
    ]
    network = plain.Network.of(pairs, directed=False)
    degrees = network.degrees("out")
    expected = [
        (key, degrees[key], *rest)
        for key, *rest in plain.walk(network).rows(with_gini=True)
    ]
    assert_rows(jobs.radius_graph_rank(spark, folder), expected)


def test_rerun_overwrites_only_results_for_same_damping(spark, folder):
    network = plain.read_league_network(folder)
    runs = {
        d: plain.walk(network, d, limit)
        for d, limit in ((0.8, 2), (0.85, 1000), (0.9, 1000))
    }
    expected = [
        (d, *item, len(run.steps))
        for d, run in runs.items()
        for item in run.scores.items()
    ]
    assert_rows(jobs.write_results(spark, folder), expected)


def test_rank_refresh_after_changes(spark, folder):
    network = plain.links(folder)
    edges = dict(network.arcs)
    changes = sorted(
        plain.table(folder, "edge_changes"), key=lambda change: (change[5], change[0])
    )
    for _, op, src, dst, weight, _ in changes:
        if op == "delete":
            edges.pop((src, dst), None)
        elif op == "upsert":
            edges |= {
                (s, t): w for s, t, w in plain.filter_valid_edges([(src, dst, weight)])
            }
    vertex_ids = [row[0] for row in plain.table(folder, "vertices")]
    updated_network = plain.Network.of(
        [(*edge, weight) for edge, weight in edges.items()], vertex_ids
    )
    old_scores = plain.compute_exact_scores(network)
    new_scores = plain.compute_exact_scores(updated_network)
    expected = [
        (page, old_scores.get(page), new_scores.get(page))
        for page in old_scores | new_scores
    ]
    assert_rows(jobs.rank_refresh_after_changes(spark, folder), expected, rel=1e-3)
