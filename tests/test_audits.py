"""Test HITS scores, the spam audit and the converged rank study against dense single-machine implementations."""

from collections import Counter

import numpy as np

from linkwalk.plans.spam import audit_link_spam
from linkwalk.queries import jobs, rankings
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.snapshots import SnapshotStore
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows
from tests.samples import make_small_graph

# A ring of legitimate pages, and a link farm of ten pages that all link to page 100, which links to the ring.
LINK_FARM_EDGES = [
    *((n, (n + 1) % 6) for n in range(6)),
    *((n, 100) for n in range(101, 111)),
    (100, 0),
    (100, 101),
]


def test_hub_and_authority_scores_match_reference(spark, folder):
    network = plain.links(folder)
    adjacency = np.array(
        [
            [(src, dst) in network.arcs for dst in network.nodes]
            for src in network.nodes
        ],
        float,
    )
    history = [np.full((2, len(network.nodes)), 1 / len(network.nodes))]
    while len(history) < 2 or not np.allclose(history[-1], history[-2]):
        authority = history[-1][1] @ adjacency
        history.append(
            np.array(
                [scores / scores.sum() for scores in (authority, adjacency @ authority)]
            )
        )
    expected = [
        (*row, len(history) - 1, True)
        for row in zip(network.nodes, *history[-1].tolist(), strict=True)
    ]
    assert_rows(rankings.hub_authority_rank(spark, folder), expected)


def test_spam_audit_flags_and_excludes_link_farm_target(spark, tmp_path):
    trusted_df = create_local_dataframe(
        spark,
        [(0, None), (0, 2.0), (3, 1.0), (999, 1.0), (100, -1.0)],
        "id long, weight double",
    )
    audit_df = audit_link_spam(
        make_small_graph(spark, LINK_FARM_EDGES), trusted_df, str(tmp_path), damping=0.4
    )
    network = plain.Network.of(LINK_FARM_EDGES)
    scores, trust = (
        plain.walk(network, 0.4, jump=jump).scores for jump in (None, {0: 3, 3: 1})
    )
    subgraph = plain.Network.of(
        [edge for edge in LINK_FARM_EDGES if 100 not in edge],
        set(network.nodes) - {100},
    )
    clean_scores = plain.walk(subgraph, 0.4).scores
    assert_rows(
        audit_df,
        [
            (
                n,
                scores[n],
                trust[n],
                trust[n] / scores[n],
                n == 100,
                clean_scores.get(n),
            )
            for n in network.nodes
        ],
    )
    assert as_dict(
        SnapshotStore(spark, str(tmp_path)).latest().table("suspects")
    ).keys() == {100}


def test_spam_audit_flags_nothing_without_trusted_pages(spark, tmp_path):
    audit_df = audit_link_spam(
        make_small_graph(spark, LINK_FARM_EDGES),
        create_local_dataframe(spark, [(999,)], "id long"),
        str(tmp_path),
        damping=0.1,
    )
    scores = plain.walk(plain.Network.of(LINK_FARM_EDGES), 0.1).scores
    assert_rows(
        audit_df,
        [(page, score, None, None, False, score) for page, score in scores.items()],
    )


def test_spam_audit_matches_reference_on_supplied_data(spark, supplied):
    network = plain.links(supplied)
    trusted_weights = Counter()
    for page, topic, weight in plain.filter_valid_edges(
        plain.table(supplied, "jump_targets")
    ):
        trusted_weights[page] += weight * (topic == "trusted")
    scores, trust = (
        plain.walk(network, jump=jump).scores for jump in (None, trusted_weights)
    )
    suspects = {
        n
        for n in network.nodes
        if scores[n] > 2 / len(scores) and trust[n] < 0.1 * scores[n]
    }
    arcs = {
        arc: weight for arc, weight in network.arcs.items() if suspects.isdisjoint(arc)
    }
    clean_scores = plain.walk(
        plain.Network(sorted(scores.keys() - suspects), arcs)
    ).scores
    expected = [
        (
            n,
            scores[n],
            trust[n],
            trust[n] / scores[n],
            n in suspects,
            clean_scores.get(n),
        )
        for n in network.nodes
    ]
    assert_rows(jobs.link_spam_audit(spark, supplied), expected)


def test_rank_study_matches_converged_scores_for_all_seven_runs(spark, folder):
    network = plain.links(folder).pruned()
    expected = []
    for jump, damping in [
        *(("traditional", d) for d in plain.DAMPINGS),
        ("in_degree", 0.85),
        ("out_degree", 0.85),
    ]:
        scores = plain.compute_converged_scores(network, jump, damping)
        metrics = (plain.gini(scores.values()), len(network.nodes), len(network.arcs))
        expected += [
            (jump, damping, page, score, *metrics) for page, score in scores.items()
        ]
    assert_rows(jobs.settled_rank_study(spark, folder), expected, rel=1e-5)
