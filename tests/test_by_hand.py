"""Test queries against hand-calculated results on small graphs.

Page 1 links to 2 with weight 3 and to 3 with weight 1, and both link back. With a teleport term of 0.05,
r1 = 0.05 + 0.85 (1 - r1) gives r1 = 18/37; then r2 = 0.05 + 0.85 (3/4) r1 and r3 = 0.05 + 0.85 (1/4) r1.
The games between teams a, b and c form the same graph.
"""

import pytest

from linkwalk.operators.scores import score_distance
from linkwalk.queries import graphs, rankings, reports
from linkwalk.runtime.session import create_local_dataframe
from tests.compare import assert_rows
from tests.samples import write_tables

R1, R2, R3 = 720 / 1480, 533 / 1480, 227 / 1480

STAR_EXPECTED_ROWS = {
    graphs.transition_probabilities: [
        (1, 2, 0.75),
        (1, 3, 0.25),
        (2, 1, 1.0),
        (3, 1, 1.0),
    ],
    reports.club_score_inequality: [
        ("x", 2, R1 + R2, R1, 187 / 2506),
        ("y", 1, R3, R3, 0.0),
    ],
    reports.degree_score_profile: [(1, 2, R2 + R3, R3, R2), (2, 1, R1, R1, R1)],
    reports.top_score_sources: [
        (1, 1, 2, 0.85 * R2, 0.85 * 533 / 720),
        (1, 2, 3, 0.85 * R3, 0.85 * 227 / 720),
        (2, 1, 1, 459 / 1480, 459 / 533),
        (3, 1, 1, 153 / 1480, 153 / 227),
    ],
    reports.top_ranked_per_club: [
        ("x", 1, "a", R1, 720 / 1253),
        ("x", 2, "b", R2, 533 / 1253),
        ("y", 1, "c", R3, 1.0),
    ],
    # Club x has out-weight 4, of which 3 is internal, so y = 0.075 + 0.85 (1/4) (1 - y) = 23/97.
    reports.club_graph_rank: [("x", 74 / 97, 4.0, 3.0), ("y", 23 / 97, 1.0, 0.0)],
}
# Page 1 links to 2, and page 2 links to 3 with weight 0. The initial scores are 1/2, 1/4 and 1/4.
CHAIN_EXPECTED_ROWS = {
    graphs.absorbing_flags: [(1, True, False), (2, False, True), (3, True, True)],
    rankings.link_rank_step: [
        (1, 0.5, 0.575 / 3, 0.2625),
        (2, 0.25, 0.425 + 0.575 / 3, 0.6875),
        (3, 0.25, 0.575 / 3, 0.2625),
    ],
}


@pytest.mark.parametrize("query", STAR_EXPECTED_ROWS)
def test_query_on_star_graph(spark, tmp_path, query):
    folder = write_tables(
        tmp_path,
        vertices=[(1, None, "x"), (2, None, "x"), (3, None, "y")],
        edges=[
            (*edge, None)
            for edge in [
                (1, 2, 2.0),
                (1, 2, None),
                (1, 3, 1.0),
                (2, 1, 5.0),
                (3, 1, 0.5),
            ]
        ],
        teams=[("a", "x"), ("b", "x"), ("c", "y")],
        games=[("a", "b", 2.0, None), ("b", "a", None, None), ("c", "a", None, None)],
    )
    assert_rows(query(spark, folder), STAR_EXPECTED_ROWS[query], rel=1e-4)


@pytest.mark.parametrize("query", CHAIN_EXPECTED_ROWS)
def test_query_on_chain_graph(spark, tmp_path, query):
    folder = write_tables(
        tmp_path,
        edges=[(1, 2, None, None), (2, 3, 0.0, None)],
        score_sheets=[
            (1, "visits", 1, 2.0),
            (2, "visits", 1, 1.0),
            (3, "visits", 1, 1.0),
        ],
    )
    assert_rows(query(spark, folder), CHAIN_EXPECTED_ROWS[query])


@pytest.mark.parametrize("unit", [1e-300, 1e-200, 1.0, 1e200, 1e307])
def test_score_distance_avoids_overflow_and_underflow(spark, unit):
    new_df, old_df = (
        create_local_dataframe(spark, [row], "id long, score double")
        for row in ((1, 3 * unit), (2, 4 * unit))
    )
    assert_rows(
        score_distance(new_df, old_df), [(2, 7 * unit, 5 * unit, 4 * unit)], tiny=0
    )
