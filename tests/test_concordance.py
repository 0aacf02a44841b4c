"""Test Kendall's tau against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwalk import kendall_tau
from linkwalk.operators import concordance
from linkwalk.queries import reports
from linkwalk.runtime.session import create_local_dataframe
from tests import brute_force as plain
from tests.compare import assert_rows, collect_rows


def reference_kendall_tau(points):
    x_signs, y_signs = (
        np.sign(values[:, None] - values)
        for values in np.array(points, float).reshape(-1, 2).T
    )
    concordant, discordant = (
        int((x_signs * y_signs == sign).sum()) // 2 for sign in (1, -1)
    )
    denominator = math.sqrt(np.abs(x_signs).sum() * np.abs(y_signs).sum()) / 2
    return (
        len(points),
        concordant,
        discordant,
        (concordant - discordant) / denominator if denominator else None,
    )


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(-4, 9), st.integers(1, 2**40))))
def test_weighted_inversion_count_avoids_int64_overflow(items):
    values, weights = np.array(items, np.int64).reshape(-1, 2).T
    expected = sum(
        first[1] * second[1]
        for first, second in combinations(items, 2)
        if first[0] > second[0]
    )
    assert concordance.count_weighted_inversions(values, weights) == expected


def test_bucketing_splits_large_groups_and_counts_each_pair_once(
    spark, as_if_large, monkeypatch
):
    bucket_sizes = []
    original = concordance._count_within

    def record_bucket_sizes(cells_df, bucket_cols, *order_cols):
        bucket_sizes.extend(
            row[-1]
            for row in collect_rows(cells_df.groupBy("group", *bucket_cols).count())
        )
        return original(cells_df, bucket_cols, *order_cols)

    monkeypatch.setattr(concordance, "_count_within", record_bucket_sizes)
    rng = random.Random(0)
    groups = {
        "noisy": [(n, n + rng.gauss(0, 90)) for n in range(400)],
        "a third tied": [
            (rng.randrange(30) * (n % 3), rng.randrange(12)) for n in range(600)
        ],
        "reversed": [(n, -n) for n in range(70)],
        None: [(1, n) for n in range(9)],
    }
    rows = [
        (name, *point)
        for name, points in groups.items()
        for point in [*points, (None, 1)]
    ]
    result_df = kendall_tau(
        create_local_dataframe(spark, rows, "kind string, b double, n double"),
        "b",
        "n",
        ["kind"],
    )
    assert_rows(
        result_df,
        [(name, *reference_kendall_tau(points)) for name, points in groups.items()],
    )
    assert max(bucket_sizes) < 70


@pytest.mark.parametrize("tables", ["folder", "supplied"])
def test_pairwise_concordance_of_jump_models_and_visits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    network = plain.links(folder).pruned()
    scores = {
        jump: plain.run_jump_model(network, jump).scores
        for jump in ("in_degree", "out_degree", "traditional")
    }
    scores["visits"], expected = plain.read_page_visits(folder), []
    for a, b in combinations(scores, 2):
        score_pairs = [
            [float(f"{scores[name][page]:.8e}") for name in (a, b)]
            for page in scores[a].keys() & scores[b]
        ]
        expected.append(
            (a, b, len(score_pairs), reference_kendall_tau(score_pairs)[-1])
        )
    assert_rows(reports.rank_concordance(spark, folder), expected)
