"""Tests for how often the top-k convergence check compares all scores."""

from unittest.mock import Mock

import pytest

from linkwalk.ranking import models
from tests import brute_force as plain
from tests.samples import make_small_graph


def test_top_k_check_is_skipped_until_convergence_is_possible(spark, monkeypatch):
    monkeypatch.setattr(models, "leaders", top_k_spy := Mock(wraps=models.leaders))
    chain = [*((n, n + 1) for n in range(22)), (22, 22)]
    ranking = models.rank_until_top_k_converges(make_small_graph(spark, chain), 2, 1e-4)
    assert dict(ranking.scores.collect()) == pytest.approx(
        plain.compute_exact_scores(plain.Network.of(chain)), rel=1e-4
    )
    assert ranking.iterations == 23 and top_k_spy.call_count == 1
