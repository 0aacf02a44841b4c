"""Tests for tiled runs with a high damping factor, where every iteration is expensive."""

from types import SimpleNamespace

import numpy as np

from linkwalk.ranking import extrapolation, power
from linkwalk.ranking.walk import Walk
from linkwalk.runtime.session import create_local_dataframe


def make_tiled_update(spark, n_runs):
    runs = [power._RunState(Walk(), f"score_{i}", spark, []) for i in range(n_runs)]
    return power._TiledUpdate(SimpleNamespace(), runs)


def test_extrapolation_converges_on_graph_with_multiple_cycles(spark):
    lengths = (2, 3, 5, 7)
    predecessors = np.concatenate(
        [sum(lengths[:i]) + np.roll(np.arange(n), 1) for i, n in enumerate(lengths)]
    )
    states = [np.arange(17.0) ** 2 / 1496]
    n_iterations = make_tiled_update(spark, 1).cycle(64)
    for _ in range(n_iterations):
        states.append(0.99 * states[-1][predecessors] + 0.01 / 17)
    rows = [(0, i, state.tobytes()) for i, state in enumerate(states)]
    states_df = create_local_dataframe(spark, rows, "block int, at int, score binary")
    extrapolate = extrapolation.make_extrapolator(
        states_df, {"score": 0.01 / 17}, n_iterations
    )
    assert np.allclose(
        extrapolate([{"score": state} for state in states])["score"],
        1 / 17,
        rtol=1e-7,
        atol=0,
    )


def test_many_runs_use_short_extrapolation_cycles_and_drop_finished_runs(spark):
    update = make_tiled_update(spark, 5)
    assert update.cycle(64) == extrapolation.CYCLE_LENGTH
    assert update.is_too_wide(4) and not update.is_too_wide(5)
