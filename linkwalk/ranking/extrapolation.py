"""Accelerate slowly converging runs with reduced-rank extrapolation (Eddy, 1979).

Each iteration is an affine map, so the residual of an affine combination of successive score vectors
is the same combination of their deltas. Minimizing that residual removes the slowest-decaying error
components, such as score circulating in a spider trap.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.ranking.tiles import Vectors, merge_stacked_states

#: Number of iterations per extrapolation cycle. Their states are retained until the cycle ends.
CYCLE_LENGTH = 8
# A run that reaches this many iterations has more slow error components than a short cycle can remove.
_SHORT_CYCLE_STEPS = 8 * CYCLE_LENGTH


def tiled_cycle_length(n_steps: int, n_runs: int) -> int:
    """Return the length of a tiled cycle starting after ``n_steps``. It grows as fewer runs retain states."""
    return (
        CYCLE_LENGTH
        if n_steps < _SHORT_CYCLE_STEPS
        else CYCLE_LENGTH * max(1, 4 - n_runs)
    )


def with_step_deltas(
    states: Sequence[DataFrame], score_cols: Sequence[str]
) -> DataFrame:
    """Return the last state with ``<score>_moves`` arrays holding the deltas between consecutive states.

    The states are co-partitioned, so no shuffle is needed.
    """
    prior_states = [
        state.select("id", *score_cols, F.lit(step).alias("at"))
        for step, state in enumerate(states[:-1])
    ]
    last_state = states[-1].withColumn("at", F.lit(len(prior_states)))
    history = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        prior_states,
        last_state,
    )

    def build_value_sql(name: str, step: int) -> str:
        return f"max(IF(at = {step}, {name}, NULL))"

    agg_exprs = [
        f"{build_value_sql(name, len(prior_states))} AS {name}"
        for name in states[-1].columns
        if name != "id"
    ]
    for name in score_cols:
        deltas = (
            f"{build_value_sql(name, step + 1)} - {build_value_sql(name, step)}"
            for step in range(len(prior_states))
        )
        agg_exprs.append(f"array({', '.join(deltas)}) AS {name}_moves")
    return history.groupBy("id").agg(*map(F.expr, agg_exprs))


def build_extrapolation_sql(
    state_with_deltas: DataFrame, score_col: str, min_score: float
) -> str:
    """Build SQL for the extrapolated score, falling back to the last value if the residual is not reduced.

    Args:
        state_with_deltas: A materialized result of ``with_step_deltas``.
        min_score: Lower bound on a converged score, used as a floor when weighting deltas by inverse score.
    """
    deltas = state_with_deltas.selectExpr(
        f"{score_col}_moves AS m", f"1 / greatest({score_col}, {min_score!r}D) AS scale"
    )
    upper_indices = np.triu_indices(CYCLE_LENGTH)
    gram_matrix = np.zeros((CYCLE_LENGTH, CYCLE_LENGTH))
    sum_exprs = [
        f"sum(scale * m[{i}] * m[{j}])" for i, j in zip(*upper_indices, strict=True)
    ]
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = deltas.selectExpr(
        *sum_exprs
    ).first()
    weights = _min_residual_weights(gram_matrix)

    # Requiring a smaller L1 residual preserves the guarantee that the error shrinks by the damping factor.
    (is_improved,) = deltas.selectExpr(
        f"sum(abs({_dot_product_sql(weights, 'm')})) < sum(abs(m[{CYCLE_LENGTH - 1}]))"
    ).first()
    return (
        f"{score_col} - ({_dot_product_sql(np.cumsum(weights) - weights, f'{score_col}_moves')})"
        if is_improved
        else score_col
    )


def make_extrapolator(
    stacked_states: DataFrame, min_scores: Mapping[str, float], cycle_length: int
) -> Callable[[list[Vectors]], Vectors]:
    """Build a function that maps a block's states to its extrapolated vectors.

    This is the equivalent of ``build_extrapolation_sql`` for ``Tiles.stacked`` states.

    Args:
        min_scores: Names of the scores to extrapolate, each mapped to a lower bound on its converged value.
        cycle_length: Number of iterations between the first and last states.
    """

    def compute_deltas(states: list[Vectors], name: str) -> np.ndarray:
        return np.diff([state[name] for state in states], axis=0)

    def sum_over_blocks(
        metric_fn: Callable[[list[Vectors], str], Sequence[float]], width: int
    ) -> dict[str, np.ndarray]:
        blocks = merge_stacked_states(
            stacked_states,
            lambda states: ({}, [metric_fn(states, name) for name in min_scores]),
            [],
        )
        totals = (
            blocks.select(F.posexplode(F.flatten("figures")))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return dict(
            zip(
                min_scores,
                np.reshape([total for _, total in sorted(totals)], (-1, width)),
                strict=True,
            )
        )

    def compute_gram_matrix(states: list[Vectors], name: str) -> np.ndarray:
        scaled_deltas = compute_deltas(states, name) / np.sqrt(
            np.maximum(states[-1][name], min_scores[name])
        )
        return np.einsum("av,bv->ab", scaled_deltas, scaled_deltas).ravel()

    weights = {
        name: _min_residual_weights(gram.reshape(cycle_length, -1))
        for name, gram in sum_over_blocks(compute_gram_matrix, cycle_length**2).items()
    }

    def compute_residual_norms(states: list[Vectors], name: str) -> list[float]:
        deltas = compute_deltas(states, name)
        return [
            np.abs(np.einsum("a,av", weights[name], deltas)).sum(),
            np.abs(deltas[-1]).sum(),
        ]

    improved_scores = [
        name
        for name, (new_norm, last_norm) in sum_over_blocks(
            compute_residual_norms, 2
        ).items()
        if new_norm < last_norm
    ]
    delta_weights = {
        name: np.cumsum(weights[name]) - weights[name] for name in improved_scores
    }

    def extrapolate(states: list[Vectors]) -> Vectors:
        last_state = states[-1]
        return last_state | {
            name: last_state[name] - np.einsum("a,av", w, compute_deltas(states, name))
            for name, w in delta_weights.items()
        }

    return extrapolate


def _min_residual_weights(gram_matrix: np.ndarray) -> np.ndarray:
    n = len(gram_matrix)
    weights = np.linalg.solve(
        gram_matrix + (1e-14 * gram_matrix.trace() + 1e-300) * np.eye(n), np.ones(n)
    )
    return weights / weights.sum()


def _dot_product_sql(weights: np.ndarray, array_col: str) -> str:
    return " + ".join(
        f"{weight!r}D * {array_col}[{i}]" for i, weight in enumerate(weights.tolist())
    )
