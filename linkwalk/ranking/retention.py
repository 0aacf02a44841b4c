"""Degree retention models: vertices retain score in proportion to degree, with no link propagation.

Vertices of equal degree have equal scores, so the iteration runs on the degree histogram. A graph
with E edges has at most sqrt(2E) + 1 distinct degrees, which bounds the histogram's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from linkwalk.ranking.terrain import PreparedGraph
from linkwalk.ranking.walk import Accuracy, Ranking, StepMetrics, Walk
from linkwalk.runtime.session import create_local_dataframe


def rank_by_retention(graph: PreparedGraph, walk: Walk) -> Ranking:
    """Compute raw scores, whose total shrinks on every iteration. A graph without edges has no scores.

    With an ``Accuracy`` stopping criterion, return the limit of the normalized scores instead.
    """
    vertices = graph.vertices.select("id", F.col(walk.retain).alias("degree"))
    histogram = vertices.groupBy("degree").count().toArrow()
    degrees = histogram["degree"].to_numpy()
    counts = histogram["count"].to_numpy()
    rows, steps = [], []
    if graph.n_edges:
        solve = (
            _solve_leading_eigenvector
            if isinstance(walk.stop, Accuracy)
            else _iterate_scores
        )
        scores, steps = solve(walk, degrees / graph.n_edges, counts)
        rows = zip(degrees.tolist(), scores.tolist(), strict=True)
    scores_by_degree = create_local_dataframe(
        vertices.sparkSession, rows, "degree bigint, score double"
    )
    vertex_scores = vertices.join(F.broadcast(scores_by_degree), "degree").select(
        "id", "score"
    )
    return Ranking(vertex_scores, tuple(steps), graph.n_vertices)


def _iterate_scores(
    walk: Walk, shares: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[StepMetrics]]:
    n_vertices = int(counts.sum())
    tolerance = walk.stop.for_graph(n_vertices, walk.damping)
    scores = np.full(len(counts), 1 / n_vertices)
    steps: list[StepMetrics] = []
    for iteration in range(1, walk.max_iterations + 1):
        old_scores = scores
        scores = (
            walk.damping * shares * old_scores
            + walk.pool(0.0, counts @ old_scores) / n_vertices
        )
        change = np.abs(scores - old_scores)
        converged = tolerance.is_met(
            tolerance.is_moving(change, old_scores).sum(), counts @ change
        )
        steps.append(_build_step_metrics(iteration, change, scores, counts, converged))
        if converged:
            break
    return scores, steps


def _solve_leading_eigenvector(
    walk: Walk, shares: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[StepMetrics]]:
    """Find the leading eigenvector by bisection, as power iteration is slow when top degrees are close.

    It is proportional to ``1 / (gap + damping * (max share - share))``, where ``gap`` is the eigenvalue
    minus the highest retention rate. Each iteration bisects the interval for ``gap`` on a log scale.
    """
    teleport_prob = (1 - walk.damping) / counts.sum()
    retention_deficit = walk.damping * (shares.max() - shares)
    low, high = teleport_prob, 1 - walk.damping
    scores = np.full(len(counts), 1 / counts.sum())
    steps: list[StepMetrics] = []
    while not (steps and steps[-1].converged):
        gap = np.sqrt(low * high)
        old_scores = scores
        scores = teleport_prob / (gap + retention_deficit)
        low, high = (gap, high) if counts @ scores > 1 else (low, gap)
        scores /= counts @ scores
        converged = high / low <= 1 + walk.stop.error / 2
        steps.append(
            _build_step_metrics(
                len(steps) + 1, np.abs(scores - old_scores), scores, counts, converged
            )
        )
    return scores, steps


def _build_step_metrics(
    iteration: int,
    change: np.ndarray,
    scores: np.ndarray,
    counts: np.ndarray,
    converged: bool,
) -> StepMetrics:
    metrics = (
        counts @ change,
        np.sqrt(counts @ change**2),
        change.max(),
        counts @ scores,
    )
    return StepMetrics(iteration, *map(float, metrics), bool(converged))
