"""Choose the damping factor whose ranking best explains observed visits.

A single run evaluates all candidates: the scores at any damping factor can be derived from the
iterations of a run at a higher one (see ``ranking.power``).
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.scores import union_with_key
from linkwalk.ranking.power import run_power_iteration
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import Ranking, Tolerance, Walk
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize

# Candidates are evenly spaced in 2 * artanh(sqrt(d)), where the fit's curvature is at most about 1,
# so this spacing reduces the best fit by less than 0.002.
_CANDIDATE_SPACING = 0.11
_STEPS_PER_CHECK = 8


class DampingFit(NamedTuple):
    """``fit`` is the visit-weighted mean of ``ln(N * score)``, which is 0 for uniform scores."""

    damping: float
    fit: float
    total_visits: float


def fit_damping(
    graph: Graph, visits: DataFrame, highest: float = 0.95, tolerance: float = 0.0005
) -> DampingFit | None:
    """Find the best damping factor from 0 to ``highest``, or return ``None`` if no vertex has visits.

    Iteration stops once the best candidate's fit has converged to within ``tolerance`` and no
    other candidate is still changing enough to exceed it.

    Args:
        visits: ``id`` and ``visits``, one row per page. Ids that are not in the graph are ignored.
    """
    if not 0 < highest < 1:
        raise ValueError(f"highest must lie between 0 and 1, not {highest}")
    ranking_graph = RankingGraph(graph)
    visited = visits.where(F.col("visits") > 0).join(
        ranking_graph.vertices, "id", "left_semi"
    )
    visited, metrics = keep_and_measure(visited, F.sum("visits").alias("total"))
    if not metrics["total"]:
        return None

    pending_scores: dict[str, DataFrame] = {}
    best_history: list[Row] = []

    def check_convergence(ranking: Ranking) -> bool:
        nonlocal visited
        pending_scores[f"step_{ranking.iterations}"] = ranking.scores
        if len(pending_scores) < _STEPS_PER_CHECK:
            return False
        visited = _with_step_columns(visited, pending_scores)
        pending_scores.clear()
        if ranking.iterations == _STEPS_PER_CHECK:
            return False
        candidates = _evaluate_candidates(visited, ranking_graph.n_vertices, highest)
        best = max(candidates, key=lambda candidate: candidate.fit)
        best_history.append(best)
        return all(
            candidate.fit + candidate.doubt <= best.fit + tolerance
            for candidate in candidates
        )

    never_stop = Tolerance(total=0.0)
    run_power_iteration(
        ranking_graph,
        [Walk(highest, stop=never_stop)],
        after_step=check_convergence,
        keep_steps=True,
    )
    return DampingFit(best_history[-1].damping, best_history[-1].fit, metrics["total"])


def _generate_candidates(highest: float) -> list[float]:
    span = 2 * math.atanh(math.sqrt(highest))
    n_intervals = math.ceil(span / _CANDIDATE_SPACING)
    return [
        round(math.tanh(span * i / n_intervals / 2) ** 2, 4) for i in range(n_intervals)
    ] + [highest]


def _with_step_columns(
    visited: DataFrame, step_scores: dict[str, DataFrame]
) -> DataFrame:
    """Add one score column per step to the visited pages, so that no step is shuffled twice."""
    columns = [
        F.max(F.when(F.col("step") == name, F.col("score"))).alias(name)
        for name in step_scores
    ]
    joined = materialize(
        visited.join(
            union_with_key(step_scores, "step", "string").groupBy("id").agg(*columns),
            "id",
        )
    )
    discard(visited)
    return joined


def _evaluate_candidates(
    visited: DataFrame, n_vertices: int, highest: float
) -> list[Row]:
    """Return each candidate's current ``fit`` and its error estimate, ``doubt``.

    The estimate is twice the remaining change extrapolated from the most recent steps.
    """
    step_columns = [name for name in visited.columns if name.startswith("step_")]
    df = visited.withColumn("damping", F.explode(F.lit(_generate_candidates(highest))))
    df = df.withColumn("ratio", F.col("damping") / highest)

    def log_score(columns: list[str]) -> Column:
        score_sql = columns[-1]
        for previous in reversed([f"{1 / n_vertices!r}D", *columns[:-1]]):
            score_sql = f"(1 - ratio) * {previous} + ratio * ({score_sql})"
        return F.log(n_vertices * F.expr(score_sql))

    new_log_score = log_score(step_columns)
    old_log_score = log_score(step_columns[:-_STEPS_PER_CHECK])
    decay = F.col("damping") ** _STEPS_PER_CHECK
    fit, change = (
        F.sum(F.col("visits") * x) / F.sum("visits")
        for x in (new_log_score, F.abs(new_log_score - old_log_score))
    )
    error_estimate = 2 * change * decay / (1 - decay)
    return sorted(
        df.groupBy("damping")
        .agg(fit.alias("fit"), error_estimate.alias("doubt"))
        .collect()
    )
