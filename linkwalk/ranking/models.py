"""Ranking models for a single graph of any size. An undirected edge counts as two directed edges."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import ATOL, RTOL, is_amount
from linkwalk.graph import Graph
from linkwalk.operators.build import edge_weight
from linkwalk.operators.degrees import degree_column
from linkwalk.operators.ordering import iter_row_batches, leaders
from linkwalk.operators.prepare import drop_sinks
from linkwalk.operators.scores import union_with_key
from linkwalk.operators.skew import with_group_totals
from linkwalk.ranking.power import MAX_CONCURRENT_RUNS, run_power_iteration
from linkwalk.ranking.retention import rank_by_retention
from linkwalk.ranking.terrain import (
    PackedGraph,
    PreparedGraph,
    RankingGraph,
    open_link_layout,
)
from linkwalk.ranking.walk import (
    DAMPING,
    MAX_ITERATIONS,
    MAPREDUCE_MAX_ITERATIONS,
    MAPREDUCE_THRESHOLD,
    Accuracy,
    Ranking,
    RankingError,
    Tolerance,
    Walk,
    is_normalized,
)
from linkwalk.runtime.lineage import (
    AppendOnlyTable,
    checkpoint,
    discard,
    materialize,
    temporary_tables,
)

K = TypeVar("K", bound=Hashable)

# Score oscillations between two vertices mostly cancel out over several iterations.
_STEPS_PER_CHECK = 4


def rank_many(
    graph: Graph | PreparedGraph, walks: Mapping[K, Walk]
) -> dict[K, Ranking]:
    """Compute several rankings, sharing the graph layout and iterations. Equal walks are deduplicated."""
    prepared = _ensure_prepared(graph, walks.values())
    unique_walks = list(dict.fromkeys(walks.values()))
    rankings = {
        walk: rank_by_retention(prepared, walk) for walk in unique_walks if walk.retain
    }
    if link_walks := [walk for walk in unique_walks if not walk.retain]:
        rankings |= zip(
            link_walks, run_power_iteration(prepared, link_walks), strict=True
        )
    return {
        key: replace(rankings[walk], n_edges=prepared.n_edges)
        for key, walk in walks.items()
    }


def rank(graph: Graph | PreparedGraph, walk: Walk) -> Ranking:
    """Compute the ranking for a single walk configuration."""
    return rank_many(graph, {walk: walk})[walk]


def link_rank(
    graph: Graph | PreparedGraph,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
    rtol: float = RTOL,
    atol: float = ATOL,
) -> Ranking:
    """Compute weighted link rank with uniform teleports. Dangling vertices teleport, so scores sum to 1."""
    return rank(graph, Walk(damping, max_iterations, Tolerance(rtol, atol)))


def link_rank_no_inlinks(
    graph: Graph, damping: float = DAMPING, max_iterations: int = MAX_ITERATIONS
) -> Ranking:
    """Compute link rank, redistributing from vertices without in-links instead. The total mass drifts."""
    return rank(graph, Walk(damping, max_iterations, correction="no_inlinks"))


def in_degree_rank(
    graph: Graph, damping: float = DAMPING, max_iterations: int = MAX_ITERATIONS
) -> Ranking:
    """Compute normalized scores where each vertex retains score in proportion to its in-degree."""
    return rank(graph, Walk.named("in_degree", damping, max_iterations)).normalized()


def out_degree_rank(
    graph: Graph, damping: float = DAMPING, max_iterations: int = MAX_ITERATIONS
) -> Ranking:
    """Compute normalized scores where each vertex retains score in proportion to its out-degree."""
    return rank(graph, Walk.named("out_degree", damping, max_iterations)).normalized()


def degree_teleport_rank(
    graph: Graph,
    direction: str,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> Ranking:
    """Compute link rank with teleport probabilities proportional to the ``in`` or ``out`` degree."""
    return rank(graph, Walk(damping, max_iterations, jump=degree_column(direction)))


def mapreduce_rank(
    graph: Graph,
    damping: float = DAMPING,
    max_iterations: int = MAPREDUCE_MAX_ITERATIONS,
    threshold: float = MAPREDUCE_THRESHOLD,
) -> Ranking:
    """Drop sinks and rank the graph without weights until the L1 change is below ``threshold``."""
    walk = Walk.by_messages(damping, max_iterations, threshold)
    return rank(drop_sinks(graph), walk)


def rank_graph(
    graph: Graph,
    damping: float = DAMPING,
    max_iterations: int | None = None,
    jump: str = "traditional",
    correction: str = "dangling",
    normalize: bool = True,
    stop: Tolerance | Accuracy = Tolerance(),
) -> Ranking:
    """Drop sinks and rank the graph under a named teleport model, with scores that sum to 1.

    If ``normalize`` is false, return the raw scores, raising ``RankingError`` unless they sum to 1.
    """
    walk = Walk.named(jump, damping, max_iterations, stop, correction=correction)
    ranking = rank(drop_sinks(graph), walk)
    if normalize:
        return ranking.normalized()
    if ranking.steps and not is_normalized(ranking.mass):
        raise RankingError(f"the scores total {ranking.mass} instead of 1")
    return ranking


def with_vertex_columns(graph: Graph, columns: DataFrame) -> Graph:
    """Add vertex attributes to the graph. Every ``id`` in ``columns`` must be an existing vertex."""
    attributes = (
        columns if graph.listed is None else graph.listed.join(columns, "id", "full")
    )
    return replace(graph, listed=attributes)


def with_initial_scores(graph: Graph, scores: DataFrame) -> Graph:
    """Add a ``start`` vertex column holding the given scores, normalized to sum to 1.

    Vertices without a score get 0, and scores for unknown ids are ignored. If the remaining scores
    have no positive total, every vertex gets 1/N.
    """
    graph = graph.materialized()
    return replace(
        graph,
        listed=_with_start_column(graph.vertices.select("id"), scores),
        all_listed=True,
    )


def _with_start_column(vertices: DataFrame, scores: DataFrame) -> DataFrame:
    joined = checkpoint(vertices.join(scores.select("id", "score"), "id", "left"))
    with_totals = with_group_totals(
        joined, [], F.sum("score").alias("total"), F.count("*").alias("n")
    )
    normalized_score = F.when(
        F.col("total") > 0, F.zeroifnull("score") / F.col("total")
    )
    return with_totals.select(
        *vertices.columns, normalized_score.otherwise(1 / F.col("n")).alias("start")
    )


def link_rank_step(
    graph: Graph,
    scores: DataFrame,
    damping: float = DAMPING,
    correction: str = "dangling",
) -> DataFrame:
    """Run one iteration from the given vertex scores, without normalizing them."""
    initialized = with_vertex_columns(
        graph, scores.select("id", F.col("score").alias("start"))
    )
    return rank(
        initialized, Walk(damping, 1, correction=correction, start="start")
    ).scores


def rank_to_accuracy(
    graph: Graph,
    error: float,
    damping: float = DAMPING,
    warm_start: DataFrame | None = None,
) -> Ranking:
    """Compute link rank with every score within relative ``error`` of its exact value, at any graph size.

    Args:
        warm_start: Scores from an earlier version of the graph, used to speed up convergence.
    """
    if warm_start is None:
        return rank(graph, Walk.to_accuracy(error, damping))
    prepared = RankingGraph(graph, for_steps=True)
    initialized = prepared.with_vertices(
        _with_start_column(prepared.vertices, warm_start)
    )
    return rank(initialized, Walk.to_accuracy(error, damping, "start"))


def rank_until_top_k_converges(
    graph: Graph | PreparedGraph, k: int, error: float, damping: float = DAMPING
) -> Ranking:
    """Iterate until the scores near or above the ``k``-th highest are within relative ``error``.

    The L1 change contracts by at least the damping factor per iteration, so the change over the last
    few iterations bounds all remaining change. Mass is conserved, so no vertex can gain or lose more
    than half of that. The run stops once this bound is within the error allowed for the ``k``-th score,
    or once the ``rank_to_accuracy`` criterion is met. Both bounds hold on any graph.

    Measuring that change joins all scores, so it is skipped when the first of those iterations alone
    proves the change too large, even for the upper bound on the ``k``-th score.
    """
    if k < 1 or error <= 0:
        raise ValueError("k and error must be positive")
    walk, decay = Walk.to_accuracy(min(error, 0.05), damping), damping**_STEPS_PER_CHECK
    score_history: list[DataFrame] = []
    kth_upper_bound = math.inf

    def has_top_k_converged(ranking: Ranking) -> bool:
        nonlocal kth_upper_bound
        if ranking.iterations % _STEPS_PER_CHECK:
            return False
        score_history.append(materialize(ranking.scores))
        if len(score_history) == 1:
            return False
        converged = False
        if (
            ranking.steps[-_STEPS_PER_CHECK].l1 * decay / (1 + damping) / 2
            <= error * kth_upper_bound
        ):
            l1_change, kth_score = _l1_change_and_kth_score(*score_history, k)
            error_bound = l1_change * decay / (1 - decay) / 2
            converged, kth_upper_bound = (
                error_bound <= error * (kth_score - error_bound),
                kth_score + error_bound,
            )
        discard(score_history.pop(0))
        return converged

    (ranking,) = run_power_iteration(
        _ensure_prepared(graph, [walk]), [walk], has_top_k_converged
    )
    last = [step._replace(converged=True) for step in ranking.steps[-1:]]
    return replace(ranking, steps=(*ranking.steps[:-1], *last))


def _l1_change_and_kth_score(
    previous_scores: DataFrame, scores: DataFrame, k: int
) -> tuple[float, float]:
    """Return the L1 distance between two sets of scores, and the ``k``-th highest in ``scores``."""
    kth_score = leaders(scores, k, [F.desc("score"), "id"]).agg(F.min("score")).scalar()
    l1_change = F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved")
    return (
        scores.join(previous_scores.toDF("id", "before"), "id")
        .agg(l1_change)
        .select("moved", kth_score)
        .first()
    )


def estimate_top_ranked(
    graph: Graph | PreparedGraph, k: int, error: float = 0.04, damping: float = DAMPING
) -> DataFrame:
    """Return ``position``, ``id`` and ``estimate`` for the top ``k``. See ``rank_until_top_k_converges``."""
    top_k = leaders(
        rank_until_top_k_converges(graph, k, error, damping).scores,
        k,
        [F.desc("score"), "id"],
    )
    return top_k.select("position", "id", F.col("score").alias("estimate"))


def target_weights(targets: DataFrame, *by: str) -> DataFrame:
    """Sum the finite, positive weights per ``id`` and ``by`` columns. Missing weights default to 1."""
    weighted = targets.withColumn("weight", edge_weight(targets))
    valid_targets = weighted.where(is_amount(F.col("weight")) & (F.col("weight") > 0))
    return valid_targets.groupBy(*by, "id").agg(F.sum("weight").alias("weight"))


def personalized_rank(
    graph: Graph | PreparedGraph,
    targets: DataFrame,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute one ranking per ``topic``, teleporting to its targets in proportion to their weights.

    The link layout is built once and reused for each batch of topics.

    Args:
        targets: ``topic``, ``id`` and optional ``weight``. Rows with an unknown vertex or without a
            finite, positive weight are ignored; weights of duplicate rows are summed.
    """
    base_walk = Walk(damping, max_iterations)
    prepared = _ensure_prepared(graph, [base_walk])
    topic_weights = target_weights(targets.dropna(subset="topic"), "topic")
    valid_targets = materialize(
        topic_weights.join(prepared.vertices, "id", "left_semi")
    )
    results = AppendOnlyTable()
    empty_ranking = Ranking(
        valid_targets.select("id", F.col("weight").alias("score")).limit(0), (), 0
    )
    results.append(
        union_with_key({None: empty_ranking.with_outcome()}, "topic", "string")
    )
    with open_link_layout(prepared) as links:
        for batch in iter_row_batches(
            valid_targets.select("topic").distinct(), MAX_CONCURRENT_RUNS
        ):
            topic_columns = {row.topic: f"jump_{i}" for i, row in enumerate(batch)}
            batch_targets = valid_targets.where(F.col("topic").isin(*topic_columns))
            teleport_weights = (
                batch_targets.groupBy("id")
                .pivot("topic", list(topic_columns))
                .sum("weight")
                .toDF("id", *topic_columns.values())
            )
            walks = [replace(base_walk, jump=name) for name in topic_columns.values()]
            with temporary_tables():
                vertices = prepared.vertices.join(teleport_weights, "id", "left")
                rankings = run_power_iteration(
                    PackedGraph(vertices, prepared.n_vertices, links), walks
                )
                outcomes = {
                    topic: r.with_outcome()
                    for topic, r in zip(topic_columns, rankings, strict=True)
                }
                results.append(union_with_key(outcomes, "topic", "string"))
    return results.read()


def _ensure_prepared(
    graph: Graph | PreparedGraph, walks: Iterable[Walk]
) -> PreparedGraph:
    return RankingGraph.for_walks(graph, walks) if isinstance(graph, Graph) else graph
