"""Compute hub and authority scores with the HITS algorithm (Kleinberg, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.ranking.links import Links
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import MAX_ITERATIONS, Tolerance
from linkwalk.runtime.lineage import checkpoint, discard, keep_and_measure
from linkwalk.runtime.session import rebind_to_session

# Maps each score column to the score it is summed from and the degree column that gives its fan-out.
_ROLES = {"authority": ("hub", "in_degree"), "hub": ("authority", "out_degree")}


def hubs_and_authorities(
    graph: Graph,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Return each vertex's ``authority`` and ``hub`` scores, with the run's ``iterations`` and ``converged``.

    Each iteration sums hub scores over incoming edges to get authority scores, then sums those over
    outgoing edges to get hub scores. Each set is normalized to sum to 1, and edge weights are ignored.
    The result is empty if the graph has no edges.
    """
    if max_iterations < 1:
        raise ValueError(f"max_iterations must be at least 1, not {max_iterations}")
    ranking_graph = RankingGraph(graph, weights=())
    initial_score = 1 / max(ranking_graph.n_vertices, 1)
    state = ranking_graph.vertices.withColumns(
        dict.fromkeys(_ROLES, F.lit(initial_score))
    )
    iterations = 0
    converged = False
    total = ranking_graph.n_edges * initial_score
    with ranking_graph.links() as forward_links, ranking_graph.links(
        backwards=True
    ) as reverse_links:
        state = checkpoint(
            rebind_to_session(state, forward_links.session).repartition("id")
        )
        while total and not converged and iterations < max_iterations:
            iterations, converged = iterations + 1, True
            for score_col, links in (
                ("authority", forward_links),
                ("hub", reverse_links),
            ):
                state, metrics = _run_half_step(
                    state, links, score_col, total, tolerance
                )
                total, converged = metrics["total"], converged and tolerance.is_met(
                    metrics["n_moving"], metrics["l1"]
                )
    run_stats = {"iterations": F.lit(iterations), "converged": F.lit(converged)}
    scores = state.where(F.lit(iterations > 0)).select("id", *_ROLES)
    return rebind_to_session(scores, ranking_graph.vertices.sparkSession).withColumns(
        run_stats
    )


def _run_half_step(
    state: DataFrame, links: Links, score_col: str, total: float, tolerance: Tolerance
) -> tuple[DataFrame, dict]:
    """Update one score column, observing the next half-step's normalization total to avoid a second job."""
    source_col, degree_col = _ROLES[score_col]
    incoming_scores = (
        links.follow(state.select("id", source_col))
        .groupBy(F.col("dst").alias("id"))
        .sum(source_col)
    )
    previous_state = state.drop("old").withColumnRenamed(score_col, "old")
    normalized_score = (F.zeroifnull(F.max(score_col)) / total).alias(score_col)
    grouped = previous_state.unionByName(
        incoming_scores.toDF("id", score_col), allowMissingColumns=True
    ).groupBy("id")
    abs_delta = F.abs(F.col(score_col) - F.col("old"))
    passthrough_cols = [
        name for name in state.columns if name not in ("id", "old", score_col)
    ]
    next_state, metrics = keep_and_measure(
        grouped.agg(
            normalized_score,
            *(F.max(name).alias(name) for name in ("old", *passthrough_cols)),
        ),
        F.sum(F.col(score_col) * F.col(degree_col)).alias("total"),
        F.count_if(tolerance.is_moving(abs_delta, F.col("old"))).alias("n_moving"),
        F.sum(abs_delta).alias("l1"),
    )
    discard(state)
    return next_state, metrics
