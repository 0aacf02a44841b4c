"""Monte Carlo estimation of link rank, for a fast approximate ranking of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.draws import uniform_draw
from linkwalk.graph import Graph
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import DAMPING
from linkwalk.runtime.lineage import discard, keep_and_measure
from linkwalk.runtime.session import rebind_to_session

# Stop once the projected remaining visits are at most these fractions of the visits so far, both
# overall and, at the current rate, for each frequently visited vertex.
_REMAINDER_OVERALL = 0.02
_REMAINDER_PER_VERTEX = 0.06
_MANY_VISITS_PER_WALK = 10


def random_walk_rank(
    graph: Graph, walks_per_vertex: int = 1000, damping: float = DAMPING, seed: int = 0
) -> DataFrame:
    """Simulate random walks from every vertex and return each vertex's share of visits as ``estimate``.

    A walk terminates instead of teleporting. Walkers are stored as a count per vertex and distributed
    over its out-links by stochastic rounding, so all walkers on a hub occupy a single row and more
    walks add no work. Results are deterministic for a given seed.
    """
    if not 0 <= damping < 1 or walks_per_vertex < 1:
        raise ValueError(
            "walks need a damping from 0 to below 1, and at least one walk per vertex"
        )
    prepared = RankingGraph(graph)
    walkers = F.col("walkers")
    visits = F.col("visits")
    draw = uniform_draw("id", "dst", "visits", F.lit(seed))
    outgoing_walkers = F.floor(damping * walkers * F.col("weight") + draw).alias(
        "walkers"
    )
    remaining_visits = walkers * damping / (1 - damping)
    clamped_visits = F.greatest(visits, F.lit(_MANY_VISITS_PER_WALK * walks_per_vertex))
    should_continue = F.bool_or(
        remaining_visits > _REMAINDER_PER_VERTEX * clamped_visits
    ) | (F.sum(remaining_visits) > _REMAINDER_OVERALL * F.sum(visits))
    sum_exprs = [F.sum(walkers).alias("walkers"), F.sum(visits).alias("visits")]
    metric_exprs = [should_continue.alias("busy"), F.sum(visits).alias("n_visits")]

    initial_count = F.lit(walks_per_vertex).cast("long")
    state = prepared.vertices.select(
        "id", initial_count.alias("walkers"), initial_count.alias("visits")
    )
    with prepared.links() as links:
        state = rebind_to_session(state, links.session)
        while True:
            transitions = (
                links.follow(state).select("dst", outgoing_walkers).where("walkers > 0")
            )
            combined = state.selectExpr("id", "0L AS walkers", "visits").union(
                transitions.selectExpr("dst", "walkers", "walkers")
            )
            previous_state = state
            state, metrics = keep_and_measure(
                combined.groupBy("id").agg(*sum_exprs), *metric_exprs
            )
            discard(previous_state)
            if not metrics["busy"]:
                break
    estimates = state.select(
        "id", (visits / float(metrics["n_visits"] or 1)).alias("estimate")
    )
    return rebind_to_session(estimates, prepared.vertices.sparkSession)
