"""Export ranked graphs for visualization."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkwalk.operators.prepare import drop_sinks
from linkwalk.operators.report import scored_graph
from linkwalk.plans.inputs import GraphInput
from linkwalk.ranking.collection import Study, run_study
from linkwalk.ranking.walk import DAMPING, MAX_ITERATIONS, Walk
from linkwalk.sources.results import ResultStore


def export_scored_graph(
    source: GraphInput,
    output: str,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
    attribute: str = "club",
) -> ResultStore:
    """Prune and rank the graph, then write its ``arcs`` and its ``vertices`` with scores and display labels."""
    study = Study("damping", "double", {float(damping): Walk(damping, max_iterations)})
    store = source.open_store(
        output, job="picture", limit=max_iterations, attribute=attribute
    )
    graph = drop_sinks(source.graph)
    ranked_graph = scored_graph(graph, run_study(graph, study).scores, attribute)
    store.write(
        "arcs",
        ranked_graph.edges.withColumn("damping", F.lit(float(damping))),
        "damping",
    )
    store.write("vertices", ranked_graph.vertices, "damping")
    return store
