"""Score vertices from out-degrees alone in a single map-reduce pass over the edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed
from linkwalk.operators.skew import with_group_totals


def edge_contributions(graph: Graph, damping: float) -> DataFrame:
    """Return one message per edge: ``dst``, ``src`` and ``(1 - d) / N + d / out_degree(src)``."""
    contribution = _teleport_probability(graph, damping) + damping / F.col("out_degree")
    edges = to_directed(graph).edges.select("src", "dst")
    with_degrees = with_group_totals(edges, ["src"], F.count("*").alias("out_degree"))
    return with_degrees.select("dst", "src", contribution.alias("contribution"))


def contribution_scores(graph: Graph, messages: DataFrame, damping: float) -> DataFrame:
    """Return each vertex's ``n_messages`` and ``score``: ``(1 - d) / N + d * sum(contribution)``."""
    message_totals = messages.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("n_messages"), F.sum("contribution").alias("received")
    )
    score = _teleport_probability(graph, damping) + damping * zero_if_null("received")
    all_vertices = graph.vertices.select("id").join(message_totals, "id", "left")
    return all_vertices.select(
        "id", zero_if_null("n_messages").alias("n_messages"), score.alias("score")
    )


def _teleport_probability(graph: Graph, damping: float) -> Column:
    graph.require_single()
    return graph.vertices.agg(F.try_divide(F.lit(1 - damping), F.count("*"))).scalar()
