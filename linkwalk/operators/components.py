"""Weakly connected components of a graph. Score moves between components only by teleportation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import add_reverse_edges, canonicalize_endpoints
from linkwalk.operators.skew import Lookup, with_group_totals
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize


def weak_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``component`` (the smallest id in it) and ``component_size``.

    Edge direction and weights are ignored. Each iteration contracts vertices that select the same
    representative: the vertex with the lowest hash among themselves and their neighbours. Hashes
    are independent of graph topology, so even a long path shrinks by a constant factor per iteration.
    """
    graph.require_single()
    graph = graph.materialized()
    edges = graph.edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    mappings: list[Lookup] = []
    while True:
        mappings.append(_select_representatives(edges))
        contracted_edges, metrics = keep_and_measure(
            _contract_edges(edges, mappings[-1]),
            F.count("*").alias("n_edges"),
            keep=materialize,
        )
        discard(edges)
        edges = contracted_edges
        if not metrics["n_edges"]:
            break

    assignments = graph.vertices.select("id", F.col("id").alias("root"))
    for mapping in mappings:
        joined = mapping.join(assignments, ["root"], "left")
        assignments = joined.select("id", F.coalesce("leader", "root").alias("root"))
        if not mapping.is_small:
            assignments = materialize(assignments)
    component_aggs = [
        F.min("id").alias("component"),
        F.count("*").alias("component_size"),
    ]
    return with_group_totals(materialize(assignments), ["root"], *component_aggs).drop(
        "root"
    )


def _select_representatives(edges: DataFrame) -> Lookup:
    candidate = F.when(F.xxhash64("dst") < F.xxhash64("src"), F.col("dst")).otherwise(
        F.col("src")
    )
    representative = F.min_by(candidate, F.xxhash64(candidate)).alias("leader")
    representatives = (
        add_reverse_edges(edges).groupBy(F.col("src").alias("id")).agg(representative)
    )
    return Lookup(representatives.where(F.col("leader") != F.col("id")), ["id"])


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    joined = representatives.join_both_ends(edges, "left")
    remapped = joined.select(
        *(F.coalesce(f"{end}_leader", end).alias(end) for end in ("src", "dst"))
    )
    return (
        canonicalize_endpoints(remapped).where(F.col("src") != F.col("dst")).distinct()
    )
