"""Prepare a graph for ranking: convert it to a directed graph, index its vertices and drop sinks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import (
    graph_from_edges,
    get_large_edge_log,
    canonicalize_endpoints,
    subgraph_from_log,
    to_directed,
)
from linkwalk.operators.ordering import with_positions
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import mark_as_view, materialize


def index_vertices(graph: Graph) -> DataFrame:
    """Return a mapping from ``label`` (the vertex key) to a 0-based ``id``, assigned in key order."""
    numbered = with_positions(graph.vertices.select(*graph.key), ["id"], graph.by)
    vertex_index = F.col("position") - 1
    return numbered.select(
        *graph.by, F.col("id").alias("label"), vertex_index.alias("id")
    )


def relabel_graph(graph: Graph, labels: DataFrame) -> Graph:
    """Replace each vertex key with its ``id`` from ``labels``, preserving all attributes."""
    id_lookup = Lookup(labels.withColumnRenamed("id", "number"), [*graph.by, "label"])
    endpoints = {end: F.col(f"{end}_number") for end in ("src", "dst")}
    edges = (
        id_lookup.join_both_ends(graph.edges)
        .withColumns(endpoints)
        .select(*graph.edges.columns)
    )
    edges = edges if graph.directed else canonicalize_endpoints(edges)
    if graph.listed is None:
        return replace(graph, edges=edges)
    vertices = id_lookup.join(graph.listed, graph.key, prefix="_").withColumn(
        "id", F.col("_number")
    )
    return replace(graph, edges=edges, listed=vertices.select(*graph.listed.columns))


def restore_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each numeric ``id`` with its original ``label``."""
    join_keys = [name for name in labels.columns if name != "label"]
    return labels.join(scores, join_keys).drop("id")


def drop_sinks(graph: Graph) -> Graph:
    """Remove vertices with no outgoing edges, along with their incoming edges, in a single pass.

    Self-loops and zero-weight edges count as outgoing edges. Vertices that become sinks as a result
    are kept; ``dead_ends.peel_sinks`` handles iterative removal. In an undirected graph, only
    isolated vertices are removed.
    """
    if (edge_log := get_large_edge_log(graph)) and edge_log.among is None:
        sources = Lookup(edge_log.rows.selectExpr("src AS id").distinct(), ["id"])
        remaining = (
            sources.table
            if graph.listed is None
            else sources.table.join(graph.listed, "id", "left")
        )
        return subgraph_from_log(
            edge_log, sources.join(edge_log.rows, ["dst"], "left_semi"), remaining
        )
    edges = materialize(graph.edges)
    if graph.directed:
        sources = Lookup(
            edges.select(*graph.by, F.col("src").alias("id")).distinct(), graph.key
        )
        edges = sources.join(edges, [*graph.by, "dst"], "left_semi").select(
            *edges.columns
        )
        edges = mark_as_view(edges) if sources.is_small else edges
        remaining = sources.table
    else:
        remaining = Graph(edges, by=graph.by).vertices
    if graph.listed is not None:
        remaining = remaining.join(graph.listed, graph.key, "left")
    return replace(graph, edges=edges, listed=remaining, all_listed=True)


def prepare_graph(graph: Graph) -> tuple[Graph, DataFrame]:
    """Return the pruned graph with numeric ids, and a label mapping that includes dropped vertices."""
    graph = graph.materialized()
    labels = index_vertices(graph)
    return to_directed(drop_sinks(relabel_graph(graph, labels))), labels


def collapse_by_attribute(graph: Graph, attribute: str) -> Graph:
    """Merge vertices with the same ``attribute`` value into one vertex keyed by that value.

    Edges within a group become a self-loop. Vertices with a null value are dropped with their edges.
    """
    group_lookup = Lookup(
        graph.attribute(attribute).dropna().toDF(*graph.key, "group"), graph.key
    )
    endpoints = {end: F.col(f"{end}_group") for end in ("src", "dst")}
    edges = group_lookup.join_both_ends(graph.edges).withColumns(endpoints)
    return graph_from_edges(edges, directed=graph.directed, by=graph.by)
