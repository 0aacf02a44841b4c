"""Convert the supported input formats to a common ``GraphInput``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from linkwalk.graph import Graph
from linkwalk.operators.build import graph_from_edges, get_rejected_edges, reverse_edges
from linkwalk.operators.neighbours import neighbour_graph
from linkwalk.operators.spatial import radius_graph, get_rejected_points
from linkwalk.runtime.lineage import materialize
from linkwalk.sources.archives import read_archived_graphs
from linkwalk.sources.gml import read_gml
from linkwalk.sources.matrices import graph_from_adjacency
from linkwalk.sources.results import ResultStore, checksum, compute_checksums


@dataclass(frozen=True)
class GraphInput:
    """The validated input to a job.

    Attributes:
        graph: The graph, or collection of graphs, built from the valid rows.
        rejected: The invalid rows, each with a rejection ``reason``.
        identity: An input fingerprint that prevents a restart from mixing results of different inputs.
    """

    graph: Graph
    rejected: DataFrame
    identity: list

    def open_store(self, output: str, **settings) -> ResultStore:
        """Reserve the output folder for this input and settings, and write ``quarantine`` if it is missing."""
        store = ResultStore(self.rejected.sparkSession, output)
        store.claim(input=self.identity, **settings)
        if not store.has("quarantine"):
            store.quarantine(self.rejected)
        return store


def edge_input(
    edges: DataFrame, vertices: DataFrame | None = None, directed: bool = True
) -> GraphInput:
    """Build a single-graph input from edge rows and an optional vertex table."""
    observation = Observation()
    rejected = materialize(
        get_rejected_edges(edges.observe(observation, checksum(edges)))
    )
    fingerprint = [
        directed,
        observation.get["checksum"],
        *([] if vertices is None else compute_checksums(vertices)),
    ]
    return GraphInput(
        graph_from_edges(edges, vertices, directed, stored=True), rejected, fingerprint
    )


def point_input(points: DataFrame, radius: float) -> GraphInput:
    """Build a single-graph input connecting points within ``radius`` of each other."""
    graph = radius_graph(points, radius).materialized()
    return GraphInput(
        graph, get_rejected_points(points), [radius, compute_checksums(points)]
    )


def knn_graph_input(points: DataFrame, k: int) -> GraphInput:
    """Build a single-graph input with edges from each point to its ``k`` nearest neighbours."""
    graph = neighbour_graph(points, k).materialized()
    return GraphInput(
        graph, get_rejected_points(points), ["nearest", k, compute_checksums(points)]
    )


def archive_input(archives: DataFrame) -> GraphInput:
    """Build an input with one graph per valid ZIP archive."""
    documents = read_archived_graphs(archives).materialized()
    return GraphInput(documents.graph, documents.rejected, compute_checksums(archives))


def gml_input(texts: DataFrame, skip_lines: int = 0) -> GraphInput:
    """Build an input with one graph per valid GML document."""
    documents = read_gml(texts, skip_lines).materialized()
    return GraphInput(
        documents.graph, documents.rejected, [skip_lines, compute_checksums(texts)]
    )


def matrix_input(matrix_rows: DataFrame, column_is_source: bool = False) -> GraphInput:
    """Build an input with one graph per valid adjacency matrix."""
    graphs, rejected = graph_from_adjacency(matrix_rows)
    oriented_graphs = reverse_edges(graphs) if column_is_source else graphs
    return GraphInput(
        oriented_graphs, rejected, [column_is_source, compute_checksums(matrix_rows)]
    )
