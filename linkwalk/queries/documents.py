"""Queries that load graphs from ZIP archives, GML documents and adjacency matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.plans.ingest import ArchiveCatalog
from linkwalk.runtime.lineage import scratch_folder
from linkwalk.sources import archives, matrices
from linkwalk.sources.gml import GmlCollection, read_gml
from linkwalk.sources.results import ResultStore
from linkwalk.sources.tables import read_table


def _read_valid_documents(spark: SparkSession, folder: str) -> GmlCollection:
    documents = read_gml(read_table(spark, folder, "gml_docs")).materialized()
    ResultStore.scratch(spark).quarantine(documents.rejected)
    return documents


def read_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the description and GML files from the archives as text."""
    archives_df = read_table(spark, folder, "archives")
    ResultStore.scratch(spark).quarantine(
        archives.find_unreadable_archives(archives_df)
    )
    return archives.read_zip_members(archives_df)


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archives into a graph catalog and return the status of each file."""
    catalog = ArchiveCatalog(spark, scratch_folder(spark, "catalog"))
    catalog.load(read_table(spark, folder, "archives"))
    return catalog.report()


def gml_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each GML document's validation status and failure reason, if any."""
    return read_gml(read_table(spark, folder, "gml_docs")).report


def read_gml_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of valid documents, with attributes as ``key=value`` strings sorted by key."""
    entries = F.sort_array(F.map_entries("attributes"))
    attributes = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    vertices = _read_valid_documents(spark, folder).vertices
    return vertices.select(
        "graph_id", "label", "node_id", attributes.alias("attributes")
    )


def read_gml_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aggregated edges of valid documents, with vertex labels as endpoints."""
    return _read_valid_documents(spark, folder).edges


def read_archived_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the directed edges from each valid archive's GML file, skipping its header line."""
    return archives.read_archived_graphs(
        read_table(spark, folder, "archives")
    ).graph.edges


def graph_from_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the non-zero entries of valid adjacency matrices to edges from row to column."""
    graphs, rejected = matrices.graph_from_adjacency(
        read_table(spark, folder, "adjacency")
    )
    ResultStore.scratch(spark).quarantine(rejected)
    return graphs.edges


GRAPH_FROM_ADJACENCY_SQL = """
WITH sound AS (
    SELECT matrix_id FROM (SELECT *, count(*) OVER (PARTITION BY matrix_id) AS n FROM adjacency)
    GROUP BY matrix_id, n
    HAVING list_sort(list(row_no)) = range(n) AND n = count(*) FILTER (
        len(cells) = n AND len([cell FOR cell IN cells IF isfinite(cell) AND cell >= 0]) = n))
SELECT * FROM (
    SELECT matrix_id, row_no AS src, generate_subscripts(cells, 1) - 1 AS dst, unnest(cells) AS weight
    FROM adjacency JOIN sound USING (matrix_id))
WHERE weight <> 0"""
