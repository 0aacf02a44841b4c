"""Ingest files into stored graph tables. Loads are atomic and safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.operators.build import merge_edges
from linkwalk.operators.prepare import prepare_graph
from linkwalk.operators.scores import union_with_key
from linkwalk.operators.skew import Lookup
from linkwalk.plans.inputs import GraphInput
from linkwalk.runtime.lineage import discard, materialize
from linkwalk.sources.archives import read_archived_graphs
from linkwalk.sources.edge_files import EDGE_FILE_SCHEMA, read_edge_lines
from linkwalk.sources.gml import OK
from linkwalk.sources.results import compute_checksums
from linkwalk.sources.snapshots import Snapshot, SnapshotStore


class ArchiveCatalog:
    """A catalog of graphs loaded from archives. Reads return only the latest load of each ``path``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = SnapshotStore(spark, folder)

    def load(self, archives: DataFrame) -> None:
        """Load the graphs from an archive table, and quarantine files without a valid graph."""
        documents = read_archived_graphs(archives).materialized()
        tables = {
            "files": documents.report.select("path", "status", "directed"),
            "vertices": documents.vertices,
            "edges": documents.edges,
            "quarantine": documents.rejected,
        }
        self._loads.save(tables)
        discard(documents.documents)

    def table(self, name: str) -> DataFrame:
        """Return the current ``files``, ``vertices``, ``edges`` or ``quarantine`` table."""
        snapshots = list(self._loads.newest_first())
        if not snapshots:
            raise FileNotFoundError(f"nothing has been loaded into {self._loads.path}")
        if len(snapshots) == 1:
            return snapshots[0].table(name)
        files, table_df = (
            union_with_key(
                {snapshot.number: snapshot.table(table) for snapshot in snapshots},
                "load",
                "int",
            )
            for table in ("files", name)
        )
        latest_loads = Lookup(
            files.groupBy("path").agg(F.max("load").alias("load")), ["path", "load"]
        )
        return latest_loads.join(table_df, how="left_semi").drop("load")

    def report(self) -> DataFrame:
        """Return each file's status and, if ok, its stored ``n_vertices``, ``n_edges`` and ``total_weight``."""
        vertex_counts = (
            self.table("vertices").groupBy("path").agg(F.count("*").alias("n_vertices"))
        )
        agg_exprs = [
            F.count("*").alias("n_edges"),
            F.sum("weight").alias("total_weight"),
        ]
        edge_stats = self.table("edges").groupBy("path").agg(*agg_exprs)
        file_stats = (
            self.table("files")
            .join(vertex_counts, "path", "left")
            .join(edge_stats, "path", "left")
        )
        metric_columns = ("n_vertices", "n_edges", "total_weight")
        return file_stats.withColumns(
            {c: F.when(F.col("status") == OK, zero_if_null(c)) for c in metric_columns}
        )


def ingest_edge_files(
    spark: SparkSession, folder: str, output: str, schema: str = EDGE_FILE_SCHEMA
) -> Snapshot:
    """Load a folder of CSV files into a merged ``edges`` table, writing rejected lines to ``quarantine``.

    The write is skipped if the schema and input lines are unchanged since the last load.
    """
    lines = materialize(read_edge_lines(spark, folder, schema))
    fingerprint = [schema, compute_checksums(lines.select("line"))]
    snapshot_store = SnapshotStore(spark, output)
    snapshot = snapshot_store.latest()
    if snapshot is None or snapshot.note["input"] != fingerprint:
        is_valid = F.col("status") == OK
        tables = {
            "edges": merge_edges(lines.where(is_valid), F.count("*").alias("n_rows")),
            "quarantine": lines.where(~is_valid).select("line", "status"),
        }
        snapshot = snapshot_store.save(tables, input=fingerprint)
    discard(lines)
    return snapshot


def summarize_load_status(snapshot: Snapshot) -> DataFrame:
    """Return ``n_rows`` per ``status`` for a load, plus ``n_edges`` and ``total_weight`` for status ok."""
    accepted_stats = (
        snapshot.table("edges")
        .groupBy(F.lit(OK).alias("status"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_edges"),
            F.sum("weight").alias("total_weight"),
        )
    )
    rejected_stats = (
        snapshot.table("quarantine").groupBy("status").agg(F.count("*").alias("n_rows"))
    )
    return accepted_stats.unionByName(rejected_stats, allowMissingColumns=True)


def store_prepared_graph(source: GraphInput, output: str) -> Snapshot:
    """Store the indexed, pruned ``vertices`` and ``edges`` with the ``labels`` and ``quarantine`` tables."""
    graph, labels = prepare_graph(source.graph)
    tables = {"vertices": graph.vertices, "edges": graph.edges, "labels": labels}
    return SnapshotStore(labels.sparkSession, output).save(
        {**tables, "quarantine": source.rejected}
    )
