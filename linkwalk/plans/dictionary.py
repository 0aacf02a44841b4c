"""A persistent dictionary of dense vertex ids. Adding keys never renumbers stored graphs or scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.ordering import iter_row_batches, with_positions
from linkwalk.operators.prepare import relabel_graph
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import keep_and_measure, materialize, temporary_tables
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)


class VertexDictionary:
    """An append-only mapping of keys to consecutive ids from 0. Supports one writer at a time.

    Each load appends its new keys as a separate snapshot, which is visible only once complete.
    Existing entries are never rewritten, and an interrupted load consumes no ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = SnapshotStore(spark, folder)

    def size(self) -> int:
        """Return the number of keys, which is also the next available id."""
        latest = self._versions.latest()
        return latest.note["first_id"] + latest.note["n_keys"] if latest else 0

    def add(self, keys: DataFrame, load_name: str) -> int:
        """Assign the next available ids to new keys, in key order, and return the number added.

        Nulls and duplicates are ignored, so loads are idempotent. A load small enough to broadcast
        scans the dictionary without shuffling it, and id assignment is distributed across the cluster.

        Args:
            keys: A single integer or string column, with the same type in every load.
            load_name: The ``first_load`` value for the new entries.
        """
        labels = keys.toDF("label").dropna().distinct()
        first_id = self.size()
        is_first_load = self._versions.latest() is None
        with temporary_tables():
            if not is_first_load:
                stored = self.entries().select("label")
                if stored.dtypes != labels.dtypes:
                    raise ValueError(
                        f"the stored keys are {stored.dtypes[0][1]}, not {labels.dtypes[0][1]}"
                    )
                incoming = Lookup(labels, ["label"])
                labels = incoming.table.join(
                    incoming.join(stored, how="left_semi"), "label", "left_anti"
                )
            new_labels, metrics = keep_and_measure(
                labels, F.count("*").alias("n_keys"), keep=materialize
            )
            if metrics["n_keys"] or is_first_load:
                vertex_id = (F.col("position") + (first_id - 1)).alias("id")
                entries = with_positions(new_labels, ["label"]).select(
                    "label", vertex_id
                )
                entries = entries.withColumn("first_load", F.lit(load_name))
                self._versions.save(
                    {"entries": entries}, load=load_name, first_id=first_id, **metrics
                )
        logger.info(
            "load %s added %d keys to %d", load_name, metrics["n_keys"], first_id
        )
        return metrics["n_keys"]

    def add_by_quarter(self, edges: DataFrame, time_column: str) -> None:
        """Add edge endpoints in one load per quarter (e.g. ``2025-Q1``), followed by an ``undated`` load."""
        quarter = F.year(time_column) * 4 + F.quarter(time_column) - 1
        endpoints = edges.select(
            F.explode(F.array("src", "dst")).alias("label"), quarter.alias("quarter")
        )
        with temporary_tables():
            labels_by_quarter = materialize(
                endpoints.distinct().sortWithinPartitions("quarter")
            )
            for batch in iter_row_batches(
                labels_by_quarter.select("quarter").dropna().distinct(), 1000
            ):
                for (quarter_index,) in batch:
                    labels = labels_by_quarter.where(
                        F.col("quarter") == quarter_index
                    ).select("label")
                    self.add(labels, f"{quarter_index // 4}-Q{quarter_index % 4 + 1}")
            self.add(
                labels_by_quarter.where(F.isnull("quarter")).select("label"), "undated"
            )

    def entries(self) -> DataFrame:
        """Read ``label``, ``id`` and ``first_load`` for every key, in a single scan across all loads."""
        if not (snapshots := list(self._versions.newest_first())):
            raise FileNotFoundError(f"{self._versions.path} holds no dictionary yet")
        reader = self._spark.read.schema(snapshots[0].table("entries").schema)
        return reader.parquet(*(f"{snapshot.path}/entries" for snapshot in snapshots))

    def loads(self) -> DataFrame:
        """Return each stored ``load`` with its ``first_id`` and the number of keys it added."""
        load_metadata = [snapshot.note for snapshot in self._versions.newest_first()][
            ::-1
        ]
        rows = [
            (metadata["load"], metadata["first_id"], metadata["n_keys"])
            for metadata in load_metadata
        ]
        return create_local_dataframe(
            self._spark, rows, "load string, first_id bigint, n_keys bigint"
        )

    def encode(self, graph: Graph, load_name: str) -> Graph:
        """Add a graph's vertices as one load, and return the graph with its keys replaced by ids."""
        graph.require_single()
        graph = graph.materialized()
        self.add(graph.vertices.select("id"), load_name)
        return relabel_graph(graph, self.entries().drop("first_load"))
