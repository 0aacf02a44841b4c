"""Incrementally update a stored edge table and its published ranking as edges change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators import changes as edge_changes
from linkwalk.ranking.models import rank_to_accuracy
from linkwalk.ranking.walk import DAMPING
from linkwalk.sources.results import ResultStore, compute_checksums
from linkwalk.sources.snapshots import SnapshotStore, UpsertTable


class EdgeTable:
    """A stored table of directed edges that applies upsert and delete batches idempotently, in any order.

    A merge writes only the changes, and an interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._states = UpsertTable(spark, f"{folder}/edges", edge_changes.latest_states)
        self._store = ResultStore(spark, folder)

    def create(self, edges: DataFrame) -> None:
        """Write the initial edges, unless the table has already been created."""
        self._states.upsert(edge_changes.initial_states(edges), batch=0)

    def merge(self, changes: DataFrame) -> None:
        """Apply a change feed and quarantine the rejected changes."""
        batch_checksum = F.lit(*compute_checksums(changes))
        rejected = edge_changes.rejected_changes(changes).withColumn(
            "delivery", batch_checksum
        )
        self._store.write("quarantine", rejected, "delivery")
        self._states.upsert(edge_changes.change_states(changes))

    def edges(self) -> DataFrame:
        """Return each current edge's ``src``, ``dst``, ``weight`` and latest ``change_id``, if any."""
        return edge_changes.live_edges(self._states.read())

    def quarantine(self) -> DataFrame:
        """Return the rejected changes, each with a rejection ``reason``."""
        return self._store.read("quarantine")


class PublishedRanking:
    """Atomically published link rank scores, each accurate to within a relative ``error``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        error: float = 1e-3,
        damping: float = DAMPING,
    ):
        self._editions = SnapshotStore(spark, folder)
        self._error = error
        self._damping = damping

    def scores(self) -> DataFrame | None:
        """Return the latest published scores, or ``None`` if nothing has been published."""
        latest = self._editions.latest()
        return latest and latest.table("scores")

    def refresh(self, graph: Graph) -> DataFrame:
        """Rank the graph, warm-starting from the previous scores, and publish a new snapshot.

        The previous snapshot remains readable until the next refresh.
        """
        previous = self._editions.latest()
        ranking = rank_to_accuracy(
            graph, self._error, self._damping, previous and previous.table("scores")
        )
        snapshot = self._editions.save(
            {"scores": ranking.scores}, iterations=ranking.iterations
        )
        if previous:
            self._editions.release_before(previous.number)
        return snapshot.table("scores")


def refresh_after_changes(
    graph: Graph, changes: DataFrame, ranking: PublishedRanking
) -> DataFrame:
    """Apply the changes, publish the new ranking and return each id's ``old_score`` and ``new_score``.

    If nothing has been published yet, the original graph is ranked and published first.
    """
    graph = graph.materialized()
    old_scores = ranking.scores()
    if old_scores is None:
        old_scores = ranking.refresh(graph)
    new_scores = ranking.refresh(edge_changes.apply_changes(graph, changes))
    return old_scores.toDF("id", "old_score").join(
        new_scores.toDF("id", "new_score"), "id", "full"
    )
