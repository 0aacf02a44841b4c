"""Topic rankings over a stored graph, refreshed incrementally as each topic's target pages change."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.analysis.distances import click_depth
from linkwalk.operators.build import edge_weight
from linkwalk.operators.skew import Lookup
from linkwalk.plans.graph_store import StoredGraph
from linkwalk.ranking.models import personalized_rank, target_weights
from linkwalk.ranking.walk import DAMPING
from linkwalk.runtime.lineage import materialize, temporary_tables
from linkwalk.sources.results import checksum
from linkwalk.sources.snapshots import Snapshot, SnapshotStore

logger = logging.getLogger(__name__)


class TopicRankings:
    """A versioned store of per-topic rankings. Concurrent writers are not supported.

    Each refresh atomically commits a snapshot (an ``edition``) with scores for only the recomputed
    topics, plus a manifest mapping every current topic to the edition that holds its scores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = SnapshotStore(spark, folder)

    def refresh(
        self, graph: StoredGraph, targets: DataFrame, damping: float = DAMPING
    ) -> int:
        """Rank new or changed topics and return the number of topics ranked.

        Changing the graph or damping factor invalidates all topics. Neither the ranking nor the
        click depth search shuffles edges.

        Args:
            targets: ``topic``, ``id`` and optional ``weight`` for all current topics, as for
                ``personalized_rank``. Topics missing from this input are dropped from the manifest.
        """
        latest = self._versions.latest()
        edition = latest.note["edition"] + 1 if latest else 1
        topic_targets = targets.dropna(subset="topic").select(
            "topic", "id", edge_weight(targets).alias("weight")
        )
        with temporary_tables():
            topic_targets = materialize(
                topic_targets.withColumn(
                    "run", F.lit(json.dumps([graph.identity, damping]))
                )
            )
            topics = topic_targets.groupBy("topic").agg(checksum(topic_targets))
            previous_topics = (
                latest.table("topics")
                if latest
                else topics.withColumn("edition", F.lit(0)).limit(0)
            )
            topics = materialize(
                topics.join(previous_topics, ["topic", "checksum"], "left").fillna(
                    edition, "edition"
                )
            )
            changed_topics = Lookup(
                topics.where(F.col("edition") == edition).select("topic"), ["topic"]
            )
            changed_targets = materialize(
                target_weights(changed_topics.join(topic_targets), "topic")
            )
            tables = {"topics": topics}
            if changed_topics.n_rows or not latest:
                scores = personalized_rank(graph, changed_targets, damping).withColumn(
                    "edition", F.lit(edition)
                )
                tables["scores"] = scores.join(
                    click_depth(graph, changed_targets), ["topic", "id"]
                )
            self._versions.save(tables, edition=edition)
        logger.info("edition %d ranked %d topics", edition, changed_topics.n_rows)
        return changed_topics.n_rows

    def topics(self) -> DataFrame:
        """Return each current ``topic`` and the ``edition`` in which it was last ranked."""
        return self._latest().table("topics").select("topic", "edition")

    def scores(self) -> DataFrame:
        """Return the ``personalized_rank`` and ``click_depth`` columns per current ``topic`` and ``id``.

        Topics with no valid targets have no rows. Editions that no topic references are skipped.
        """
        current_topics = Lookup(self.topics(), ["topic", "edition"])
        editions = {
            row.edition
            for row in current_topics.table.select("edition").distinct().collect()
        }
        snapshots = [
            snapshot
            for snapshot in self._versions.newest_first()
            if "scores" in snapshot.schemas
        ]
        to_read = [
            snapshot for snapshot in snapshots if snapshot.note["edition"] in editions
        ] or snapshots[:1]
        reader = self._spark.read.schema(snapshots[0].table("scores").schema)
        scores = reader.parquet(*(f"{snapshot.path}/scores" for snapshot in to_read))
        return current_topics.join(scores, how="left_semi").drop("edition")

    def _latest(self) -> Snapshot:
        if not (latest := self._versions.latest()):
            raise FileNotFoundError(
                f"{self._versions.path} holds no topic rankings yet"
            )
        return latest
