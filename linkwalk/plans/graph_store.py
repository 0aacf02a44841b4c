"""Prepare and store a graph once for reuse across ranking jobs.

Merging, pruning and packing the links requires several shuffles of all edges, while ranking shuffles
none. The packed links are stored bucketed and sorted by source, so a later job in any session can
start iterating immediately. For large graphs, links are also stored as a ``StripedLayout``, which
lets rankings and depth searches shuffle far fewer partial sums.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.prepare import drop_sinks
from linkwalk.plans.inputs import GraphInput
from linkwalk.ranking.links import Links, create_bucketed_session, open_links
from linkwalk.ranking.models import rank_many
from linkwalk.ranking.stripes import (
    BlockAssignment,
    StripedLayout,
    open_stripes,
    striped_tables,
)
from linkwalk.ranking.terrain import SearchGraph, RankingGraph
from linkwalk.ranking.walk import DAMPING, JUMP_MODELS, UNWEIGHTED, RankingError, Walk
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.buckets import BucketSpec
from linkwalk.sources.results import ResultStore, write_results
from linkwalk.sources.snapshots import Snapshot, SnapshotStore

logger = logging.getLogger(__name__)

#: Model names supported by ``rank_store``.
RANKING_MODELS = (*JUMP_MODELS, "mapreduce")
_TRANSITION_WEIGHTS = ("weight", UNWEIGHTED)


class StoredGraph:
    """The latest complete graph snapshot in a store.

    Pass it instead of a graph to ``rank_many``, ``personalized_rank``, ``estimate_top_ranked``,
    ``click_depth`` or ``reach_profile`` to avoid shuffling the links.

    Attributes:
        vertices: ``id``, the ``attributes``, and the incoming and outgoing degrees and weights.
        attributes: The vertex attribute columns from the input.
        n_vertices: The vertex count after preparation; ``n_edges`` is the corresponding edge count.
        identity: A fingerprint that identifies this graph.
    """

    def __init__(self, spark: SparkSession, folder: str):
        if not (snapshot := SnapshotStore(spark, folder).latest()):
            raise FileNotFoundError(f"{folder} holds no complete graph")
        self._version: Snapshot = snapshot
        self.vertices = snapshot.table("vertices")
        self.attributes: list[str] = snapshot.note["attributes"]
        self.n_vertices: int = snapshot.note["n_vertices"]
        self.n_edges: int = snapshot.note["n_edges"]
        self.identity: list = snapshot.note["input"]

    def links(self) -> AbstractContextManager[Links]:
        """Open the stored links in a session whose shuffle partitions match their buckets."""
        return self._open(_TRANSITION_WEIGHTS).cached()

    def layout(self) -> AbstractContextManager[Links | StripedLayout]:
        """Open the links for iterations where all vertices are active, using the striped layout if stored."""
        return self._stripes(_TRANSITION_WEIGHTS) or self.links()

    def paths(self) -> SearchGraph:
        """Return a search graph of the stored links whose original weight is positive."""
        positive_links = self._open(["given"]).where_positive("given").cached()
        return SearchGraph(
            self.vertices.select("id"),
            self.n_vertices,
            positive_links,
            self._stripes(["passable"]),
        )

    def graph(self) -> Graph:
        """Return the prepared graph with its original weights, for uses other than ranking."""
        edges = (
            open_links(self._version, self._version.spark, ["given"])
            .edges()
            .toDF("src", "dst", "weight")
        )
        return Graph(
            edges, self.vertices.select("id", *self.attributes), all_listed=True
        )

    def size(self) -> DataFrame:
        """Return a single row with ``n_vertices`` and ``n_edges``."""
        counts = [(self.n_vertices, self.n_edges)]
        return create_local_dataframe(
            self._version.spark, counts, "n_vertices bigint, n_edges bigint"
        )

    def _open(self, value_columns: Sequence[str]) -> Links:
        session = create_bucketed_session(
            self._version.spark, self._version.note["n_buckets"]
        )
        return open_links(self._version, session, value_columns)

    def _stripes(
        self, value_columns: Sequence[str]
    ) -> AbstractContextManager[StripedLayout] | None:
        grid = self._version.note.get("grid")
        return grid and open_stripes(
            self._version, BlockAssignment(*grid), value_columns
        )


def prepare_store(source: GraphInput, folder: str, prune: bool = True) -> StoredGraph:
    """Prepare a graph for ranking and store it with its rejected rows, unless it is already stored.

    The write is atomic: readers see the previous snapshot until the new one is complete.

    Args:
        prune: Drop the vertices without out-edges first, in a single pass.
    """
    spark = source.rejected.sparkSession
    fingerprint = [prune, *source.identity]
    snapshot_store = SnapshotStore(spark, folder)
    if not (latest := snapshot_store.latest()) or latest.note["input"] != fingerprint:
        input_vertices = source.graph.listed
        ranking_graph = RankingGraph(
            drop_sinks(source.graph) if prune else source.graph, _TRANSITION_WEIGHTS
        )
        vertices, attributes = ranking_graph.vertices, []
        if input_vertices is not None:
            attributes = [
                name for name in input_vertices.columns if name not in vertices.columns
            ]
            vertices = vertices.join(
                input_vertices.select("id", *attributes), "id", "left"
            )
        grid = ranking_graph.grid()
        values = {name: F.col(name) for name in _TRANSITION_WEIGHTS} | {
            "passable": F.col("given") > 0
        }
        with (
            ranking_graph.links(also={"given": F.col("weight")}) as links,
            (
                striped_tables(links, ranking_graph.vertices, grid, values)
                if grid
                else nullcontext({})
            ) as stripes,
        ):
            n_buckets = links.buckets.n_buckets
            bucket_specs = {
                "links": links.buckets,
                "vertices": BucketSpec(n_buckets, ["id"]),
            }
            snapshot_store.save(
                {
                    **links.tables,
                    **stripes,
                    "vertices": vertices,
                    "quarantine": source.rejected,
                },
                buckets=bucket_specs | (grid.buckets if grid else {}),
                input=fingerprint,
                attributes=attributes,
                n_vertices=ranking_graph.n_vertices,
                n_edges=ranking_graph.n_edges,
                n_buckets=n_buckets,
                grid=grid,
            )
    stored_graph = StoredGraph(spark, folder)
    logger.info(
        "%s holds %d vertices and %d edges",
        folder,
        stored_graph.n_vertices,
        stored_graph.n_edges,
    )
    return stored_graph


def rank_store(
    spark: SparkSession,
    folder: str,
    output: str,
    models: Sequence[str],
    damping: float = DAMPING,
) -> DataFrame:
    """Rank a stored graph and write ``scores``, ``trace`` and ``summary`` for each model.

    ``models`` is a subset of ``RANKING_MODELS``. A model's summary is written last, after validating
    that it has one stored score per vertex. Results of other models in ``output`` are preserved.

    Returns:
        The raw scores of all completed models in ``output``, joined with the vertex attributes.
    """
    stored_graph = StoredGraph(spark, folder)
    result_store = ResultStore(spark, output)
    walks = {
        m: Walk.by_messages(damping) if m == "mapreduce" else Walk.named(m, damping)
        for m in models
    }
    result_store.claim(job="stored_graph", input=stored_graph.identity, damping=damping)
    rankings = rank_many(stored_graph, walks)
    write_results(result_store, rankings, "model", "string")

    scores = result_store.read("scores")
    scores_by_model = scores.where(F.col("model").isin(*models)).groupBy("model")
    for model, *counts in scores_by_model.agg(
        F.count("score"), F.count_distinct("id")
    ).collect():
        if set(counts) != {stored_graph.n_vertices}:
            raise RankingError(
                f"{model} has {counts[0]} scores for {stored_graph.n_vertices} vertices"
            )
    summary_rows = [
        (model, ranking.iterations, ranking.converged)
        for model, ranking in rankings.items()
    ]
    summary = create_local_dataframe(
        spark, summary_rows, "model string, iterations int, converged boolean"
    )
    result_store.write("summary", summary, "model")

    enriched = scores.join(stored_graph.vertices, "id").select(
        "model", "id", *stored_graph.attributes, scores["score"]
    )
    return enriched.join(F.broadcast(result_store.read("summary")), "model")
