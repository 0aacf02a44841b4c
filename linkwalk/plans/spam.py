"""Detect link spam (pages with a high score but low trust) and rerank the graph without it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import (
    materialize_for_ranking,
    get_large_edge_log,
    subgraph_from_log,
)
from linkwalk.operators.skew import Lookup
from linkwalk.ranking.models import link_rank, rank_many, target_weights
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import DAMPING, Walk
from linkwalk.runtime.lineage import materialize
from linkwalk.sources.snapshots import SnapshotStore


def audit_link_spam(
    graph: Graph,
    trusted: DataFrame,
    output_dir: str,
    min_score: float = 2.0,
    max_trust_ratio: float = 0.1,
    damping: float = DAMPING,
) -> DataFrame:
    """Return each vertex's ``score``, ``trust``, ``trust_ratio``, ``suspect`` flag and ``clean_score``.

    Trust is the score when teleporting only to trusted pages, so a link farm cannot inflate it on its
    own. If no vertex is trusted, trust is null and nothing is flagged. Writes ``suspects`` and
    ``clean_ranking`` (computed without the suspects and their edges) as a new snapshot in ``output_dir``.

    Args:
        trusted: Seed pages with ``id`` and optional ``weight``, as for ``personalized_rank``.
        min_score: A suspect's score must exceed this multiple of the mean score.
        max_trust_ratio: A suspect's trust-to-score ratio must be below this threshold.
    """
    graph = materialize_for_ranking(graph)
    ranking_graph = RankingGraph(graph, for_steps=True)
    seeds = target_weights(trusted).toDF("id", "trust_weight")
    walks = {"score": Walk(damping), "trust": Walk(damping, jump="trust_weight")}
    seeded_graph = ranking_graph.with_vertices(
        materialize(ranking_graph.vertices.join(seeds, "id", "left"))
    )
    base_ranking, trust_ranking = rank_many(seeded_graph, walks).values()
    trust_ratio = F.try_divide("trust", "score")
    is_suspect = (F.col("score") > min_score / max(base_ranking.n_vertices, 1)) & (
        trust_ratio < max_trust_ratio
    )
    audit_df = base_ranking.scores.join(
        trust_ranking.scores.toDF("id", "trust"), "id", "left"
    )
    audit_df = materialize(
        audit_df.withColumns(
            {"trust_ratio": trust_ratio, "suspect": is_suspect.eqNullSafe(True)}
        )
    )

    suspects = Lookup(
        audit_df.where("suspect").select("id", "score", "trust_ratio"), ["id"]
    )
    clean_ranking = base_ranking
    if suspects.n_rows:
        clean_ranking = link_rank(
            _remove_suspects(
                graph, suspects, audit_df.where("NOT suspect").select("id")
            ),
            damping,
        )
    snapshot = SnapshotStore(audit_df.sparkSession, output_dir).save(
        {"suspects": suspects.table, "clean_ranking": clean_ranking.scores}
    )
    return audit_df.join(
        snapshot.table("clean_ranking").toDF("id", "clean_score"), "id", "left"
    )


def _remove_suspects(
    graph: Graph, suspects: Lookup, clean_vertices: DataFrame
) -> Graph:
    if (edge_log := get_large_edge_log(graph)) and edge_log.among is None:
        return subgraph_from_log(
            edge_log,
            suspects.join_both_ends(edge_log.rows, "left_anti"),
            clean_vertices,
        )
    edges = suspects.join_both_ends(graph.edges, "left_anti")
    return replace(graph, edges=edges, listed=clean_vertices, all_listed=True)
