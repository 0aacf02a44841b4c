"""Queries that persist state, then run downstream jobs that load it from its path alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.operators.build import filter_valid_edges
from linkwalk.plans.dictionary import VertexDictionary
from linkwalk.plans.graph_store import prepare_store, rank_store
from linkwalk.plans.inputs import edge_input
from linkwalk.plans.live import LiveRanking
from linkwalk.plans.topics import TopicRankings
from linkwalk.queries import structure
from linkwalk.queries.definitions import (
    LINK_GRAPH_CTE,
    PRUNED_GRAPH_CTE,
    build_degrees_cte,
    build_ranking_cte,
)
from linkwalk.runtime.lineage import scratch_folder
from linkwalk.runtime.session import clone_session
from linkwalk.sources.tables import games_as_edges, read_link_graph, read_table


def stored_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pruned link graph once, then run weighted and unweighted rankings as separate jobs."""
    store_path = scratch_folder(spark, "graph")
    output_path = scratch_folder(spark, "results")
    pages = read_table(spark, folder, "vertices").select("id", "label")
    prepare_store(edge_input(read_table(spark, folder, "edges"), pages), store_path)
    rank_store(clone_session(spark, {}), store_path, output_path, ["traditional"])
    return rank_store(spark, store_path, output_path, ["mapreduce"])


STORED_GRAPH_RANK_SQL = f"""WITH RECURSIVE {LINK_GRAPH_CTE}, {PRUNED_GRAPH_CTE}, {build_ranking_cte("kept_nodes", "kept_arcs")},
messages(step, id, out_degree, score, change) AS (
    SELECT 0, id, out_degree, 1e0 / count(*) OVER (), 1e0 FROM degrees
    UNION ALL
    SELECT step + 1, id, out_degree, next, sum(abs(next - score)) OVER ()
    FROM (
        SELECT messages.*, 85e-2 * coalesce(inflow, 0) + 15e-2 / count(*) OVER () AS next
        FROM messages
        LEFT JOIN (
            SELECT dst AS id, sum(score / out_degree) AS inflow
            FROM messages JOIN kept_arcs ON src = messages.id GROUP BY dst) USING (id)
        WHERE change >= 1e-2 AND step < 100))
SELECT model, id, label, score, iterations, converged
FROM (SELECT 'traditional' AS model, * FROM ranking
      UNION ALL SELECT 'mapreduce', id, score, step, change < 1e-2 FROM messages
      WHERE change < 1e-2 OR step = 100)
LEFT JOIN vertices USING (id)"""


def stored_topic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-topic page scores and click depths from the topic's targets, using a stored link graph."""
    pages = read_table(spark, folder, "vertices").select("id")
    source = edge_input(read_table(spark, folder, "edges"), pages)
    stored_graph = prepare_store(source, scratch_folder(spark, "graph"), prune=False)
    rankings = TopicRankings(spark, scratch_folder(spark, "topics"))
    rankings.refresh(stored_graph, read_table(spark, folder, "jump_targets"))
    return rankings.scores()


STORED_TOPIC_RANK_SQL = f"""SELECT * FROM (WITH RECURSIVE {LINK_GRAPH_CTE}, {build_degrees_cte()},
chances AS MATERIALIZED (
    SELECT src, dst, weight / out_weight AS p FROM arcs JOIN degrees ON id = src WHERE out_weight > 0),
jumps AS MATERIALIZED (
    SELECT topic, id, sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS landing
    FROM (SELECT topic, id, coalesce(weight, 1) AS weight FROM jump_targets JOIN nodes USING (id))
    WHERE isfinite(weight) AND weight > 0 GROUP BY topic, id),
walk(step, topic, id, dangling, landing, score, moving) AS (
    SELECT 0, topic, id, out_weight = 0, coalesce(landing, 0), 1e0 / count(*) OVER (PARTITION BY topic), true
    FROM (SELECT unnest((SELECT list(DISTINCT topic) FROM jumps)) AS topic, id, out_weight FROM degrees)
    LEFT JOIN jumps USING (topic, id)
    UNION ALL
    SELECT step + 1, topic, id, dangling, landing, next,
           bool_or(abs(next - score) > 1e-8 + 1e-5 * score) OVER (PARTITION BY topic)
    FROM (
        SELECT walk.*, 85e-2 * coalesce(inflow, 0)
               + (85e-2 * sum(score * dangling::INT) OVER (PARTITION BY topic) + 15e-2) * landing AS next
        FROM walk
        LEFT JOIN (
            SELECT topic, dst AS id, sum(score * p) AS inflow FROM walk JOIN chances ON src = walk.id
            GROUP BY topic, dst) USING (topic, id)
        WHERE moving AND step < 1000))
SELECT topic, id, score, step AS iterations, NOT moving AS converged FROM walk
WHERE NOT moving OR step = 1000)
JOIN ({structure.CLICK_DEPTH_SQL}) USING (topic, id)"""


def live_rank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return page scores, accurate to 0.1%, before and after applying the change feed to a stored ranking."""
    store_path = scratch_folder(spark, "ranking")
    LiveRanking(spark, store_path).create(read_link_graph(spark, folder), error=1e-3)
    ranking = LiveRanking(spark, store_path)
    old_scores = ranking.scores().toDF("id", "old_score")
    update_stats = ranking.apply(read_table(spark, folder, "edge_changes"))
    ranking.check()
    joined_scores = old_scores.join(
        ranking.scores().toDF("id", "new_score"), "id", "full"
    )
    return joined_scores.withColumn("n_sent", F.lit(update_stats.n_sent).cast("long"))


def stable_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each team a stable ID by loading the known teams, then one batch of games per quarter."""
    store_path = scratch_folder(spark, "dictionary")
    VertexDictionary(spark, store_path).add(
        read_table(spark, folder, "teams").select("label"), "teams"
    )
    games = filter_valid_edges(games_as_edges(read_table(spark, folder, "games")))
    VertexDictionary(spark, store_path).add_by_quarter(games, "played_at")
    return VertexDictionary(spark, store_path).entries()


STABLE_VERTEX_IDS_SQL = """
WITH offers AS (
    SELECT label, 'teams' AS first_load, -1 AS turn FROM teams
    UNION ALL
    SELECT unnest([home, away]), coalesce(year(played_at) || '-Q' || quarter(played_at), 'undated'),
           year(played_at) * 4 + quarter(played_at)
    FROM games
    WHERE home IS NOT NULL AND away IS NOT NULL AND (weight IS NULL OR (isfinite(weight) AND weight >= 0)))
SELECT label, row_number() OVER (ORDER BY turn NULLS LAST, label) - 1 AS id, first_load
FROM (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY label ORDER BY turn NULLS LAST) = 1)"""
