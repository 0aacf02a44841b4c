"""Queries that rank a graph and then summarise or compare the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.operators import report
from linkwalk.operators.build import to_directed
from linkwalk.operators.prepare import collapse_by_attribute, drop_sinks
from linkwalk.queries.definitions import (
    LEAGUE_GRAPH_CTE,
    LINK_GRAPH_CTE,
    MATCHES_CTE,
    PAIRS_AS_ARCS_CTE,
    build_gini_cte,
    nine_significant_digits_sql,
    build_ranking_cte,
)
from linkwalk.ranking import comparisons
from linkwalk.ranking.baskets import top_basket_items
from linkwalk.ranking.models import link_rank, rank_many
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import DAMPING, SWEEP_DAMPINGS, SWEEP_JUMPS, Walk
from linkwalk.sources.tables import (
    games_as_edges,
    read_league_graph,
    read_league_teams,
    read_link_graph,
    read_page_visits,
    read_table,
)

_RANKED_PAGES_CTE = f"RECURSIVE {LINK_GRAPH_CTE}, {build_ranking_cte()}"


def co_purchase_top_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-ranked parts in the co-purchase graph."""
    line_items = read_table(spark, folder, "lineitem").toDF("basket", "item")
    return top_basket_items(line_items, 20).withColumnRenamed("id", "part_key")


CO_PURCHASE_TOP_PARTS_SQL = f"""WITH RECURSIVE
pairs AS (
    SELECT a.l_partkey AS src, b.l_partkey AS dst, count(*)::DOUBLE AS weight
    FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
    GROUP BY ALL), {PAIRS_AS_ARCS_CTE}, {build_ranking_cte()}
SELECT (row_number() OVER (ORDER BY {nine_significant_digits_sql("score")} DESC, id))::INT AS position,
       id AS part_key, score, out_degree AS degree
FROM ranking JOIN degrees USING (id) QUALIFY position <= 20"""


def top_ranked_per_club(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three teams per club, with each team's share of the club's total score."""
    scores = link_rank(read_league_graph(spark, folder)).scores
    top_teams = report.top_k_per_group(
        read_league_teams(spark, folder), scores, "club", 3
    )
    return top_teams.withColumnsRenamed({"id": "label", "share": "club_share"})


TOP_RANKED_PER_CLUB_SQL = f"""WITH RECURSIVE {LEAGUE_GRAPH_CTE}, {build_ranking_cte()}
SELECT club,
       (row_number() OVER (PARTITION BY club ORDER BY {nine_significant_digits_sql("score")} DESC, label))::INT
           AS position,
       label, score, score / sum(score) OVER (PARTITION BY club) AS club_share
FROM ranking JOIN teams ON label = id WHERE club IS NOT NULL QUALIFY position <= 3"""


def club_score_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total score and Gini coefficient of each community of pages."""
    graph = read_link_graph(spark, folder)
    return report.group_inequality(graph.listed, link_rank(graph).scores, "club")


CLUB_SCORE_INEQUALITY_SQL = f"""WITH {_RANKED_PAGES_CTE},
members AS (SELECT club, score FROM ranking JOIN vertices USING (id) WHERE club IS NOT NULL),
{build_gini_cte("members", "club")}
SELECT club, n AS n_vertices, total AS total_score, top AS top_score, gini FROM inequality"""


def club_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank clubs by the games between their teams, and report outgoing and intra-club edge weights."""
    club_graph = to_directed(
        collapse_by_attribute(read_league_graph(spark, folder, listed=True), "club")
    ).materialized()
    self_loop_weight = F.when(F.col("src") == F.col("dst"), F.col("weight"))
    weights = club_graph.vertex_totals(
        outgoing={"out_weight": F.col("weight"), "inner_weight": self_loop_weight}
    )
    return (
        link_rank(club_graph).scores.join(weights, "id").withColumnRenamed("id", "club")
    )


CLUB_GRAPH_RANK_SQL = f"""WITH RECURSIVE {MATCHES_CTE},
pairs AS (
    SELECT least(h.club, a.club) AS src, greatest(h.club, a.club) AS dst, sum(weight) AS weight
    FROM matches JOIN teams h ON h.label = home JOIN teams a ON a.label = away
    WHERE h.club IS NOT NULL AND a.club IS NOT NULL GROUP BY ALL), {PAIRS_AS_ARCS_CTE}, {build_ranking_cte()}
SELECT id AS club, score, out_weight, coalesce(weight, 0) AS inner_weight
FROM ranking JOIN degrees USING (id) LEFT JOIN pairs ON src = id AND dst = id"""


def degree_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise page scores by in-degree bucket to show how well in-degree explains them."""
    graph = read_link_graph(spark, folder)
    ranking_graph = RankingGraph(graph, for_steps=True)
    return report.degree_score_profile(
        graph, link_rank(ranking_graph).scores, ranking_graph.vertices
    )


DEGREE_SCORE_PROFILE_SQL = f"""WITH {_RANKED_PAGES_CTE}
SELECT CASE WHEN in_degree = 0 THEN 0 ELSE 2 ** floor(log2(in_degree)) END::BIGINT AS band,
       count(*) AS n_vertices, sum(score) AS total_score,
       min(score) AS min_score, max(score) AS max_score
FROM ranking JOIN degrees USING (id) GROUP BY band"""


def top_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges among the top 200 pages, a subgraph small enough to visualise."""
    graph = read_link_graph(spark, folder).materialized()
    return report.top_subgraph(graph, link_rank(graph).scores, 200).edges


TOP_SUBGRAPH_SQL = f"""WITH {_RANKED_PAGES_CTE},
taken AS (SELECT id, score FROM ranking ORDER BY {nine_significant_digits_sql("score")} DESC, id LIMIT 200)
SELECT src, dst, weight, s.score AS src_score, d.score AS dst_score
FROM arcs JOIN taken s ON s.id = src JOIN taken d ON d.id = dst"""


def top_score_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three incoming edges that contribute the most to each page's score."""
    graph = read_link_graph(spark, folder).materialized()
    return report.top_score_sources(graph, link_rank(graph).scores, DAMPING, 3)


TOP_SCORE_SOURCES_SQL = f"""WITH {_RANKED_PAGES_CTE},
flows AS (SELECT src, dst, 85e-2 * score * p AS flow FROM chances JOIN ranking ON id = src WHERE p > 0)
SELECT dst,
       (row_number() OVER (PARTITION BY dst ORDER BY {nine_significant_digits_sql("flow")} DESC, src))::INT AS position,
       src, flow, flow / score AS share
FROM flows JOIN ranking ON id = dst QUALIFY position <= 3"""


def convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the convergence of the league ranking for five damping factors."""
    return comparisons.convergence_trace(
        read_league_graph(spark, folder), SWEEP_DAMPINGS
    )


def damping_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the league's scores, rank order and top 100 teams across five damping factors."""
    return comparisons.damping_sensitivity(
        read_league_graph(spark, folder), SWEEP_DAMPINGS, 100
    )


def jump_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances between the five jump models on the pruned link graph."""
    jump_models = (*SWEEP_JUMPS, "in_degree_teleport", "out_degree_teleport")
    return comparisons.jump_model_agreement(
        drop_sinks(read_link_graph(spark, folder, listed=False)), jump_models
    )


def rank_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rank correlations among three jump models and page visits (empty if pruning leaves no edges)."""
    pruned_graph = drop_sinks(read_link_graph(spark, folder, listed=False))
    rankings = rank_many(pruned_graph, {jump: Walk.named(jump) for jump in SWEEP_JUMPS})
    scores = {jump: ranking.normalized().scores for jump, ranking in rankings.items()}
    correlations = comparisons.rank_concordance(
        scores | {"visits": read_page_visits(spark, folder)}
    )
    return correlations.where(F.lit(rankings["traditional"].n_edges > 0))


def pruning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how pruning sinks (pages with no outgoing links) changes each page's score."""
    return comparisons.pruning_effect(read_link_graph(spark, folder))


def quarterly_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the league ranking as of the end of each quarter."""
    games = games_as_edges(read_table(spark, folder, "games"))
    history = comparisons.quarterly_rank_history(games, "played_at", directed=False)
    return history.withColumnRenamed("id", "label")
