"""Queries that apply each ranking model to the link and league graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.operators import prepare
from linkwalk.operators.build import reverse_edges
from linkwalk.operators.degrees import DIRECTIONS, degree_column, uniform_scores
from linkwalk.operators.scores import union_with_key
from linkwalk.queries.definitions import (
    LEAGUE_GRAPH_CTE,
    LINK_GRAPH_CTE,
    PRUNED_GRAPH_CTE,
    build_degrees_cte,
    build_ranking_cte,
)
from linkwalk.ranking import models
from linkwalk.ranking.hubs import hubs_and_authorities
from linkwalk.ranking.walk import Walk
from linkwalk.sources.tables import (
    read_league_graph,
    read_link_graph,
    read_page_visits,
    read_table,
)


def link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for all pages."""
    return models.link_rank(read_link_graph(spark, folder)).with_outcome()


LINK_RANK_SQL = (
    f"WITH RECURSIVE {LINK_GRAPH_CTE}, {build_ranking_cte()} SELECT * FROM ranking"
)


def reverse_link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the transposed graph, which favours pages that can reach many others."""
    return models.link_rank(
        reverse_edges(read_link_graph(spark, folder))
    ).with_outcome()


REVERSE_LINK_RANK_SQL = f"""WITH RECURSIVE {LINK_GRAPH_CTE},
reversed AS (SELECT a.dst AS src, a.src AS dst, weight FROM arcs a), {build_ranking_cte(arcs="reversed")}
SELECT * FROM ranking"""


def link_rank_no_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and normalised scores, redistributing the score of pages without in-links."""
    ranking = models.link_rank_no_inlinks(read_link_graph(spark, folder))
    mass = F.lit(ranking.mass)
    return ranking.with_outcome().select(
        "id",
        F.col("score").alias("raw_score"),
        mass.alias("mass"),
        F.try_divide("score", mass).alias("score"),
        "iterations",
        "converged",
    )


def link_rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Run one iteration from normalised visit counts with each correction (``dangling`` and ``no_inlinks``)."""
    visits = read_page_visits(spark, folder).withColumnRenamed("visits", "score")
    graph = models.with_initial_scores(read_link_graph(spark, folder), visits)
    corrections = {"score": "dangling", "no_inlinks_score": "no_inlinks"}
    walks = {
        name: Walk(max_iterations=1, correction=c, start="start")
        for name, c in corrections.items()
    }
    scores = graph.vertices.withColumnRenamed("start", "start_score")
    for name, ranking in models.rank_many(graph, walks).items():
        scores = scores.join(ranking.scores.toDF("id", name), "id")
    return scores


LINK_RANK_STEP_SQL = f"""WITH {LINK_GRAPH_CTE}, {build_degrees_cte()},
visited AS (
    SELECT id, sum(score) AS visits FROM score_sheets
    WHERE sheet = 'visits' AND edition = 1 AND isfinite(score) AND score >= 0 GROUP BY id),
started AS (
    SELECT degrees.*, coalesce(
        coalesce(visits, 0) / nullif(sum(visits) OVER (), 0), 1e0 / count(*) OVER ()) AS r
    FROM degrees LEFT JOIN visited USING (id)),
flows AS (
    SELECT dst AS id, sum(r * weight / out_weight) AS inflow
    FROM arcs JOIN started ON started.id = src WHERE out_weight > 0 GROUP BY dst)
SELECT id, r AS start_score,
       85e-2 * coalesce(inflow, 0)
           + (85e-2 * sum(r * (out_weight = 0)::INT) OVER () + 15e-2) / count(*) OVER () AS score,
       85e-2 * coalesce(inflow, 0)
           + (85e-2 * sum(r * (in_weight = 0)::INT) OVER () + 15e-2) / count(*) OVER ()
           AS no_inlinks_score
FROM started LEFT JOIN flows USING (id)"""


def link_rank_to_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return page scores within a relative error of 1e-6, and each score's ratio to the mean."""
    ranking = models.rank_to_accuracy(read_link_graph(spark, folder), 1e-6)
    return ranking.scores.withColumn(
        "relative_score", F.col("score") * ranking.n_vertices
    )


def degree_teleport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the pruned link graph twice, with teleportation weighted by in-degree and by out-degree."""
    walks = {direction: Walk(jump=degree_column(direction)) for direction in DIRECTIONS}
    rankings = models.rank_many(
        prepare.drop_sinks(read_link_graph(spark, folder, listed=False)), walks
    )
    return union_with_key(
        {name: r.with_outcome() for name, r in rankings.items()}, "direction", "string"
    )


def personalized_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank for each topic, teleporting to its target pages."""
    targets = read_table(spark, folder, "jump_targets")
    return models.personalized_rank(read_link_graph(spark, folder), targets)


def hub_authority_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hub and authority scores for each page."""
    return hubs_and_authorities(read_link_graph(spark, folder))


def rank_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the pruned link graph with default parameters."""
    return models.rank_graph(
        read_link_graph(spark, folder, listed=False)
    ).with_outcome()


RANK_GRAPH_SQL = f"""WITH RECURSIVE {LINK_GRAPH_CTE}, {PRUNED_GRAPH_CTE}, {build_ranking_cte("kept_nodes", "kept_arcs")}
SELECT * FROM ranking"""


def in_degree_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pages with score retention weighted by in-degree."""
    return models.in_degree_rank(read_link_graph(spark, folder)).with_outcome()


def out_degree_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pages with score retention weighted by out-degree."""
    return models.out_degree_rank(read_link_graph(spark, folder)).with_outcome()


def league_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for all teams, including those without games."""
    return models.link_rank(
        read_league_graph(spark, folder, listed=True)
    ).with_outcome()


LEAGUE_RANK_SQL = f"""WITH RECURSIVE {LEAGUE_GRAPH_CTE},
everyone AS (SELECT label AS id FROM teams UNION SELECT id FROM nodes), {build_ranking_cte("everyone")}
SELECT * FROM ranking"""


def league_rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Return team scores after one iteration from uniform initial scores."""
    graph = read_league_graph(spark, folder, listed=True).materialized()
    return models.link_rank_step(graph, uniform_scores(graph))


def league_rank_no_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams using the ``no_inlinks`` correction, which preserves total score on this undirected graph."""
    return models.link_rank_no_inlinks(
        read_league_graph(spark, folder, listed=True)
    ).with_outcome()


def league_degree_teleport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams that have games, with teleportation weighted by number of opponents."""
    return models.degree_teleport_rank(
        read_league_graph(spark, folder), "in"
    ).with_outcome()


def league_mapreduce_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams that have games, ignoring edge weights so repeated matchups count once."""
    return models.mapreduce_rank(read_league_graph(spark, folder)).with_outcome()


def league_rank_by_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams that have games using contiguous ids, then restore their labels."""
    graph, labels = prepare.prepare_graph(read_league_graph(spark, folder, listed=True))
    return prepare.restore_labels(models.link_rank(graph).scores, labels)


LEAGUE_RANK_BY_NUMBERS_SQL = f"""WITH RECURSIVE {LEAGUE_GRAPH_CTE}, {build_ranking_cte()}
SELECT id AS label, score FROM ranking"""
