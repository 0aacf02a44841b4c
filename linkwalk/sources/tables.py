"""Input tables for the built-in queries, each stored as a Parquet file or directory named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import graph_from_edges
from linkwalk.operators.scores import merge_scores

#: Timestamps are UTC and stored as ``timestamp_ntz``, so results do not depend on the session time zone.
SCHEMAS = {
    "vertices": "id bigint, label string, club string",
    "edges": "src bigint, dst bigint, weight double, seen_at timestamp_ntz",
    "edge_changes": (
        "change_id bigint, op string, src bigint, dst bigint, weight double,"
        " changed_at timestamp_ntz"
    ),
    "score_sheets": "id bigint, sheet string, edition int, score double",
    "jump_targets": "id bigint, topic string, weight double",
    "teams": "label string, club string",
    "games": "home string, away string, weight double, played_at timestamp_ntz",
    "gml_docs": "graph_id string, text string",
    "archives": "path string, content binary",
    "adjacency": "matrix_id bigint, row_no bigint, cells array<double>",
    "points": "id bigint, x double, y double",
    "run_requests": "run_id bigint, jump string, damping double, max_iterations int",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_link_graph(spark: SparkSession, folder: str, listed: bool = True) -> Graph:
    """Read the directed page graph. If ``listed``, include unlinked pages and all vertex attributes."""
    pages = read_table(spark, folder, "vertices") if listed else None
    return graph_from_edges(read_table(spark, folder, "edges"), pages, stored=True)


def games_as_edges(games: DataFrame) -> DataFrame:
    """Convert games to edges from the home team to the away team."""
    return games.withColumnsRenamed({"home": "src", "away": "dst"})


def read_league_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Read the teams table as vertices, using each team's label as its ``id``."""
    return read_table(spark, folder, "teams").withColumnRenamed("label", "id")


def read_league_graph(spark: SparkSession, folder: str, listed: bool = False) -> Graph:
    """Read the undirected game graph. If ``listed``, include teams with no games and each team's club."""
    teams = read_league_teams(spark, folder) if listed else None
    return graph_from_edges(
        games_as_edges(read_table(spark, folder, "games")), teams, False
    )


def read_page_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Read measured ``visits`` per page ``id`` from the first edition of the visits score sheet."""
    sheets = read_table(spark, folder, "score_sheets")
    first_edition = sheets.where((F.col("sheet") == "visits") & (F.col("edition") == 1))
    return merge_scores(first_edition).withColumnRenamed("score", "visits")
