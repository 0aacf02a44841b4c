"""Exact triangle counts and local clustering coefficients, which distinguish dense neighbourhoods from hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.graph import Graph
from linkwalk.operators.build import add_reverse_edges, canonicalize_endpoints
from linkwalk.operators.skew import Lookup, skew_aware_join
from linkwalk.runtime.lineage import discard, materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Return ``n_neighbours``, ``n_triangles`` and the local ``clustering`` coefficient for each vertex.

    The coefficient is the fraction of neighbour pairs that are adjacent, or 0 with fewer than two neighbours.
    Direction, weights and self-loops are ignored. Each triangle is enumerated once, from its lowest-degree
    vertex, which bounds the work at O(E^1.5) and avoids enumerating the neighbour pairs of hubs.
    """
    graph.require_single()
    graph = graph.materialized()
    non_loop_edges = graph.edges.select("src", "dst").where(
        F.col("src") != F.col("dst")
    )
    pairs = materialize(canonicalize_endpoints(non_loop_edges).distinct())
    neighbour_counts = (
        add_reverse_edges(pairs)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("n_neighbours"))
    )
    degrees = Lookup(neighbour_counts, ["id"])
    adjacency_lists = materialize(higher_neighbours(degrees.join_both_ends(pairs)))
    discard(pairs)

    # Each row represents all wedges centred on a vertex that pair one neighbour with the higher-ranked ones.
    exploded = adjacency_lists.selectExpr(
        "id AS lowest", "above", "posexplode(above) AS (at, id)"
    )
    wedges = exploded.where("at + 1 < size(above)").selectExpr(
        "lowest", "id", "slice(above, at + 2, size(above)) AS open"
    )
    candidates = skew_aware_join(wedges, adjacency_lists, ["id"])
    triangles = candidates.select(
        "lowest", "id", F.explode(F.array_intersect("open", "above")).alias("highest")
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("lowest", "id", "highest")).alias("id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("n_triangles")
    )

    vertex_stats = (
        graph.vertices.select("id")
        .join(degrees.table, "id", "left")
        .join(triangle_counts, "id", "left")
    )
    k = F.col("n_neighbours").cast("double")
    clustering = zero_if_null(F.try_divide(2 * F.col("n_triangles"), k * (k - 1)))
    return vertex_stats.fillna(0, ["n_neighbours", "n_triangles"]).withColumn(
        "clustering", clustering
    )


def higher_neighbours(pairs: DataFrame) -> DataFrame:
    """Collect the higher-ranked neighbours of each ``id`` into ``above``, ranked and sorted by (degree, id).

    Every listed neighbour's degree is at least the list length, so no list is longer than sqrt(2E).

    Args:
        pairs: Undirected edges with ``src_n_neighbours`` and ``dst_n_neighbours``.
    """
    endpoints = [
        F.expr(f"struct({col}_n_neighbours AS degree, {col} AS id)")
        for col in ("src", "dst")
    ]
    sorted_neighbours = F.sort_array(F.collect_list(F.greatest(*endpoints)))[
        "id"
    ].alias("above")
    return pairs.groupBy(F.least(*endpoints)["id"].alias("id")).agg(sorted_neighbours)
