"""Build ranked reports, summaries and visualization data from scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.formatting import format_report_line
from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed
from linkwalk.operators.degrees import in_degree
from linkwalk.operators.inequality import gini
from linkwalk.operators.ordering import (
    descending_with_tiebreak,
    leaders,
    with_positions,
)
from linkwalk.operators.skew import Lookup, with_group_totals
from linkwalk.runtime.lineage import checkpoint


def ranked_report(
    scores: DataFrame, by: Sequence[str] = (), label: str = "id", k: int | None = None
) -> DataFrame:
    """Add each score's ``position`` within its group and its formatted report ``line``.

    Rows are ranked by descending score, then ``label``, then ``id``. If ``k`` is given, only the
    top ``k`` rows of each group are kept.
    """
    order = [F.desc("score"), *dict.fromkeys([label, "id"])]
    ranked = (
        with_positions(scores, order, by)
        if k is None
        else leaders(scores, k, order, by)
    )
    line = format_report_line(F.col(label), F.col("score"))
    return ranked.select(
        *scores.columns, F.col("position").cast("long"), line.alias("line")
    )


def scored_graph(
    graph: Graph, scores: DataFrame | None = None, attribute: str = "club"
) -> Graph:
    """Add a ``display_label`` and, if provided, a score to each vertex for visualization.

    Labels use ``attribute`` only if every vertex in the graph has it, and vertex keys otherwise.
    """
    vertices = (
        graph.vertices
        if scores is None
        else graph.vertices.join(scores, graph.key, "left")
    )
    id_label = F.col("id").cast("string")
    if attribute not in vertices.columns:
        return replace(
            graph,
            listed=vertices.withColumn("display_label", id_label),
            all_listed=True,
        )
    all_have_attribute = F.bool_and(F.col(attribute).isNotNull()).alias("_complete")
    display_label = F.when(
        F.col("_complete"), F.col(attribute).cast("string")
    ).otherwise(id_label)
    flagged = with_group_totals(checkpoint(vertices), graph.by, all_have_attribute)
    labelled = flagged.withColumn("display_label", display_label).drop("_complete")
    return replace(graph, listed=labelled, all_listed=True)


def top_subgraph(graph: Graph, scores: DataFrame, k: int) -> Graph:
    """Return the subgraph induced by the ``k`` highest-ranked vertices.

    Vertices include ``score``, and edges include ``src_score`` and ``dst_score``.
    """
    graph.require_single()
    top_scores = Lookup(
        leaders(scores, k, descending_with_tiebreak()).select("id", "score"), ["id"]
    )
    edges = top_scores.join_both_ends(graph.edges).select(
        *graph.edges.columns, "src_score", "dst_score"
    )
    vertices = (
        top_scores.table
        if graph.listed is None
        else top_scores.table.join(graph.listed, "id", "left")
    )
    return replace(graph, edges=edges, listed=vertices, all_listed=True)


def top_score_sources(
    graph: Graph, scores: DataFrame, damping: float, k: int
) -> DataFrame:
    """Return each vertex's top ``k`` in-edges by contribution (``flow``), with their ``share`` of its score."""
    graph.require_single()
    edges = to_directed(graph).edges.where(F.col("weight") > 0)
    out_weights = edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("out_weight")
    )
    sources = Lookup(out_weights.join(scores, "id"), ["id"])
    flow = damping * F.col("score") * (F.col("weight") / F.col("out_weight"))
    flows = sources.join(edges, ["src"]).select("src", "dst", flow.alias("flow"))
    top_flows = leaders(flows, k, descending_with_tiebreak("flow", "src"), ["dst"])
    with_dst_scores = top_flows.join(scores.withColumnRenamed("id", "dst"), "dst")
    share = F.try_divide("flow", "score")
    return with_dst_scores.select(
        "dst", "position", "src", "flow", share.alias("share")
    )


def top_k_per_group(
    vertices: DataFrame, scores: DataFrame, attribute: str, k: int
) -> DataFrame:
    """Return the top ``k`` vertices per ``attribute`` value, with their ``share`` of the group's total score."""
    group_scores = _join_group_scores(vertices, scores, attribute)
    totals = group_scores.groupBy(attribute).agg(F.sum("score").alias("total"))
    top_scores = leaders(group_scores, k, descending_with_tiebreak(), [attribute]).join(
        totals, attribute
    )
    share = F.try_divide("score", "total")
    return top_scores.select(attribute, "position", "id", "score", share.alias("share"))


def group_inequality(
    vertices: DataFrame, scores: DataFrame, attribute: str
) -> DataFrame:
    """Return ``n_vertices``, ``total_score``, ``top_score`` and ``gini`` per ``attribute`` value."""
    group_stats = gini(_join_group_scores(vertices, scores, attribute), [attribute])
    return group_stats.withColumnRenamed("n_ids", "n_vertices")


def degree_score_profile(
    graph: Graph, scores: DataFrame, degrees: DataFrame | None = None
) -> DataFrame:
    """Return the count, sum, min and max of scores per in-degree bucket (``band``): 0, 1, 2, 4, 8, etc.

    Args:
        degrees: Optional precomputed ``in_degree`` for every vertex.
    """
    bucket = F.expr("IF(in_degree = 0, 0L, shiftleft(1L, length(bin(in_degree)) - 1))")
    return (
        (
            in_degree(graph)
            if degrees is None
            else degrees.select(*graph.key, "in_degree")
        )
        .join(scores, graph.key)
        .groupBy(*graph.by, bucket.alias("band"))
        .agg(
            F.count("*").alias("n_vertices"),
            F.sum("score").alias("total_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


def _join_group_scores(
    vertices: DataFrame, scores: DataFrame, attribute: str
) -> DataFrame:
    return (
        vertices.where(F.col(attribute).isNotNull())
        .select("id", attribute)
        .join(scores, "id")
    )
