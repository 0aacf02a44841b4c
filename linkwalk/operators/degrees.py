"""Graph sizes, vertex degrees and derived distributions. Undirected edges count in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed, filter_valid_edges
from linkwalk.operators.skew import with_group_totals
from linkwalk.runtime.lineage import checkpoint

DIRECTIONS = ("in", "out")
# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def degree_column(direction: str) -> str:
    """Return the column name for ``direction``: ``in_degree`` or ``out_degree``."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    return f"{direction}_degree"


def graph_size(graph: Graph) -> DataFrame:
    """Return ``n_vertices`` and ``n_edges`` for each graph, counting undirected edges once."""
    totals = graph.vertex_totals(outgoing={"n_edges": F.lit(1)})
    size_aggs = [
        F.count("*").alias("n_vertices"),
        zero_if_null(F.sum("n_edges")).alias("n_edges"),
    ]
    return totals.groupBy(*graph.by).agg(*size_aggs)


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return the vertices with ``in_degree``, ``out_degree``, ``in_weight`` and ``out_weight``."""
    return to_directed(graph).vertex_totals(
        incoming={"in_degree": F.lit(1), "in_weight": F.col("weight")},
        outgoing={"out_degree": F.lit(1), "out_weight": F.col("weight")},
    )


def in_degree(graph: Graph) -> DataFrame:
    """Return the in-degree of every vertex, including zeros."""
    return vertex_degrees(graph).select(*graph.key, "in_degree")


def out_degree(graph: Graph) -> DataFrame:
    """Return the out-degree of every vertex, including zeros."""
    return vertex_degrees(graph).select(*graph.key, "out_degree")


def weighted_degrees(graph: Graph) -> DataFrame:
    """Return each vertex's ``in_weight`` and ``out_weight`` (adjacency matrix column and row sums)."""
    return vertex_degrees(graph).select(*graph.key, "in_weight", "out_weight")


def absorbing_flags(graph: Graph) -> DataFrame:
    """Flag vertices with zero incoming weight (``no_inlinks``) or zero outgoing weight (``dangling``)."""
    return vertex_degrees(graph).select(
        *graph.key,
        (F.col("in_weight") == 0).alias("no_inlinks"),
        (F.col("out_weight") == 0).alias("dangling"),
    )


def uniform_scores(graph: Graph) -> DataFrame:
    """Return the initial ranking ``score`` of 1/N for every vertex."""
    vertices = checkpoint(graph.vertices.select(*graph.key))
    with_counts = with_group_totals(
        vertices, graph.by, F.count("*").alias("n_vertices")
    )
    return with_counts.select(*graph.key, (1 / F.col("n_vertices")).alias("score"))


def jump_distributions(graph: Graph) -> DataFrame:
    """Return each vertex's teleport probabilities: ``uniform_share``, ``in_share`` and ``out_share``.

    The last two are its in-degree and out-degree divided by the edge count, or null without edges.
    """
    degrees = checkpoint(
        vertex_degrees(graph).select(*graph.key, "in_degree", "out_degree")
    )
    size_aggs = [F.count("*").alias("n_vertices"), F.sum("out_degree").alias("n_edges")]
    return with_group_totals(degrees, graph.by, *size_aggs).select(
        *graph.key,
        (1 / F.col("n_vertices")).alias("uniform_share"),
        F.try_divide("in_degree", "n_edges").alias("in_share"),
        F.try_divide("out_degree", "n_edges").alias("out_share"),
    )


def degree_share(graph: Graph, direction: str) -> DataFrame:
    """Return each vertex's ``in`` or ``out`` degree as a ``share`` of all edges."""
    share_column = degree_column(direction).replace("degree", "share")
    return jump_distributions(graph).select(
        *graph.key, F.col(share_column).alias("share")
    )


def transition_probabilities(graph: Graph) -> DataFrame:
    """Return the transition probability ``p`` from ``src`` to ``dst``, omitting sources with no out-weight."""
    edges = to_directed(graph.materialized()).edges
    with_totals = with_group_totals(
        edges, [*graph.by, "src"], F.sum("weight").alias("out_weight")
    )
    probability = F.col("weight") / F.col("out_weight")
    return with_totals.where(F.col("out_weight") > 0).select(
        *graph.by, "src", "dst", probability.alias("p")
    )


def estimate_graph_size(edge_log: DataFrame, time_column: str) -> DataFrame:
    """Estimate distinct vertex and edge counts in a raw edge log, per month and overall (``all``).

    A single pass builds monthly HyperLogLog sketches, which are merged for the total, so no edges
    are shuffled. ``n_rows`` is exact. Rows with a null timestamp count only towards the total.
    """
    vertex_sketches = [F.hll_sketch_agg(end, _SKETCH_BITS) for end in ("src", "dst")]
    monthly_sketches = (
        filter_valid_edges(edge_log)
        .groupBy(F.trunc(F.to_date(time_column), "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_union(*vertex_sketches).alias("vertices"),
            F.hll_sketch_agg(F.xxhash64("src", "dst"), _SKETCH_BITS).alias("edges"),
        )
    )
    monthly_sketches = checkpoint(monthly_sketches)
    size_aggs = [zero_if_null(F.sum("n_rows")).alias("n_rows")]
    size_aggs += [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
        for name in ("vertices", "edges")
    ]
    period = F.date_format("month", "yyyy-MM").alias("period")
    monthly_sizes = (
        monthly_sketches.where(F.col("month").isNotNull())
        .groupBy(period)
        .agg(*size_aggs)
    )
    return monthly_sizes.unionByName(
        monthly_sketches.agg(F.lit("all").alias("period"), *size_aggs)
    )
