"""Detect spider traps in a graph.

A trap is a strongly connected component with at least one edge and no outgoing edges. Traps
accumulate score and slow convergence at high damping factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed
from linkwalk.operators.skew import Lookup, with_group_totals
from linkwalk.operators.spreading import spread_lowest
from linkwalk.runtime.lineage import materialize

# Sentinel colour for vertices that can reach a sink. It is lower than any vertex's own colour.
_DRAINED = -(2**63)


def find_traps(graph: Graph) -> DataFrame:
    """Return each trapped ``id`` with its ``trap`` (smallest member id), ``trap_size`` and ``n_entries``.

    Edges of weight 0 are ignored, and ids must be integers (see ``prepare_graph``).

    Label propagation assigns each vertex the minimum colour reachable from it. A vertex that keeps
    its own colour is a root, reachable from every vertex of that colour. The vertices reachable from
    a root therefore form a trap, unless one of them has an edge to a different colour.
    """
    graph.require_single()
    edges = materialize(
        to_directed(graph).edges.where(F.col("weight") > 0).select("src", "dst")
    )
    # This hash is collision-free on 64-bit integers, so each vertex's own colour is unique.
    own_colour = F.xxhash64(F.col("id").cast("long"))
    degrees = Graph(edges).vertex_totals(outgoing={"out_degree": F.lit(1)})
    initial_colour = F.when(F.col("out_degree") == 0, _DRAINED).otherwise(own_colour)
    reversed_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    vertex_colours = spread_lowest(
        degrees.select("id", initial_colour.alias("colour")), reversed_edges
    )

    candidates = Lookup(vertex_colours.where(F.col("colour") != _DRAINED), ["id"])
    crosses_colours = (F.col("src_colour") != F.col("dst_colour")).alias("leaks")
    candidate_edges = materialize(
        candidates.join_both_ends(edges).select("src", "dst", crosses_colours)
    )
    roots = candidates.table.where(F.col("colour") == own_colour)
    reachable = spread_lowest(
        roots, candidate_edges.where("NOT leaks").select("src", "dst")
    )

    exit_vertices = (
        candidate_edges.where("leaks").select(F.col("src").alias("id")).distinct()
    )
    colours_with_exits = Lookup(
        reachable.join(exit_vertices, "id").select("colour").distinct(), ["colour"]
    )
    trap_lookup = Lookup(colours_with_exits.join(reachable, how="left_anti"), ["id"])

    # Traps have no outgoing edges, so an edge enters one if and only if its dst is trapped and its src is not.
    entry_edges = trap_lookup.join(
        trap_lookup.join(edges, ["dst"], "left_semi"), ["src"], "left_anti"
    )
    entry_counts = entry_edges.groupBy(F.col("dst").alias("id")).count()
    agg_exprs = [
        F.min("id").alias("trap"),
        F.count("*").alias("trap_size"),
        zero_if_null(F.sum("count")).alias("n_entries"),
    ]
    members = materialize(trap_lookup.table.join(entry_counts, "id", "left"))
    return with_group_totals(members, ["colour"], *agg_exprs).drop("colour", "count")
