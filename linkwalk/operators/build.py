"""Build a graph from raw edge rows and change the direction of its edges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import is_amount
from linkwalk.graph import Graph
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import mark_as_view
from linkwalk.runtime.session import TILE_ROWS


@dataclass
class EdgeLog:
    """Stored, unaggregated edge rows of a directed graph, for operators that aggregate them on the fly.

    Attributes:
        rows: ``src``, ``dst`` and ``weight`` of the valid rows.
        among: The graph's listed vertices, if only rows with both endpoints in that set apply.
        n_rows: Cached row count, or None if not yet computed.
    """

    rows: DataFrame
    among: DataFrame | None = None
    n_rows: int | None = None


_edge_logs: WeakKeyDictionary[DataFrame, EdgeLog] = WeakKeyDictionary()


def edge_weight(edges: DataFrame) -> Column:
    """Return each row's weight, defaulting to 1 if the value is null or the column is missing."""
    if "weight" not in edges.columns:
        return F.lit(1.0)
    return F.coalesce(F.col("weight").cast("double"), F.lit(1.0))


def has_both_endpoints() -> Column:
    """Return whether ``src`` and ``dst`` are both non-null."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def edge_rejection_reason(raw_edges: DataFrame) -> Column:
    """Return each row's rejection reason (``no_end`` or ``bad_weight``), or null if it is valid."""
    return F.when(~has_both_endpoints(), "no_end").when(
        ~is_amount(edge_weight(raw_edges)), "bad_weight"
    )


def filter_valid_edges(raw_edges: DataFrame) -> DataFrame:
    """Fill in missing weights and keep rows with both endpoints and a finite, non-negative weight."""
    weighted = raw_edges.withColumn("weight", edge_weight(raw_edges))
    return weighted.where(has_both_endpoints() & is_amount(F.col("weight")))


def get_rejected_edges(raw_edges: DataFrame) -> DataFrame:
    """Return the rows dropped by ``filter_valid_edges``, each with its rejection ``reason``."""
    return raw_edges.withColumn("reason", edge_rejection_reason(raw_edges)).where(
        F.col("reason").isNotNull()
    )


def canonicalize_endpoints(
    edges: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Order endpoints as ``src <= dst``, so both orientations of an undirected edge compare equal."""
    should_swap = (F.col("src") > F.col("dst")) & condition
    src, dst = F.col("src"), F.col("dst")
    return edges.withColumns(
        {
            "src": F.when(should_swap, dst).otherwise(src),
            "dst": F.when(should_swap, src).otherwise(dst),
        }
    )


def add_reverse_edges(edges: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Add the reverse of each edge in a single pass. Self-loops are not duplicated."""
    src = F.col("src")
    dst = F.col("dst")
    is_reversed = F.col("_flipped")
    exploded = edges.withColumn(
        "_flipped", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    return (
        exploded.where(~is_reversed | ((src != dst) & condition))
        .withColumns(
            {
                "src": F.when(is_reversed, dst).otherwise(src),
                "dst": F.when(is_reversed, src).otherwise(dst),
            }
        )
        .drop("_flipped")
    )


def merge_edges(
    raw_edges: DataFrame, *also: Column, directed: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid rows to one edge per vertex pair, summing weights and applying any ``also`` aggregates."""
    valid_edges = filter_valid_edges(raw_edges)
    pairs = valid_edges if directed else canonicalize_endpoints(valid_edges)
    return pairs.groupBy(*by, "src", "dst").agg(F.sum("weight").alias("weight"), *also)


def graph_from_edges(
    raw_edges: DataFrame,
    vertices: DataFrame | None = None,
    directed: bool = True,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    stored: bool = False,
) -> Graph:
    """Build a graph from an edge log with ``src``, ``dst`` and optional ``weight`` columns.

    Rows with a null endpoint or a negative or non-finite weight are dropped (see
    ``get_rejected_edges``), and duplicate edges are merged by summing their weights.

    Args:
        vertices: Known vertices (unique ``id``) and their attributes.
        by: Grouping columns that identify each graph in a collection.
        also: Additional aggregates over the rows of each vertex pair, which become edge columns.
        stored: Whether the input is cheap to rescan, so a large graph can be ranked without
            materializing the merged edges.
    """
    listed_vertices = (
        None if vertices is None else vertices.where(F.col("id").isNotNull())
    )
    edges = merge_edges(raw_edges, *also, directed=directed, by=by)
    if stored and directed and not by and not also:
        _edge_logs[edges] = EdgeLog(
            mark_as_view(filter_valid_edges(raw_edges).select("src", "dst", "weight"))
        )
    return Graph(edges, listed_vertices, directed, tuple(by))


def get_large_edge_log(graph: Graph) -> EdgeLog | None:
    """Return the graph's edge log if it has one larger than a single tile, otherwise None."""
    edge_log = _edge_logs.get(graph.edges) if graph.directed else None
    if edge_log is None or (
        edge_log.among is not None and edge_log.among is not graph.listed
    ):
        return None
    if edge_log.n_rows is None:
        edge_log.n_rows = edge_log.rows.count()
    return (
        edge_log
        if edge_log.n_rows > TILE_ROWS.get(edge_log.rows.sparkSession)
        else None
    )


def materialize_for_ranking(graph: Graph) -> Graph:
    """Materialize the graph for repeated ranking, unless ``get_large_edge_log`` returns a log for it."""
    return graph if get_large_edge_log(graph) else graph.materialized()


def subgraph_from_log(
    edge_log: EdgeLog, raw_edges: DataFrame, vertices: DataFrame
) -> Graph:
    """Build the subgraph induced by ``vertices``.

    ``raw_edges`` must be exactly the log rows with both endpoints in ``vertices``.
    """
    edges = merge_edges(raw_edges)
    _edge_logs[edges] = replace(edge_log, among=vertices)
    return Graph(edges, vertices, all_listed=True)


def to_directed(graph: Graph) -> Graph:
    """Convert each undirected edge to two directed edges of the same weight. A directed graph is unchanged."""
    if graph.directed:
        return graph
    return replace(graph, edges=add_reverse_edges(graph.edges), directed=True)


def reverse_edges(graph: Graph) -> Graph:
    """Transpose the graph. An undirected graph is its own transpose."""
    if not graph.directed:
        return graph
    return replace(
        graph, edges=graph.edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})
    )


def flag_unlisted_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add ``unlisted_end``, which is true if either endpoint is missing from ``vertices``."""
    vertex_lookup = Lookup(vertices.select("id", F.lit(True).alias("listed")), ["id"])
    flagged = vertex_lookup.join_both_ends(edges, "left")
    has_unlisted_endpoint = F.col("src_listed").isNull() | F.col("dst_listed").isNull()
    return flagged.select(*edges.columns, has_unlisted_endpoint.alias("unlisted_end"))
