"""A graph with its vertex totals and link layout, computed once and shared across ranking runs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from copy import copy
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from linkwalk.functions.numbers import zero_if_null
from linkwalk.graph import Graph
from linkwalk.operators.build import get_large_edge_log, to_directed
from linkwalk.operators.skew import Lookup
from linkwalk.ranking.links import Links, create_iteration_session, packed_links
from linkwalk.ranking.stripes import BlockAssignment, StripedLayout
from linkwalk.ranking.tiles import (
    BlockLayout,
    IndexedGraph,
    TiledLayout,
    build_tiled_graph,
    tiled_links,
)
from linkwalk.ranking.walk import UNWEIGHTED, Walk
from linkwalk.runtime.lineage import discard, materialize
from linkwalk.runtime.session import TILE_ROWS, rebind_to_session


class MessageSender(Protocol):
    """Propagates values along links, like ``Links.send``."""

    @property
    def session(self) -> SparkSession: ...

    def send(self, rows: DataFrame, amounts: Mapping[str, str]) -> DataFrame: ...


class WalkableGraph(Protocol):
    """The graph interface required by power iteration. The edges need not exist as a table."""

    vertices: DataFrame
    n_vertices: int

    def links(self) -> AbstractContextManager[MessageSender | TiledLayout]: ...


class PreparedGraph(WalkableGraph, Protocol):
    """A ``WalkableGraph`` with vertex degrees and an edge count, usable by every model."""

    n_edges: int


class SearchGraph(NamedTuple):
    """Graph search inputs: every vertex ``id`` and a context manager for the positive-weight links.

    A large stored graph also has ``stripes``, where ``passable`` is 1 for those links and 0 for the rest.
    """

    vertices: DataFrame
    n_vertices: int
    links: AbstractContextManager[Links]
    stripes: AbstractContextManager[StripedLayout] | None = None


class SearchableGraph(Protocol):
    """A graph that provides its own ``SearchGraph``."""

    def paths(self) -> SearchGraph: ...


@dataclass(frozen=True)
class PackedGraph:
    """A ``WalkableGraph`` that reuses already packed links for runs with different vertex columns."""

    vertices: DataFrame
    n_vertices: int
    sender: MessageSender | TiledLayout

    def links(self) -> AbstractContextManager[MessageSender | TiledLayout]:
        return nullcontext(self.sender)


class RankingGraph:
    """A graph prepared for random walks using one or more edge ``weights``.

    Attributes:
        vertices: ``id``, the requested ``attributes``, ``in_degree`` and ``out_degree``, and
            ``in_<w>`` and ``out_<w>`` for each weight column.

    Args:
        for_steps: Whether ``layout`` will be needed. If so, a large graph is tiled eagerly and its totals
            are computed from the tiles, avoiding another shuffle of all edges.
    """

    def __init__(
        self,
        graph: Graph,
        weights: Sequence[str] = ("weight",),
        attributes: Sequence[str] = (),
        for_steps: bool = False,
    ):
        graph.require_single()
        self._given = graph
        self._weights = {
            name: F.lit(1) if name == UNWEIGHTED else F.col(name) for name in weights
        }
        weight_exprs = {UNWEIGHTED: F.lit(1)} | self._weights
        incoming = {f"in_{name}": expr for name, expr in weight_exprs.items()}
        outgoing = {f"out_{name}": expr for name, expr in weight_exprs.items()}
        columns = dict.fromkeys(["id", *attributes, *incoming, *outgoing])
        self._ready: list[IndexedGraph] = []
        if for_steps and self._fills_tiles(n_rows := self._count_rows()):
            self._ready.append(indexed_graph := self._number(n_rows))
            degrees = {
                name: F.col(name).cast("long") for name in ("in_degree", "out_degree")
            }
            totals = rebind_to_session(
                indexed_graph.vertices(), graph.edges.sparkSession
            ).withColumns(degrees)
            missing_cols = [name for name in columns if name not in totals.columns]
            if graph.listed is not None and (missing_cols or indexed_graph.has_repeats):
                totals = totals.join(
                    graph.listed.select("id", *missing_cols), "id", "left"
                )
        else:
            totals = self._graph.vertex_totals(incoming, outgoing)
        self._totals = Lookup(
            totals.select(*columns),
            ["id"],
            zero_if_null(F.sum("out_degree")).alias("n_edges"),
            *(
                zero_if_null(F.max(name)).alias(f"max_{name}")
                for name in ("in_degree", "out_degree")
            ),
        )
        self.vertices = self._totals.table
        self.n_vertices = self._totals.n_rows
        self.n_edges = self._totals.measures["n_edges"]

    @classmethod
    def for_walks(cls, graph: Graph, walks: Iterable[Walk]) -> RankingGraph:
        """Build a ``RankingGraph`` with every edge and vertex column that ``walks`` reference."""
        walks = list(walks)
        attributes = [
            name for w in walks for name in (w.jump, w.start, w.within) if name
        ]
        return cls(
            graph,
            [walk.weight for walk in walks],
            attributes,
            any(not w.retain for w in walks),
        )

    def with_vertices(self, vertices: DataFrame) -> RankingGraph:
        """Return a shallow copy that uses ``vertices``, the same vertices with additional columns."""
        graph_copy = copy(self)
        graph_copy.vertices = vertices
        return graph_copy

    def links(
        self,
        backwards: bool = False,
        also: Mapping[str, Column] | None = None,
        session: SparkSession | None = None,
    ) -> AbstractContextManager[Links]:
        """Return the packed links, with transition probabilities stored under each weight's name.

        Args:
            backwards: Reverse the links but keep their probabilities, transposing the transition matrix.
            also: Additional values to store on the links, as expressions over the edge columns.
            session: The session to pack them for, from ``create_bucketed_session``. Defaults to one sized
                for the graph.
        """
        values = {
            n: zero_if_null(F.try_divide(w, f"src_out_{n}"))
            for n, w in self._weights.items()
        }
        values |= also or {}
        if backwards:
            edges = self._totals.join_both_ends(self._graph.edges)
            direction_cols = {
                "src": F.col("dst"),
                "dst": F.col("src"),
                "out_degree": F.col("dst_in_degree"),
            }
        else:
            edges = self._totals.join(self._graph.edges, ["src"], prefix="src_")
            direction_cols = {"out_degree": F.col("src_out_degree")}
        edges = edges.withColumns(values | direction_cols)
        max_degree = self._totals.measures[
            "max_in_degree" if backwards else "max_out_degree"
        ]
        session = session or create_iteration_session(
            edges.sparkSession, self.n_vertices + self.n_edges
        )
        return packed_links(
            rebind_to_session(edges, session), list(values), self.n_edges, max_degree
        )

    def layout(
        self, backwards: bool = False
    ) -> AbstractContextManager[Links | TiledLayout]:
        """Return the ``links`` for steps where every vertex sends, tiled if they exceed one tile."""
        if self._ready and not backwards:
            return tiled_links(self._ready.pop())
        n_rows = self.n_vertices + self.n_edges
        if not self._fills_tiles(n_rows):
            return self.links(backwards)
        if not backwards:
            return tiled_links(self._number(self.n_edges))
        edges = self._totals.join(self._graph.edges, ["src"], prefix="src_")
        probabilities = {
            n: F.try_divide(w, f"src_out_{n}") for n, w in self._weights.items()
        }
        reversed_links = materialize(
            self._link_rows(edges, ["dst", "src"], probabilities)
        )
        indexed_graph = build_tiled_graph(
            reversed_links, self.vertices.select("id"), n_rows, as_shares=False
        )
        discard(reversed_links)
        return tiled_links(indexed_graph)

    def grid(self) -> BlockAssignment | None:
        """Return the block assignment for storing the links as stripes, or None if striping does not apply."""
        n_rows = self.n_vertices + self.n_edges
        return (
            BlockAssignment.of(self.vertices.sparkSession, n_rows)
            if self._fills_tiles(n_rows)
            else None
        )

    @cached_property
    def _graph(self) -> Graph:
        return to_directed(self._given.materialized())

    @cached_property
    def _id_type(self) -> DataType:
        edges = self._given.edges
        vertices = self._given.listed
        ids = [
            edges.select("src"),
            edges.select("dst"),
            *([] if vertices is None else [vertices.select("id")]),
        ]
        return reduce(DataFrame.union, ids).schema[0].dataType

    def _count_rows(self) -> int:
        edge_log = get_large_edge_log(self._given)
        return edge_log.n_rows if edge_log else self._graph.edges.count()

    def _fills_tiles(self, n_rows: int) -> bool:
        is_large = n_rows > TILE_ROWS.get(self._given.edges.sparkSession)
        return is_large and (
            isinstance(self._id_type, IntegralType) or self._id_type == StringType()
        )

    def _number(self, n_links: int) -> IndexedGraph:
        edge_log = get_large_edge_log(self._given)
        vertices = self._given.listed
        weights = {
            name: weight for name, weight in self._weights.items() if name != UNWEIGHTED
        }
        rows = self._link_rows(
            edge_log.rows if edge_log else self._graph.edges, ["src", "dst"], weights
        )
        ids = rows.selectExpr("src AS id").limit(0) if vertices is None else vertices
        ids = materialize(ids.select(F.col("id").cast(self._id_type)))
        indexed_graph = build_tiled_graph(
            rows,
            ids,
            n_links + ids.count(),
            bool(edge_log) and edge_log.among is not None,
        )
        discard(ids)
        return indexed_graph

    def _link_rows(
        self,
        edges: DataFrame,
        endpoint_cols: Sequence[str],
        values: Mapping[str, Column],
    ) -> DataFrame:
        src, dst = (F.col(name).cast(self._id_type) for name in endpoint_cols)
        value_cols = (
            zero_if_null(value).cast("double").alias(f"values_{name}")
            for name, value in values.items()
        )
        return edges.select(src.alias("src"), dst.alias("dst"), *value_cols)


def open_link_layout(
    graph: WalkableGraph,
) -> AbstractContextManager[MessageSender | BlockLayout]:
    """Open the link layout for power iteration. Links that already have a layout are reused as is."""
    return graph.layout() if hasattr(graph, "layout") else graph.links()
