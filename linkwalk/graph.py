"""A weighted graph, or a collection of graphs, backed by DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.runtime.lineage import materialize


@dataclass(frozen=True)
class Graph:
    """A graph defined by an edge table and an optional vertex table.

    Attributes:
        edges: ``src``, ``dst`` and ``weight``, one row per pair. Weights are finite and >= 0.
            An undirected edge is stored once, with ``src <= dst``.
        listed: ``id`` and any attributes, one row per vertex. It supplies attributes and
            isolated vertices; edge endpoints are vertices whether listed or not.
        directed: Whether edges are directed from ``src`` to ``dst``.
        by: Grouping columns, present in both tables, that identify each graph in a collection.
        all_listed: Set if ``listed`` is known to contain every endpoint, to skip a scan of the edges.
    """

    edges: DataFrame
    listed: DataFrame | None = None
    directed: bool = True
    by: tuple[str, ...] = ()
    all_listed: bool = False

    @property
    def key(self) -> list[str]:
        """The columns that identify a vertex."""
        return [*self.by, "id"]

    @property
    def vertices(self) -> DataFrame:
        """One row per vertex with its attributes, which are null for unlisted endpoints."""
        return self.listed if self.all_listed else self.vertex_totals()

    def vertex_totals(
        self,
        incoming: Mapping[str, Column] | None = None,
        outgoing: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the vertices with named sums over their in-edges and out-edges, defaulting to 0.

        All sums are computed in one pass and partially aggregated before the shuffle, so
        high-degree vertices cause no skew.
        """
        is_source = F.col("_end") == 0
        terms = {
            name: F.when(~is_source, term) for name, term in (incoming or {}).items()
        }
        terms |= {
            name: F.when(is_source, term) for name, term in (outgoing or {}).items()
        }
        endpoints = self.edges.select(
            "*", F.posexplode(F.array("src", "dst")).alias("_end", "id")
        )
        if terms:
            totals = endpoints.groupBy(*self.key).agg(
                *(F.sum(t).alias(n) for n, t in terms.items())
            )
        else:
            totals = endpoints.select(*self.key).distinct()
        if self.listed is not None:
            totals = self.listed.drop(*terms).join(totals, self.key, "full")
        return totals.withColumns({name: zero_if_null(name) for name in terms})

    def attribute(self, name: str) -> DataFrame:
        """Return the key columns and the given attribute, possibly null, of every listed vertex."""
        if self.listed is None or name not in self.listed.columns:
            raise ValueError(f"the graph's vertices have no attribute {name!r}")
        return self.listed.select(*self.key, name)

    def require_single(self) -> None:
        """Raise ``ValueError`` for a collection, where vertex ids could collide across graphs."""
        if self.by:
            raise ValueError(
                f"this needs one graph, not a collection by {', '.join(self.by)}"
            )

    def materialized(self) -> Graph:
        """Return a copy with materialized edges, to avoid recomputing them on repeated reads."""
        return replace(self, edges=materialize(self.edges))
