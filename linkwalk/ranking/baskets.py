"""Rank items by basket co-occurrence without materializing the item pairs.

Each pair of rows in a basket with different items adds 1 to the edge weight between those items. A
basket of n rows would produce O(n^2) pairs, so scores are instead propagated from items to baskets
and back, and each item's contribution to itself is subtracted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.operators.ordering import descending_with_tiebreak, leaders
from linkwalk.operators.skew import Lookup, with_group_totals
from linkwalk.ranking.links import Links, create_iteration_session, packed_links
from linkwalk.ranking.power import run_power_iteration
from linkwalk.ranking.walk import DAMPING, MAX_ITERATIONS, Walk
from linkwalk.runtime.lineage import keep_and_measure, materialize
from linkwalk.runtime.session import rebind_to_session


def top_basket_items(
    rows: DataFrame,
    k: int,
    damping: float = DAMPING,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the top ``k`` items with ``position``, ``id``, ``score`` and co-occurrence ``degree``.

    Args:
        rows: ``basket`` and ``item`` columns. Duplicate rows each count; rows with a null are ignored.
    """
    walk = Walk(damping, max_iterations)
    graph = _BasketGraph(rows)
    (ranking,) = run_power_iteration(graph, [walk])
    top_items = Lookup(leaders(ranking.scores, k, descending_with_tiebreak()), ["id"])

    # Generate pairs only for the top items, so each row explodes into at most k rows.
    top_item_rows = top_items.join(graph.contents, ["item"], "left_semi")
    top_by_basket = Lookup(
        top_item_rows.groupBy("basket").agg(F.collect_list("item").alias("ids")),
        ["basket"],
    )
    item_pairs = top_by_basket.join(graph.contents).select(
        F.explode("ids").alias("id"), "item"
    )
    degrees = item_pairs.groupBy("id").agg(
        (F.count_distinct("item") - 1).alias("degree")
    )
    return top_items.join(degrees).select("position", "id", "score", "degree")


@dataclass(frozen=True)
class _BasketSender:
    into: Links
    out_of: Links
    own_part: Links

    @property
    def session(self) -> SparkSession:
        return self.into.session

    def send(self, rows: DataFrame, amounts: Mapping[str, str]) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in amounts]
        basket_totals = self.into.send(rows, amounts).groupBy("id").agg(*sum_exprs)
        return self.out_of.send(basket_totals, amounts).union(
            self.own_part.send(rows, amounts)
        )


class _BasketGraph:
    """A ``WalkableGraph`` implementation of the item co-occurrence graph."""

    def __init__(self, rows: DataFrame):
        count_expr = F.count("*").cast("double").alias("copies")
        item_counts = (
            rows.dropna(subset=["basket", "item"])
            .groupBy("basket", "item")
            .agg(count_expr)
        )
        size_exprs = [F.sum("copies").alias("size"), F.count("*").alias("n_items")]
        multi_item_baskets = with_group_totals(
            materialize(item_counts), ["basket"], *size_exprs
        ).where(F.col("n_items") > 1)
        self.contents, self._seen = keep_and_measure(
            multi_item_baskets,
            F.count("*").alias("n_rows"),
            zero_if_null(F.max("n_items")).alias("max_items"),
            keep=materialize,
        )
        items = self.contents.groupBy(F.col("item").alias("id")).agg(
            F.expr("sum(copies * (size - copies)) AS out_weight"),
            F.expr("sum(copies * copies) AS own_weight"),
            F.count("*").alias("n_baskets"),
        )
        self._items = Lookup(
            items, ["id"], zero_if_null(F.max("n_baskets")).alias("max_baskets")
        )
        self.vertices = self._items.table
        self.n_vertices = self._items.n_rows

    @contextmanager
    def links(self) -> Iterator[_BasketSender]:
        weighted_contents = self._items.join(self.contents, ["item"])
        edge_dfs = [
            weighted_contents.selectExpr(
                "item", "basket", "copies / out_weight", "n_baskets"
            ),
            self.contents.selectExpr("basket", "item", "copies", "n_items"),
            self.vertices.selectExpr("id", "id", "-own_weight / out_weight", "1L"),
        ]
        max_degrees = [self._items.measures["max_baskets"], self._seen["max_items"], 1]
        n_rows = self._seen["n_rows"]
        session = create_iteration_session(self.contents.sparkSession, n_rows)
        edge_dfs = [
            rebind_to_session(edges.toDF("src", "dst", "weight", "out_degree"), session)
            for edges in edge_dfs
        ]
        with ExitStack() as stack:
            link_contexts = [
                packed_links(edges, ["weight"], n_rows, max_degree)
                for edges, max_degree in zip(edge_dfs, max_degrees, strict=True)
            ]
            yield _BasketSender(*map(stack.enter_context, link_contexts))
