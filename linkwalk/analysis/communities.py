"""Louvain community detection by local moves and graph coarsening (Blondel et al., 2008).

All vertices evaluate their moves in parallel, in one Spark job per iteration. Weights are quantized to
integers so that sums are order-independent, and all random choices are derived from hashes.
Results are therefore deterministic for a given graph, regardless of partitioning.

Vertices are identified by unique 64-bit hashes until the final community labels are assigned. Large levels
use ``BlockedGraph``. Small levels, and those with a hub whose arcs exceed the tile size, use an equivalent
row-based implementation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.analysis.neighbourhoods import BlockedGraph, neighbourhoods, rehash
from linkwalk.functions.numbers import NOISE_FLOOR, zero_if_null
from linkwalk.graph import Graph
from linkwalk.operators.build import add_reverse_edges, merge_edges
from linkwalk.operators.components import weak_components
from linkwalk.operators.skew import Lookup, with_group_totals
from linkwalk.ranking.links import Links, create_iteration_session, packed_links
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize
from linkwalk.runtime.session import TILE_ROWS, rebind_to_session

# Quantized weights sum to approximately 2 ** _TOTAL_BITS.
_TOTAL_BITS = 58
# Probability, in percent, of accepting a move to a smaller community. Moves to a larger one are always
# accepted. This prevents two vertices from swapping communities indefinitely.
_DOWNHILL_PERCENT = 30
# Stop after this many consecutive iterations with a gain below min_gain.
_MAX_STALLED_ROUNDS = 2
# The blocked layout is only worth its overhead once the arc count exceeds this fraction of a tile.
_MIN_FILL_RATIO = 1 / 32


def find_communities(
    graph: Graph, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Return each vertex's ``community`` (its smallest member id) and ``community_size``.

    Edge direction is ignored. Vertices move to the neighbouring community with the highest modularity gain,
    then each community is contracted into one vertex. This repeats until the gain falls below ``min_gain``.
    A final pass refines the original vertices and splits disconnected communities, so each community is
    connected by positive-weight edges. Vertices without such an edge form singleton communities.

    Args:
        resolution: Values above 1 favour smaller communities; values below 1 favour larger ones.
        min_gain: Modularity gain threshold for continuing with further iterations or levels.
    """
    if resolution <= 0 or min_gain <= 0:
        raise ValueError("resolution and min_gain must be positive")
    graph = graph.materialized()
    edges = _get_undirected_edges(graph).where(F.col("weight") > 0)
    (total_weight,) = edges.agg(F.sum("weight")).first()
    if not total_weight:
        return graph.vertices.selectExpr(
            "id", "id AS community", "1L AS community_size"
        )
    vertices, salt = _hashed_vertices(graph)
    # Cast to single precision to drop the low-order bits, which can vary with summation order.
    scaled_weight = (F.col("weight") / 2.0 ** round(math.log2(total_weight))).cast(
        "float"
    )
    int_weight = F.greatest(F.ceil(scaled_weight * 2.0**_TOTAL_BITS), F.lit(1)).alias(
        "weight"
    )
    endpoints = [
        _hash(F.col(col).cast(vertices.schema["id"].dataType), salt).alias(col)
        for col in ("src", "dst")
    ]
    intra_edges = _find_intra_community_edges(
        materialize(add_reverse_edges(edges.select(*endpoints, int_weight))),
        resolution,
        min_gain,
    )
    components = weak_components(
        Graph(
            intra_edges, vertices.selectExpr("hash AS id").distinct(), all_listed=True
        )
    )
    membership = materialize(
        vertices.join(components.selectExpr("id AS hash", "component"), "hash").drop(
            "hash"
        )
    )
    discard(intra_edges, vertices)
    community_aggs = F.min("id").alias("community"), F.count("*").alias(
        "community_size"
    )
    return with_group_totals(membership, ["component"], *community_aggs).drop(
        "component"
    )


def modularity(graph: Graph, groups: DataFrame) -> float | None:
    """Return the intra-group weight fraction minus its expected value, or ``None`` if the total weight is zero.

    Edge direction is ignored, and a self-loop counts as one arc. The result is rounded to 12 significant
    digits to mask floating-point differences caused by summation order.

    Args:
        groups: Two columns: vertex id and group. Unassigned vertices are treated as singleton groups.
    """
    membership = Lookup(groups.toDF("id", "group").dropna(), ["id"])
    edges = membership.join_both_ends(_get_undirected_edges(graph), "left")
    is_loop = F.col("src") == F.col("dst")
    is_intra_group = is_loop | (F.col("src_group") == F.col("dst_group"))
    endpoints = [
        F.expr(f"struct({col} AS id, {col}_group AS group)") for col in ("src", "dst")
    ]
    arcs = edges.select(
        "*",
        F.inline(F.when(is_loop, F.array(endpoints[0])).otherwise(F.array(*endpoints))),
    )
    group_totals = arcs.groupBy("group", F.when(F.isnull("group"), F.col("id"))).agg(
        F.sum("weight").alias("volume"),
        zero_if_null(F.sum(F.when(is_intra_group, F.col("weight")))).alias("inside"),
    )
    group_totals, metrics = keep_and_measure(
        group_totals.select("volume", "inside"), F.sum("volume").alias("total")
    )
    if not (total_weight := metrics["total"]):
        return None
    (score,) = group_totals.agg(
        F.sum(F.col("inside") / total_weight - (F.col("volume") / total_weight) ** 2)
    ).first()
    discard(group_totals, membership.table)
    return float(f"{score:.12g}") if abs(score) > NOISE_FLOOR else 0.0


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy, with each vertex's ``strength`` (weighted degree)."""

    vertices: DataFrame
    arcs: DataFrame
    links: Links
    total: int
    resolution: float

    def improve(
        self, membership: DataFrame | None, min_gain: float
    ) -> tuple[DataFrame, float]:
        """Run local moves and return the best ``id`` to ``community`` assignment found and its modularity gain.

        Args:
            membership: Initial assignment, or ``None`` to start from singleton communities.
        """
        singletons = self.vertices.withColumn("community", F.col("id"))
        state = self._start(
            singletons if membership is None else self.vertices.join(membership, "id")
        )
        total_score = (
            F.sum(F.col("merit").cast("decimal(38, 0)")).cast("double").alias("merit")
        )
        metric_aggs = total_score, F.sum("n_restless").alias("n_restless")
        scores, best_state, n_stalled = [], state, 0
        for iteration in count():
            previous_states = [state, best_state]
            state, metrics = keep_and_measure(
                self._move(state, iteration), *metric_aggs
            )
            gain = metrics["merit"] - max(scores, default=-math.inf)
            scores.append(metrics["merit"])
            best_state = state if gain > 0 else best_state
            discard(*(df for df in previous_states if df is not best_state))
            n_stalled = n_stalled + 1 if gain < min_gain * self.total else 0
            if n_stalled == _MAX_STALLED_ROUNDS or not metrics["n_restless"]:
                best_membership = rebind_to_session(
                    self._held(best_state), self.vertices.sparkSession
                )
                return (
                    materialize(best_membership),
                    (max(scores) - scores[0]) / self.total,
                )

    def between(self, membership: DataFrame) -> DataFrame:
        """Return the arcs with ``src_community`` and ``dst_community`` added."""
        return Lookup(membership, ["id"]).join_both_ends(self.arcs)

    def _start(self, membership: DataFrame) -> DataFrame:
        return rebind_to_session(membership, self.links.session)

    def _held(self, state: DataFrame) -> DataFrame:
        return state.selectExpr("id", "held AS community")

    def _move(self, state: DataFrame, number: int) -> DataFrame:
        """Compute each vertex's next ``community``, previous community (``held``) and pre-move score (``merit``).

        The scores sum to the modularity times the total weight. Each vertex receives its own community
        through its self-loop, and candidates are partially aggregated before each shuffle.
        """
        messages = self.links.follow(
            _with_community_volumes(state.select("id", "community", "strength"))
        )
        candidates = messages.groupBy("dst", "community").agg(
            F.expr("sum(IF(id = dst, 0, weight)) AS tie"),
            F.expr("max(IF(id = dst, weight, NULL)) AS loop"),
            F.expr("max(volume) AS volume"),
            F.expr("max(dst_strength) AS strength"),
        )
        expected_weight = f"{self.resolution / self.total!r}D * strength * (volume - IF(loop IS NULL, 0, strength))"
        scored = candidates.selectExpr(
            "*",
            f"tie - {expected_weight} AS value",
            "struct(volume, community) AS standing",
        )
        best_moves = scored.groupBy("dst").agg(
            F.expr("max(struct(value, loop IS NOT NULL, standing)).standing AS wanted"),
            F.expr("max(IF(loop IS NULL, NULL, standing)) AS own"),
            F.expr("max(value + loop) AS merit"),
            F.expr("max(strength) AS strength"),
        )
        # Wrap the iteration number in an array so codegen does not inline it and recompile every iteration.
        random_draw = F.arrow_udf(_rehash_arrow, "long")("dst", F.array(F.lit(number)))
        should_move = f"wanted > own OR pmod(draw, 100) < {_DOWNHILL_PERCENT}"
        return best_moves.withColumn("draw", random_draw).selectExpr(
            "dst AS id",
            "strength",
            "merit",
            f"IF({should_move}, wanted.community, own.community) AS community",
            "own.community AS held",
            "int(wanted != own) AS n_restless",
        )


@dataclass(frozen=True)
class _BlockLevel(_Level):
    """A ``_Level`` backed by a ``BlockedGraph``."""

    links: BlockedGraph

    def between(self, membership: DataFrame) -> DataFrame:
        return rebind_to_session(
            self.links.between(membership), self.vertices.sparkSession
        )

    def _start(self, membership: DataFrame) -> DataFrame:
        return self.links.pack(membership)

    def _held(self, state: DataFrame) -> DataFrame:
        return self.links.held(state)

    def _move(self, state: DataFrame, number: int) -> DataFrame:
        return self.links.move(
            state, number, self.resolution / self.total, _DOWNHILL_PERCENT
        )


def _hashed_vertices(graph: Graph) -> tuple[DataFrame, int]:
    """Return the ``id`` to ``hash`` mapping and its salt, using the first salt that produces no collisions."""
    for salt in count():
        vertices = materialize(
            graph.vertices.select("id", _hash(F.col("id"), salt).alias("hash"))
        )
        if (
            vertices.repartition("hash")
            .distinct()
            .groupBy("hash")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return vertices, salt
        discard(vertices)


def _hash(vertex: Column, salt: int) -> Column:
    return (
        F.xxhash64(F.lit(salt), F.to_json(F.array(vertex)), vertex)
        if salt
        else F.xxhash64(vertex)
    )


def _rehash_arrow(hashes: pa.Array, numbers: pa.Array) -> pa.Array:
    return pa.array(rehash(hashes.to_numpy(), numbers.flatten().to_numpy()))


def _find_intra_community_edges(
    arcs: DataFrame, resolution: float, min_gain: float
) -> DataFrame:
    """Run Louvain and return ``src`` and ``dst`` for edges whose endpoints share a community."""
    with _build_level(arcs, resolution) as base_level:
        membership, gain = base_level.improve(None, min_gain)
        coarse_arcs = (
            _coarsen_graph(base_level, membership) if gain >= min_gain else None
        )
        while (level_arcs := coarse_arcs) is not None:
            with _build_level(level_arcs, resolution) as level:
                level_membership, gain = level.improve(None, min_gain)
                coarse_arcs = (
                    _coarsen_graph(level, level_membership)
                    if gain >= min_gain
                    else None
                )
            discard(level_arcs)
            remapped = Lookup(level_membership, ["id"]).join(
                membership, ["community"], prefix="new_"
            )
            membership = materialize(
                remapped.selectExpr("id", "new_community AS community")
            )
        labelled_edges = base_level.between(
            base_level.improve(membership, min_gain)[0]
        ).where("src < dst")
        intra_edges = materialize(
            labelled_edges.where("src_community = dst_community").select("src", "dst")
        )
    discard(arcs)
    return intra_edges


def _coarsen_graph(level: _Level, membership: DataFrame) -> DataFrame:
    endpoints = [F.col(f"{col}_community").alias(col) for col in ("src", "dst")]
    return materialize(
        level.between(membership)
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )


@contextmanager
def _build_level(arcs: DataFrame, resolution: float) -> Iterator[_Level]:
    """Build a level from symmetric arcs, with exactly one self-loop per vertex."""
    is_loop = F.col("src") == F.col("dst")
    vertex_stats = arcs.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("strength"),
        F.sum(F.when(is_loop, F.col("weight")).otherwise(0)).alias("loop"),
        (F.count_if(~is_loop) + 1).alias("degree"),
    )
    metric_aggs = (
        F.sum("strength").alias("total"),
        F.sum("degree").alias("n_arcs"),
        F.max("degree").alias("most"),
    )
    vertices = Lookup(vertex_stats, ["id"], *metric_aggs)
    total_weight, n_arcs, max_degree = (
        vertices.measures[name] for name in ("total", "n_arcs", "most")
    )
    strengths = vertices.table.select("id", "strength")
    tile_rows = TILE_ROWS.get(arcs.sparkSession)
    if n_arcs > _MIN_FILL_RATIO * tile_rows and max_degree <= tile_rows:
        with neighbourhoods(arcs, n_arcs) as blocked_graph:
            yield _BlockLevel(strengths, arcs, blocked_graph, total_weight, resolution)
        return
    arcs_with_loops = arcs.where(~is_loop).union(
        vertices.table.select("id", "id", "loop")
    )
    edges = vertices.join_both_ends(arcs_with_loops).withColumnRenamed(
        "src_degree", "out_degree"
    )
    edges = rebind_to_session(
        edges, create_iteration_session(arcs.sparkSession, n_arcs)
    )
    with packed_links(edges, ["weight", "dst_strength"], n_arcs, max_degree) as links:
        yield _Level(strengths, arcs, links, total_weight, resolution)


def _with_community_volumes(state: DataFrame) -> DataFrame:
    """Return ``id``, ``community`` and community ``volume`` (total strength), salting the key to reduce skew."""
    n_salts = 4 * int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = state.selectExpr("*", f"pmod(hash(id), {n_salts}) AS salt")
    partial_sums = salted.groupBy("community", "salt").agg(
        F.expr("sum(strength) AS part")
    )
    volumes = partial_sums.selectExpr(
        "community", "salt", "sum(part) OVER (PARTITION BY community) AS volume"
    )
    # Use a union: joining the state to its own aggregates would square the optimizer's size estimate every iteration.
    combined = salted.unionByName(volumes, allowMissingColumns=True)
    volume_expr = "max(volume) OVER (PARTITION BY community, salt) AS volume"
    return combined.selectExpr("id", "community", volume_expr).where("id IS NOT NULL")


def _get_undirected_edges(graph: Graph) -> DataFrame:
    graph.require_single()
    columns = ["src", "dst", "weight"]
    # Skip a no-op select so that already materialized edges are not copied again before a join.
    edges = (
        graph.edges if graph.edges.columns == columns else graph.edges.select(*columns)
    )
    return merge_edges(edges, directed=False) if graph.directed else edges
