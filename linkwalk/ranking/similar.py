"""Top-k similar vertices for every vertex, ranked by personalised PageRank (random walk with restart).

All personalised rankings are estimated together by reverse push from each target
(Andersen et al., 2007). The residual mass bounds the error of every pair. The total mass that
reaches one source is at most 1 / (1 - d), so only a bounded number of its targets can exceed the
push threshold, even if it is a hub.

Targets are independent. On a large graph they are processed in batches, and only each source's
running top results are carried over to the next batch.
"""

from __future__ import annotations

import math
import sys
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed
from linkwalk.operators.degrees import weighted_degrees
from linkwalk.operators.ordering import leaders
from linkwalk.operators.skew import Lookup, ensure_min_partitions
from linkwalk.ranking.walk import DAMPING
from linkwalk.runtime.lineage import (
    AppendOnlyTable,
    discard,
    keep_and_measure,
    materialize,
    temporary_tables,
)
from linkwalk.runtime.session import PASS_BYTES, scoped_settings

# After this many iterations, unconverged targets also push residuals down to half the threshold.
# Otherwise those residuals would cross the threshold one at a time and cost an iteration each.
_STRICT_PASSES = 4
# Bytes per pushed residual, across shuffles, spills and materialized states.
_PAIR_BYTES = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def similar_vertices(
    graph: Graph, k: int, error: float = 0.01, damping: float = DAMPING
) -> DataFrame:
    """Return each source's top ``k`` vertices as ``source``, ``position``, ``neighbour`` and ``estimate``.

    Estimates never exceed the exact personalised PageRank and are at most ``error`` below it, including
    for pairs that are not returned.
    A source gets fewer than ``k`` rows only if it cannot reach that many other vertices.
    """
    if not 0 < damping < 1 or error <= 0:
        raise ValueError(
            "similarity needs a damping between 0 and 1, and a positive error"
        )
    graph.require_single()
    graph = to_directed(graph.materialized())
    indexed = weighted_degrees(graph).withColumn(
        "number", F.monotonically_increasing_id()
    )
    vertices = Lookup(indexed.drop("in_weight"), ["id"])
    arcs = vertices.join_both_ends(graph.edges.where(F.col("weight") > 0)).selectExpr(
        "src_number AS src", "dst_number AS dst", "weight / src_out_weight AS p"
    )
    arcs = materialize(ensure_min_partitions(materialize(arcs)))

    self_pairs = vertices.table.selectExpr("number AS src", "number AS dst")
    threshold = error / damping
    is_not_self = F.col("src") != F.col("dst")
    rank_order = [F.desc("estimate"), "dst"]
    n_bytes = arcs.count() * min(1 / threshold, vertices.n_rows) * _PAIR_BYTES
    n_batches = max(1, math.ceil(n_bytes / PASS_BYTES.get(arcs.sparkSession)))
    candidates = self_pairs.withColumn("estimate", F.lit(0.0)).limit(0)
    for batch in range(n_batches):
        targets = self_pairs.where(F.pmod(F.xxhash64("dst"), F.lit(n_batches)) == batch)
        updated = AppendOnlyTable()
        with temporary_tables(), scoped_settings(
            arcs.sparkSession, _SHUFFLE_CLEANUP_CONF
        ):
            pairs = _push_backwards(targets, arcs, damping, threshold).union(candidates)
            updated.append(
                leaders(pairs, k + 1, [is_not_self, *rank_order], ["src"]).drop(
                    "position"
                )
            )
        discard(candidates)
        candidates = updated.read()
    top_k = leaders(
        _backfill_neighbours(candidates, arcs, k, damping).where(is_not_self),
        k,
        rank_order,
        ["src"],
    )

    id_lookup = Lookup(vertices.table.select("number", "id"), ["number"])
    return id_lookup.join_both_ends(top_k).select(
        F.col("src_id").alias("source"),
        "position",
        F.col("dst_id").alias("neighbour"),
        F.greatest("estimate", F.lit(sys.float_info.min)).alias("estimate"),
    )


def _push_backwards(
    start: DataFrame, arcs: DataFrame, damping: float, threshold: float
) -> DataFrame:
    """Return an ``estimate`` for every pair reached by reverse push. Converged targets exit early."""
    residual = F.col("unpushed")
    totals = [F.sum(name).alias(name) for name in ("mass", "unpushed")]
    state = start.withColumns({"mass": F.lit(1.0), "unpushed": F.lit(1.0)})
    converged = []
    for iteration in count(1):
        active_targets = Lookup(
            state.where(residual > threshold).select("dst").distinct(), ["dst"]
        )
        if not active_targets.n_rows:
            break
        converged.append(active_targets.join(state, how="left_anti"))
        active = active_targets.join(state, how="left_semi")
        should_push = residual > (
            threshold if iteration <= _STRICT_PASSES else threshold / 2
        )

        residual_list = F.collect_list(F.struct("dst", "unpushed")).alias("amounts")
        frontier = Lookup(
            active.where(should_push).groupBy("src").agg(residual_list), ["src"]
        )
        messages = frontier.join(arcs, ["dst"]).select("src", "p", F.inline("amounts"))
        contribution = damping * F.col("p") * residual
        retained = active.select(
            "src", "dst", "mass", F.when(~should_push, residual).alias("unpushed")
        )
        merged = retained.union(
            messages.select("src", "dst", contribution, contribution)
        )
        state = materialize(merged.groupBy("src", "dst").agg(*totals))
        discard(frontier.table)
    estimate = ((1 - damping) * F.col("mass")).alias("estimate")
    return reduce(DataFrame.unionByName, converged, state).select(
        "src", "dst", estimate
    )


def _backfill_neighbours(
    candidates: DataFrame, arcs: DataFrame, k: int, damping: float
) -> DataFrame:
    """Extend lists with fewer than ``k`` neighbours by one hop per iteration, until they stop growing.

    Only a vertex's ``k + 1`` most probable links are needed: if it has more, those already fill any list.
    """
    top_arcs = leaders(arcs, k + 1, [F.desc("p"), "dst"], ["src"]).groupBy("src")
    adjacency = Lookup(
        top_arcs.agg(F.collect_list(F.struct("dst", "p")).alias("links")), ["src"]
    )
    completed, pending = [], candidates
    for _ in range(k):
        lengths = pending.groupBy("src").count().where(F.col("count") <= k)
        underfilled = Lookup(lengths, ["src"], F.sum("count").alias("n_pairs"))
        if not underfilled.n_rows:
            break
        completed.append(underfilled.join(pending, how="left_anti"))
        existing = underfilled.join(pending, how="left_semi")
        next_hops = adjacency.join(existing, ["dst"]).select(
            "src", "estimate", F.inline("links")
        )
        expanded = next_hops.select(
            "src", "dst", damping * F.col("estimate") * F.col("p")
        )
        merged = (
            existing.union(expanded)
            .groupBy("src", "dst")
            .agg(F.max("estimate").alias("estimate"))
        )
        pending, metrics = keep_and_measure(
            merged, F.count("*").alias("n_pairs"), keep=materialize
        )
        if metrics["n_pairs"] == underfilled.measures["n_pairs"]:
            break
    return reduce(DataFrame.unionByName, completed, pending)
