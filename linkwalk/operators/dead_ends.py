"""Iteratively remove sinks (dead ends) until every remaining vertex can reach a cycle."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed
from linkwalk.operators.skew import Lookup
from linkwalk.runtime.lineage import discard, keep_and_measure, materialize

# Cap path lengths, which double indefinitely around a cycle. Paths to a sink are far shorter.
_INFINITE_LENGTH = 2**60


def peel_sinks(graph: Graph) -> DataFrame:
    """Return each vertex's 1-based sink removal round as ``removed_in``, or null if never removed.

    The round equals the number of vertices on the longest path from the vertex to a sink, so rounds
    need not run sequentially. The working table holds paths (``src``, ``dst``, ``length``), with a
    null ``dst`` for the longest completed path. Paths are extended through every vertex with at most
    one open path of its own, which halves a linear chain on each iteration. Vertices known to reach
    a cycle are dropped, so later iterations process only unresolved vertices.
    """
    graph.require_single()
    graph = to_directed(graph.materialized())
    open_paths = graph.edges.select("src", "dst")
    vertices = materialize(graph.vertices.select("id"))
    paths = open_paths.unionByName(vertices.toDF("src"), allowMissingColumns=True)
    paths = materialize(paths.withColumn("length", F.lit(1).cast("long")))

    n_removed = 0
    for step in count(1):
        contractible = _find_contractible_vertices(paths)
        if contractible.measures["n_removed"] == n_removed:
            break
        n_removed = contractible.measures["n_removed"]
        extended = materialize(_extend_paths(paths, contractible))
        discard(paths, contractible.table)
        # Cycle detection costs several small passes, so run it only on iterations 2, 4, 8, etc.
        paths = (
            _drop_cycle_reaching_vertices(extended, step)
            if step > 1 and step.bit_count() == 1
            else extended
        )

    removed = contractible.table.where(F.isnull("next"))
    removal_rounds = removed.select(
        "id", F.col("finished").cast("int").alias("removed_in")
    )
    return vertices.join(removal_rounds, "id", "left")


def _drop_cycle_reaching_vertices(paths: DataFrame, seed: int) -> DataFrame:
    """Drop vertices found to reach a cycle by following one heuristically chosen path per vertex.

    The heuristic prefers self-loops and paths to previously dropped vertices, followed by paths
    whose destination has the most open paths.
    """
    open_paths = paths.where(F.col("dst").isNotNull()).select("src", "dst")
    degrees = Lookup(
        paths.groupBy(F.col("src").alias("id")).agg(F.count("dst").alias("degree")),
        ["id"],
    )
    reaches_cycle = (F.isnull("degree") | (F.col("src") == F.col("dst"))).alias("safe")
    best_path = F.max(
        F.struct(reaches_cycle, "degree", F.xxhash64("dst", F.lit(seed)), "dst")
    ).alias("best")
    selected = degrees.join(open_paths, ["dst"], "left").groupBy("src").agg(best_path)
    detected = Lookup(
        _find_cycle_reaching_walks(
            selected.selectExpr("src AS id", "best.dst AS at", "best.safe")
        ),
        ["id"],
    )
    cycle_reaching = Lookup(
        detected.table.union(
            detected.join(open_paths, ["dst"], "left_semi").select("src")
        ).distinct(),
        ["id"],
    )
    unresolved_paths = materialize(cycle_reaching.join(paths, ["src"], "left_anti"))
    discard(paths, degrees.table, detected.table, cycle_reaching.table)
    return unresolved_paths


def _find_cycle_reaching_walks(walks: DataFrame) -> DataFrame:
    """Return the ``id`` of each one-step walk that is marked ``safe`` or reaches a ``safe`` walk or a cycle.

    Pointer jumping doubles the walk length on each iteration. A walk has entered a cycle if both
    halves have the same minimum vertex id.
    """
    walks = walks.withColumns(
        {"lowest": F.col("at"), "at": F.when(~F.col("safe"), F.col("at"))}
    )
    while True:
        walks, metrics = keep_and_measure(
            walks, F.count("at").alias("n_open"), keep=materialize
        )
        if not metrics["n_open"]:
            return walks.where("safe").select("id")
        reaches_cycle = F.expr("safe OR (next_safe OR lowest = next_lowest) IS TRUE")
        walks = (
            Lookup(walks, ["id"])
            .join(walks, ["at"], "left", "next_")
            .select(
                "id",
                F.when(~reaches_cycle, F.col("next_at")).alias("at"),
                reaches_cycle.alias("safe"),
                F.least("lowest", "next_lowest").alias("lowest"),
            )
        )


def _find_contractible_vertices(paths: DataFrame) -> Lookup:
    """Return the vertices whose open paths, if any, all lead to the same ``next`` vertex."""
    is_open = F.col("dst").isNotNull()
    length = F.col("length")
    summary = paths.groupBy(F.col("src").alias("id")).agg(
        F.min("dst").alias("next"),
        F.max(F.when(is_open, length)).alias("onward"),
        F.max(F.when(~is_open, length)).alias("finished"),
        F.min("dst").eqNullSafe(F.max("dst")).alias("passable"),
    )
    n_removed = F.count_if(F.isnull("next")).alias("n_removed")
    return Lookup(summary.where("passable").drop("passable"), ["id"], n_removed)


def _extend_paths(paths: DataFrame, contractible: Lookup) -> DataFrame:
    """Replace each path into a contractible vertex with an extended path and a completed path."""
    joined = contractible.join(paths, ["dst"], "left")
    is_unmatched = F.isnull("finished")
    extended_path = F.struct(
        F.when(is_unmatched, F.col("dst")).otherwise(F.col("next")).alias("end"),
        F.when(is_unmatched, 0).otherwise(F.col("onward")).alias("extra"),
    )
    completed_path = F.struct(
        F.lit(None).alias("end"), F.col("finished").alias("extra")
    )
    length = F.least(F.col("length") + F.col("extra"), F.lit(_INFINITE_LENGTH))
    return (
        joined.select("src", "length", F.inline(F.array(extended_path, completed_path)))
        .where(F.col("extra").isNotNull())
        .groupBy("src", F.col("end").alias("dst"))
        .agg(F.max(length).alias("length"))
    )
