"""Rank a graph or a collection of graphs under several configurations and return the results as tables.

Collections are parallelized across graphs. Each small graph is packed into one row and each task
ranks many such rows, so there is one shuffle regardless of the iteration count. Graphs larger than
``SMALL_GRAPH_ROWS`` are never packed; they share one distributed iteration loop. The threshold only
selects the execution strategy and does not affect the iterations or scores.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwalk.functions.numbers import is_close
from linkwalk.graph import Graph
from linkwalk.operators.build import to_directed
from linkwalk.operators.inequality import array_gini, gini
from linkwalk.operators.scores import union_with_key
from linkwalk.operators.skew import Lookup
from linkwalk.ranking.keyed import rank_keyed
from linkwalk.ranking.models import rank_many
from linkwalk.ranking.small_graphs import rank_batch
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.ranking.walk import (
    STEP_SCHEMA,
    UNWEIGHTED,
    Accuracy,
    RankingError,
    StepMetrics,
    Walk,
)
from linkwalk.runtime.lineage import keep_and_measure, materialize
from linkwalk.runtime.session import SMALL_GRAPH_ROWS, TASK_ROWS, create_local_dataframe

logger = logging.getLogger(__name__)

_RUN_STATS_SCHEMA = (
    "n_vertices bigint, n_edges bigint, iterations int, converged boolean"
)
_SIZE_COLUMNS = ["n_vertices", "n_edges"]
_SUMMARY_COLUMNS = [
    *_SIZE_COLUMNS,
    "iterations",
    "converged",
    "total_score",
    "top_score",
    "gini",
]


@dataclass(frozen=True)
class Study:
    """A parameter sweep, with one ranking run per parameter value.

    Attributes:
        parameter: Name of the result column that holds the parameter value.
        kind: SQL type of the parameter column.
        normalize: Whether to scale each run's scores to sum to 1.
    """

    parameter: str
    kind: str
    walks: Mapping[Any, Walk]
    normalize: bool = False

    def __post_init__(self) -> None:
        if not self.walks:
            raise ValueError(f"give at least one {self.parameter}")


class StudyTables(NamedTuple):
    """Result tables keyed by the study parameter and, for a collection, the graph key.

    Attributes:
        scores: ``id`` and ``score`` for each vertex.
        trace: One row of ``StepMetrics`` per iteration.
        summary: ``n_vertices``, ``n_edges``, ``iterations``, ``converged``, ``total_score``,
            ``top_score``, ``gini`` and ``sum_ok`` (scores sum to 1) for each run that has scores.
    """

    scores: DataFrame
    trace: DataFrame
    summary: DataFrame


def run_study(graph: Graph, study: Study) -> StudyTables:
    """Rank a graph, or every graph in a collection, as is for each run in the study."""
    if graph.by:
        return rank_collection(graph, study)
    return rank_single_graph(RankingGraph.for_walks(graph, study.walks.values()), study)


def rank_collection(graphs: Graph, study: Study) -> StudyTables:
    """Run a study on a collection of graphs identified by a single key column."""
    for walk in study.walks.values():
        uses_builtin_columns = walk.jump in (None, "in_degree", "out_degree") and not (
            walk.start or walk.within
        )
        if not uses_builtin_columns or walk.weight not in ("weight", UNWEIGHTED):
            raise ValueError("runs on a collection cannot name columns of their own")
        if walk.retain and isinstance(walk.stop, Accuracy):
            raise ValueError(
                "on a collection, the degree models cannot run to an accuracy"
            )
    (key,) = graphs.by
    graphs = to_directed(graphs)
    edges = graphs.edges.select(key, F.struct("src", "dst", "weight").alias("edge"))
    graph_rows, metrics = keep_and_measure(
        graphs.vertices.select(key, "id").unionByName(edges, allowMissingColumns=True),
        F.count("id").alias("n_vertices"),
        F.count("edge").alias("n_edges"),
        keep=materialize,
    )
    logger.info(
        "ranking graphs with %(n_vertices)d vertices and %(n_edges)d edges in all",
        metrics,
    )
    n_rows = metrics["n_vertices"] + metrics["n_edges"]
    spark = graph_rows.sparkSession
    threshold = SMALL_GRAPH_ROWS.get(spark)
    results = []
    if n_rows > threshold:
        large_graphs = Lookup(
            graph_rows.groupBy(key).count().where(F.col("count") > threshold), [key]
        )
        if large_graphs.n_rows:
            results.append(
                _rank_large_graphs(
                    large_graphs.join(graph_rows, how="left_semi"), key, study
                )
            )
            graph_rows = large_graphs.join(graph_rows, how="left_anti")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // TASK_ROWS.get(spark)
    )
    results.append(
        _rank_small_graphs(graph_rows.repartition(n_partitions, key), key, study)
    )
    return StudyTables(
        *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*results, strict=True))
    )


def rank_single_graph(graph: RankingGraph, study: Study) -> StudyTables:
    """Run a study on a single graph."""
    logger.info("ranking %d vertices and %d edges", graph.n_vertices, graph.n_edges)
    rankings = rank_many(graph, study.walks)
    if study.normalize:
        rankings = {value: ranking.normalized() for value, ranking in rankings.items()}
    scores = union_with_key(
        {value: r.scores for value, r in rankings.items()}, study.parameter, study.kind
    )
    # Materialize once; otherwise writing, range sampling and sorting would each unpack every run again.
    scores = materialize(scores)

    spark = scores.sparkSession
    parameter_ddl = f"{study.parameter} {study.kind}"
    trace_rows = [(value, *step) for value, r in rankings.items() for step in r.steps]
    stats_rows = [
        (v, r.n_vertices, graph.n_edges, r.iterations, r.converged)
        for v, r in rankings.items()
    ]
    run_stats = create_local_dataframe(
        spark, stats_rows, f"{parameter_ddl}, {_RUN_STATS_SCHEMA}"
    )
    summary = gini(scores, [study.parameter]).join(
        F.broadcast(run_stats), study.parameter
    )
    trace = create_local_dataframe(
        spark, trace_rows, f"{parameter_ddl}, {STEP_SCHEMA}"
    ).coalesce(1)
    return StudyTables(
        scores,
        trace,
        _with_sum_check(summary.select(study.parameter, *_SUMMARY_COLUMNS)),
    )


def _rank_large_graphs(graph_rows: DataFrame, key: str, study: Study) -> StudyTables:
    edges = graph_rows.where(F.col("edge").isNotNull()).select(key, "edge.*")
    graphs = Graph(
        edges,
        graph_rows.select(key, "id").dropna(subset="id"),
        by=(key,),
        all_listed=True,
    )
    run_keys = [key, study.parameter]
    parameter = F.lit(list(study.walks))[F.col("run")].cast(study.kind)
    run_scores, steps = (
        df.withColumns({key: F.col("graph"), study.parameter: parameter})
        for df in rank_keyed(graphs, list(study.walks.values()))
    )
    last_step = F.max(
        F.struct(F.col("iteration").alias("iterations"), "converged", "mass")
    ).alias("last")
    run_stats = Lookup(
        steps.groupBy(*run_keys, *_SIZE_COLUMNS)
        .agg(last_step)
        .select(*run_keys, *_SIZE_COLUMNS, "last.*"),
        run_keys,
    )
    if study.normalize:
        run_scores = run_stats.join(run_scores).withColumn(
            "score", F.try_divide("score", "mass")
        )
    scores = run_scores.select(*run_keys, "id", "score")
    summary = (
        gini(scores, run_keys)
        .join(run_stats.table, run_keys)
        .select(*run_keys, *_SUMMARY_COLUMNS)
    )
    return StudyTables(
        scores, steps.select(*run_keys, *StepMetrics._fields), _with_sum_check(summary)
    )


def _rank_small_graphs(graph_rows: DataFrame, key: str, study: Study) -> StudyTables:
    walks = list(study.walks.values())

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rank_batch(batch, walks)

    def get_run_value(values: list) -> Column:
        return F.lit(values)[F.col("run")]

    dtypes = dict(graph_rows.dtypes)
    schema = (
        f"graph {dtypes[key]}, ids array<{dtypes['id']}>, n_edges bigint, run int,"
        f" scores array<double>, steps array<struct<{STEP_SCHEMA}>>"
    )
    packed_graphs = graph_rows.groupBy(F.col(key).alias("graph")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("edge").alias("edges")
    )
    last_step = F.element_at("steps", -1)
    conserves_mass = get_run_value([walk.correction == "dangling" for walk in walks])
    is_invalid = (F.size("scores") != F.size(F.array_distinct("ids"))) | (
        conserves_mass & ~is_close(last_step["mass"], F.lit(1.0))
    )
    ranked_graphs, metrics = keep_and_measure(
        packed_graphs.mapInArrow(rank_partition, schema),
        F.count_if(is_invalid).alias("n_faulty"),
        keep=materialize,
    )
    if metrics["n_faulty"]:
        raise RankingError(
            f"{metrics['n_faulty']} runs lack one score per vertex or a total of 1"
        )

    run_keys = [key, study.parameter]
    parameter = get_run_value(list(study.walks)).cast(study.kind)
    scale = last_step["mass"] if study.normalize else F.lit(1.0)
    runs = ranked_graphs.withColumns(
        {key: F.col("graph"), study.parameter: parameter, "scale": scale}
    )
    vertices = runs.select(
        *run_keys, "scale", F.inline(F.arrays_zip("ids", "scores")).alias("id", "raw")
    )
    summary = runs.select(
        *run_keys,
        F.size("ids").cast("long").alias("n_vertices"),
        "n_edges",
        last_step["iteration"].alias("iterations"),
        last_step["converged"].alias("converged"),
        F.try_divide(last_step["mass"], "scale").alias("total_score"),
        F.try_divide(F.array_max("scores"), "scale").alias("top_score"),
        array_gini(F.col("scores"), last_step["mass"]).alias("gini"),
    )
    scores = vertices.select(
        *run_keys, "id", F.try_divide("raw", "scale").alias("score")
    )
    return StudyTables(
        scores, runs.select(*run_keys, F.inline("steps")), _with_sum_check(summary)
    )


def _with_sum_check(summary: DataFrame) -> DataFrame:
    return summary.withColumn("sum_ok", is_close(F.col("total_score"), F.lit(1.0)))
