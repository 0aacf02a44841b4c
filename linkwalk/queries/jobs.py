"""Queries that run an end-to-end job in a new output folder and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.operators.degrees import out_degree
from linkwalk.plans import inputs, sweeps
from linkwalk.plans.pictures import export_scored_graph
from linkwalk.plans.refresh import EdgeTable, PublishedRanking, refresh_after_changes
from linkwalk.plans.requests import process_requests
from linkwalk.plans.resume import resumable_rank
from linkwalk.plans.spam import audit_link_spam
from linkwalk.queries.definitions import (
    LINK_GRAPH_CTE,
    LATEST_CHANGES_CTE,
    build_ranking_cte,
)
from linkwalk.queries.graphs import RADIUS
from linkwalk.ranking.models import rank_many
from linkwalk.ranking.walk import DAMPING, MAX_ITERATIONS, Walk
from linkwalk.runtime.lineage import scratch_folder
from linkwalk.sources import results
from linkwalk.sources.tables import (
    games_as_edges,
    read_league_graph,
    read_link_graph,
    read_table,
)

_RESULT_COLUMNS = ["score", "iterations", "converged"]


def _links(spark: SparkSession, folder: str, listed: bool = False) -> inputs.GraphInput:
    """Read the link graph input. ``listed`` adds isolated pages, which only jobs that skip pruning need."""
    pages = read_table(spark, folder, "vertices").select("id") if listed else None
    return inputs.edge_input(read_table(spark, folder, "edges"), pages)


def _read_archive_input(spark: SparkSession, folder: str) -> inputs.GraphInput:
    return inputs.archive_input(read_table(spark, folder, "archives"))


def _new_output_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "results")


def damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return league scores and their Gini coefficients for five damping factors."""
    games = inputs.edge_input(
        games_as_edges(read_table(spark, folder, "games")), directed=False
    )
    scores = sweeps.scores_with_summary(
        sweeps.damping_sweep(games, _new_output_folder(spark))
    )
    return scores.selectExpr("damping", "id AS label", *_RESULT_COLUMNS, "gini")


def jump_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return scores and Gini coefficients for three teleport models, or no rows if pruning removes all edges."""
    scores = sweeps.scores_with_summary(
        sweeps.jump_sweep(_links(spark, folder), _new_output_folder(spark))
    )
    return scores.where(F.col("n_edges") > 0).select(
        "jump", "id", *_RESULT_COLUMNS, "gini"
    )


def settled_rank_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the damping and teleport sweeps on the pruned link graph, to a relative error of 1e-5 per score."""
    scores = sweeps.scores_with_summary(
        sweeps.model_study(_links(spark, folder), _new_output_folder(spark))
    )
    run_exprs = [
        "split_part(run, '@', 1) AS jump",
        "double(split_part(run, '@', 2)) AS damping",
    ]
    return scores.where(F.col("n_edges") > 0).selectExpr(
        *run_exprs, "id", "score", "gini", "n_vertices", "n_edges"
    )


def mapreduce_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unweighted ranking report for the pruned link graph."""
    report = sweeps.mapreduce_report(_links(spark, folder), _new_output_folder(spark))
    return report.select("id", *_RESULT_COLUMNS, "position", "line")


def rank_graph_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Process each ranking request on the pruned link graph and return its outcome."""
    requests = read_table(spark, folder, "run_requests")
    return process_requests(_links(spark, folder), requests, _new_output_folder(spark))


def archive_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each archived graph with five damping factors, using the ``no_inlinks`` correction."""
    store = sweeps.damping_sweep(
        _read_archive_input(spark, folder),
        _new_output_folder(spark),
        correction="no_inlinks",
    )
    scores = sweeps.scores_with_summary(store)
    return scores.selectExpr(
        "path", "damping", "id AS label", *_RESULT_COLUMNS, "sum_ok", "gini"
    )


def archive_jump_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each archived graph with three teleport models, using the ``no_inlinks`` correction."""
    store = sweeps.jump_sweep(
        _read_archive_input(spark, folder),
        _new_output_folder(spark),
        correction="no_inlinks",
    )
    scores = sweeps.scores_with_summary(store)
    return scores.selectExpr("path", "jump", "id AS label", *_RESULT_COLUMNS, "gini")


def archive_mapreduce_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unweighted ranking report for each archived graph."""
    report = sweeps.mapreduce_report(
        _read_archive_input(spark, folder), _new_output_folder(spark)
    )
    return report.selectExpr(
        "path", "id AS label", "score", "iterations", "position", "line"
    )


def matrix_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each valid adjacency matrix with five damping factors, treating columns as source vertices."""
    matrices = inputs.matrix_input(
        read_table(spark, folder, "adjacency"), column_is_source=True
    )
    scores = sweeps.scores_with_summary(
        sweeps.damping_sweep(matrices, _new_output_folder(spark))
    )
    return scores.selectExpr(
        "matrix_id", "damping", "id AS vertex", *_RESULT_COLUMNS, "gini"
    )


def radius_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the points in the radius graph, excluding isolated points."""
    points = inputs.point_input(read_table(spark, folder, "points"), RADIUS)
    scores = sweeps.scores_with_summary(
        sweeps.damping_sweep(points, _new_output_folder(spark), [DAMPING])
    )
    with_degrees = scores.join(out_degree(points.graph), "id")
    return with_degrees.selectExpr(
        "id", "out_degree AS degree", *_RESULT_COLUMNS, "gini"
    )


def scored_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of each valid GML document with scores and display labels for plotting."""
    store = export_scored_graph(
        inputs.gml_input(read_table(spark, folder, "gml_docs")),
        _new_output_folder(spark),
    )
    return store.read("vertices").selectExpr(
        "graph_id", "id AS label", "display_label", "score"
    )


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write two-iteration runs at damping 0.8 and 0.85, then full runs at 0.85 and 0.9, and read the store back."""
    batches = [
        {damping: Walk(damping, max_iterations) for damping in dampings}
        for dampings, max_iterations in (
            ((0.8, 0.85), 2),
            ((0.85, 0.9), MAX_ITERATIONS),
        )
    ]
    rankings = rank_many(
        read_league_graph(spark, folder),
        {w: w for batch in batches for w in batch.values()},
    )
    store = results.ResultStore(spark, _new_output_folder(spark))
    for batch in batches:
        results.write_results(
            store, {d: rankings[w] for d, w in batch.items()}, "damping", "double"
        )
    trace_counts = (
        store.read("trace").groupBy("damping").agg(F.count("*").alias("trace_rows"))
    )
    return (
        store.read("scores")
        .join(F.broadcast(trace_counts), "damping")
        .withColumnRenamed("id", "label")
    )


def link_rank_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return page scores from a run paused after five iterations and resumed from its checkpoint."""
    checkpoint_dir = _new_output_folder(spark)
    resumable_rank(_links(spark, folder, listed=True), checkpoint_dir, pause_after=5)
    ranking, resumed_after = resumable_rank(
        _links(spark, folder, listed=True), checkpoint_dir
    )
    return ranking.with_outcome().withColumn("resumed_after", F.lit(resumed_after))


LINK_RANK_RESUME_SQL = f"""WITH RECURSIVE {LINK_GRAPH_CTE}, {build_ranking_cte()}
SELECT *, least(iterations, 5) AS resumed_after FROM ranking"""


def edge_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the edge table and return the resulting edges."""
    table = EdgeTable(spark, _new_output_folder(spark))
    table.create(read_link_graph(spark, folder).edges)
    table.merge(read_table(spark, folder, "edge_changes"))
    return table.edges()


EDGE_CHANGES_MERGE_SQL = f"""WITH {LINK_GRAPH_CTE}, {LATEST_CHANGES_CTE}
SELECT src, dst, weight, change_id FROM winners WHERE live
UNION ALL SELECT src, dst, weight, NULL FROM arcs ANTI JOIN winners USING (src, dst)"""


def rank_refresh_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's published score before and after applying the change feed."""
    changes = read_table(spark, folder, "edge_changes")
    ranking = PublishedRanking(spark, _new_output_folder(spark))
    return refresh_after_changes(read_link_graph(spark, folder), changes, ranking)


def link_spam_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag high-scoring pages with low trust, seeded from the ``trusted`` topic, and rerank without them."""
    trusted = read_table(spark, folder, "jump_targets").where(
        F.col("topic") == "trusted"
    )
    return audit_link_spam(
        read_link_graph(spark, folder), trusted, _new_output_folder(spark)
    )
