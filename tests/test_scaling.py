"""Tests for query plans and partitioning that matter on a cluster, and for code paths used only by large tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import linkwalk
from linkwalk.operators import skew
from linkwalk.operators.ordering import leaders, with_positions
from linkwalk.operators.skew import Lookup
from linkwalk.queries import graphs, jobs, reports, sheets
from linkwalk.ranking import power, terrain
from linkwalk.ranking.collection import Study, rank_collection
from linkwalk.runtime import lineage
from linkwalk.runtime.session import (
    SMALL_GRAPH_ROWS,
    TASK_ROWS,
    create_local_dataframe,
    scoped_settings,
)
from tests import brute_force as plain
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.samples import SPIDER_TRAP_EDGES, make_small_graph

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    partition_sizes = [
        n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_sweep_iteration_shuffles_one_partially_aggregated_column(spark, monkeypatch):
    plans = []

    def record_plan(df, *metrics):
        plans.append(get_executed_plan(df))
        return lineage.keep_and_measure(df, *metrics)

    monkeypatch.setattr(power, "keep_and_measure", record_plan)
    linkwalk.rank_many(
        make_small_graph(spark, SPIDER_TRAP_EDGES),
        {d: linkwalk.Walk(d, 3) for d in plain.DAMPINGS},
    )
    _, map_side_plan = plans[-1].split("Exchange")
    assert map_side_plan.count("partial_") == 1
    assert "InMemoryTableScan" in map_side_plan


def test_skewed_source_vertex_is_spread_across_partitions(spark, as_if_large):
    edges_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS src", "id AS dst"
    )
    ranking_graph = terrain.RankingGraph(linkwalk.graph_from_edges(edges_df))
    with scoped_settings(spark, {TASK_ROWS.key: 2_500}), ranking_graph.links() as links:
        assert (
            largest_task_share(links.follow(ranking_graph.vertices.select("id"))) < 0.15
        )


def test_filtering_links_by_source_does_not_inflate_size_estimate(spark):
    def estimate_bytes(df):
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    ranking_graph = terrain.RankingGraph(make_small_graph(spark, SPIDER_TRAP_EDGES))
    with ranking_graph.links() as links:
        all_edges = collect_rows(links.edges())
        filtered_links = links.of_sources(ranking_graph.vertices.where("id < 2"))
        assert_rows(filtered_links.edges(), [edge for edge in all_edges if edge[0] < 2])
        assert estimate_bytes(filtered_links.lists) <= estimate_bytes(
            links.lists.select("*")
        )


def test_lookup_join_spreads_hot_key_without_dropping_rows(spark, as_if_large):
    skewed_df = spark.range(9_000).selectExpr(
        "id AS row", "IF(id % 2 = 0, 7, id) AS id"
    )
    lookup = Lookup(spark.range(5_000).selectExpr("id", "-id AS value"), ["id"])
    assert not lookup.is_small
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_rows(
            lookup.join(skewed_df, how=how),
            collect_rows(skewed_df.join(lookup.table, "id", how)),
        )
    with scoped_settings(spark, NO_COALESCE_CONF):
        assert largest_task_share(lookup.join(skewed_df, how="left")) < 0.25


def test_hot_keys_are_sampled_once_per_table_and_join_key(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        skew, "_sample_hot_keys", sample_spy := Mock(wraps=skew._sample_hot_keys)
    )
    edges_df = spark.range(900).selectExpr(
        "IF(id % 2 = 0, 7, id) AS src", "IF(id % 2 = 0, id, 8) AS dst"
    )
    for n_rows in (100, 900):
        lookup = Lookup(spark.range(n_rows), ["id"])
        for join_key in ("src", "dst"):
            with scoped_settings(spark, NO_COALESCE_CONF):
                assert (
                    largest_task_share(lookup.join(edges_df, [join_key], "left")) < 0.25
                )
    assert [call.args[1] for call in sample_spy.call_args_list] == [["src"], ["dst"]]


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    def make_lookup(width):
        return Lookup(
            spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text"), ["id"]
        )

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2kb"}):
        assert "Broadcast" in get_executed_plan(
            make_lookup(10).join(spark.range(10**4))
        )
        assert "Broadcast" not in get_executed_plan(
            make_lookup(1000).join(spark.range(10**4))
        )


def test_positions_for_tied_scores_are_computed_across_partitions(spark):
    with scoped_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_positions(
            spark.range(8_000).selectExpr("id", "1 AS score"), ["score", "id"]
        )
        assert largest_task_share(ranked_df) < 0.25
    assert ranked_df.where("position != id + 1 OR group_size != 8000").isEmpty()


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        leaders(spark.range(99).selectExpr("id", "id % 2 AS kind"), 3, ["id"], ["kind"])
    )
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        graphs.vertex_degrees,
        graphs.radius_graph,
        graphs.edge_contributions,
        sheets.ranked_report,
    ],
)
def test_plans_avoid_python_udfs_and_use_equi_joins(spark, folder, query):
    plan = get_executed_plan(query(spark, folder))
    assert not [
        operator
        for operator in ("Python", "Cartesian", "NestedLoop")
        if operator in plan
    ]


def test_vertex_degrees_prunes_unused_columns(spark, folder):
    plan = get_executed_plan(graphs.vertex_degrees(spark, folder))
    assert "IsNotNull(src)" in plan and "seen_at" not in plan and "label" not in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (graphs.graph_from_edges, graphs.GRAPH_FROM_EDGES_SQL),
        (graphs.prepare_graph, graphs.PREPARE_GRAPH_SQL),
        (graphs.contribution_scores, graphs.CONTRIBUTION_SCORES_SQL),
        (sheets.normalize_scores, sheets.NORMALIZE_SCORES_SQL),
        (sheets.ranked_report, sheets.RANKED_REPORT_SQL),
        (reports.co_purchase_top_parts, reports.CO_PURCHASE_TOP_PARTS_SQL),
        (jobs.edge_changes_merge, jobs.EDGE_CHANGES_MERGE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_salting_preserves_results(spark, folder, as_if_large, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize("radius", [0.125, 0.1])
def test_tiling_dense_cells_finds_each_pair_once(spark, folder, radius):
    points = spark.read.parquet(f"{folder}/points.parquet")
    with scoped_settings(spark, {TASK_ROWS.key: 64}):
        pairs = linkwalk.radius_graph(points, radius).edges.drop("weight")
    assert_rows(
        pairs, plain.find_pairs_within_radius(plain.table(folder, "points"), radius)
    )


def make_graph_collection(spark, sizes):
    rows = [
        (g, n, (n * n + g) % size, 1.0 + n % 3)
        for g, size in enumerate(sizes)
        for n in range(size - 1)
    ]
    return linkwalk.graph_from_edges(
        create_local_dataframe(spark, rows, "g int, src long, dst long, weight double"),
        by=["g"],
    )


def test_job_count_does_not_grow_with_number_of_large_graphs(spark):
    study = Study("damping", "double", {0.85: linkwalk.Walk(0.85, 3)})
    job_counts = []
    for n_graphs in (2, 20):
        spark.sparkContext.setJobGroup(f"{n_graphs} graphs", "")
        with scoped_settings(spark, {SMALL_GRAPH_ROWS.key: 5}):
            assert (
                rank_collection(
                    make_graph_collection(spark, [12] * n_graphs), study
                ).summary.count()
                == n_graphs
            )
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"{n_graphs} graphs"
                )
            )
        )
    assert job_counts[1] <= job_counts[0] + 2


def test_results_are_independent_of_execution_path_and_other_graphs(spark):
    walks = {
        "accurate": linkwalk.Walk.to_accuracy(1e-3, 0.4),
        "close": linkwalk.Walk(0.2),
    }
    study = Study("run", "string", walks)
    collection = make_graph_collection(spark, [4, 3000, 40])
    task_local = rank_collection(collection, study)
    with scoped_settings(spark, {SMALL_GRAPH_ROWS.key: 1}):
        distributed = rank_collection(collection, study)
    single_graph = rank_collection(make_graph_collection(spark, [4]), study)
    for task_local_df, distributed_df, single_graph_df in zip(
        task_local, distributed, single_graph, strict=True
    ):
        assert_rows(distributed_df, collect_rows(task_local_df))
        assert_rows(single_graph_df, collect_rows(task_local_df.where("g = 0")))


def test_personalized_rank_packs_links_once_for_all_topics(spark, monkeypatch):
    packed_links_spy = Mock(wraps=terrain.packed_links)
    monkeypatch.setattr(terrain, "packed_links", packed_links_spy)
    jumps = {f"topic {n}": {n % 4: 1.0, (n + 1) % 4: float(n + 1)} for n in range(25)}
    rows = [
        (topic, *target)
        for topic, targets in jumps.items()
        for target in targets.items()
    ]
    targets_df = create_local_dataframe(
        spark, rows, "topic string, id long, weight double"
    )
    ranked_df = linkwalk.personalized_rank(
        make_small_graph(spark, SPIDER_TRAP_EDGES), targets_df, max_iterations=2
    )
    runs = {
        topic: plain.walk(plain.Network.of(SPIDER_TRAP_EDGES), limit=2, jump=jump)
        for topic, jump in jumps.items()
    }
    assert_rows(
        ranked_df, [row for topic, run in runs.items() for row in run.rows(topic)]
    )
    assert packed_links_spy.call_count == 1 and "Union" not in get_executed_plan(
        ranked_df
    )


def test_run_recovers_from_cache_eviction(spark):
    def unpersist_all(ranking):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    (ranking,) = power.run_power_iteration(
        terrain.RankingGraph(make_small_graph(spark, SPIDER_TRAP_EDGES)),
        [linkwalk.Walk(0.85, 3)],
        unpersist_all,
    )
    assert_rows(
        ranking.with_outcome(),
        plain.walk(plain.Network.of(SPIDER_TRAP_EDGES), limit=3).rows(),
    )


def test_run_leaves_conf_unchanged_and_returns_scores_in_caller_session(spark):
    conf, seen = spark.conf.getAll, []
    graph = terrain.RankingGraph(make_small_graph(spark, SPIDER_TRAP_EDGES))
    (ranking,) = power.run_power_iteration(
        graph, [linkwalk.Walk(0.85, 1)], lambda _: seen.append(spark.conf.getAll)
    )
    assert seen == [conf] and ranking.scores.sparkSession is spark


def list_checkpoint_folders(spark):
    return set(Path(urlparse(lineage.checkpoint_folder(spark)).path).iterdir())


def test_run_restores_conf_and_cleans_up_iteration_checkpoints(spark):
    conf, leftover_counts = spark.conf.getAll, []
    for n_iterations in (2, 6):
        checkpoints_before = list_checkpoint_folders(spark)
        linkwalk.link_rank(
            make_small_graph(spark, SPIDER_TRAP_EDGES), max_iterations=n_iterations
        )
        leftover_counts.append(len(list_checkpoint_folders(spark) - checkpoints_before))
    assert max(leftover_counts) <= 4
    assert spark.conf.getAll == conf


def test_cleanup_deletes_checkpoints_but_not_external_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    checkpoints_before = list_checkpoint_folders(spark)
    with lineage.temporary_tables():
        lineage.discard(external_df, lineage.materialize(external_df))
        lineage.checkpoint(external_df)
    assert list_checkpoint_folders(spark) <= checkpoints_before
    assert external_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
