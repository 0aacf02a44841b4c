"""Tests for job outputs and for recovery after an interrupted run."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import linkwalk
from linkwalk import Walk
from linkwalk.cli import main
from linkwalk.plans.refresh import EdgeTable
from linkwalk.plans.resume import resumable_rank
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.results import ResultStore, compute_checksums
from linkwalk.sources.snapshots import UpsertTable
from linkwalk.sources.tables import read_link_graph, read_table
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows, collect_rows
from tests.samples import LEAGUE_GML, SPIDER_TRAP_EDGES, make_edges_df, make_zip_bytes


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_checksum_depends_on_null_position_but_not_row_order(spark):
    tables = [[(1, None), (2, 3)], [(2, 3), (1, None)], [(None, 1), (2, 3)]]
    original, reordered, null_swapped = compute_checksums(
        *(make_edges_df(spark, rows) for rows in tables)
    )
    assert original == reordered != null_swapped


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    source = linkwalk.edge_input(make_edges_df(spark, SPIDER_TRAP_EDGES))
    walk = Walk(0.3)
    paused = resumable_rank(source, str(tmp_path), walk, save_every=2, pause_after=3)
    assert (paused.ranking.iterations, paused.resumed_after) == (3, 0)

    # Simulate an interrupted write: a corrupt file and no commit marker.
    uncommitted_dir = tmp_path / "v000000007" / "scores"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    with pytest.raises(ValueError, match="holds state for"):
        resumable_rank(source, str(tmp_path), Walk(0.4))

    expected = plain.walk(plain.Network.of(SPIDER_TRAP_EDGES), 0.3)
    for saved_iteration in (3, len(expected.steps)):
        ranking, resumed_after = resumable_rank(source, str(tmp_path), walk)
        assert resumed_after == saved_iteration
        assert_rows(ranking.with_outcome(), expected.rows())
        assert_rows(ranking.trace, expected.steps)


def test_merge_is_idempotent_and_order_independent(spark, folder, tmp_path):
    edges = read_link_graph(spark, folder).edges
    changes = read_table(spark, folder, "edge_changes")
    single_batch, incremental = (
        EdgeTable(spark, str(tmp_path / name)) for name in "ab"
    )
    single_batch.create(edges)
    single_batch.merge(changes)
    deletes = changes.where("op = 'delete'")
    for batch in (deletes, changes.exceptAll(deletes), deletes):
        incremental.create(edges)
        incremental.merge(batch)
    assert_rows(incremental.edges(), collect_rows(single_batch.edges()))
    reasons = [
        table.quarantine().select("change_id", "reason")
        for table in (incremental, single_batch)
    ]
    assert_rows(reasons[0], collect_rows(reasons[1]))
    assert set(as_dict(reasons[0]).values()) == {"bad_op", "bad_weight", "no_end"}


def make_counts_table(spark, path):
    return UpsertTable(
        spark, str(path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 2
    )


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    updates_df = spark.range(3).withColumn("n", F.lit(1))
    table.upsert(updates_df)
    with pytest.raises(PySparkException):
        table.upsert(updates_df.withColumn("n", F.expr("1 div id")))
    assert as_dict(table.read()) == {0: 1, 1: 1, 2: 1}
    table.upsert(updates_df)
    assert as_dict(table.read()) == {0: 2, 1: 2, 2: 2}


def test_compaction_deletes_only_versions_from_current_run(spark, tmp_path):
    updates_df = create_local_dataframe(spark, [(0, 1)], "id long, n long")
    make_counts_table(spark, tmp_path).upsert(updates_df, batch=0)
    table = make_counts_table(spark, tmp_path)
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(updates_df, batch_id)
    assert as_dict(table.read()) == {0: 5}
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [1, 3, 4, 5]


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 3
    )
    table.upsert(spark.range(50_000).selectExpr("xxhash64(id) AS id", "1L AS n"))
    base_mtimes = get_data_file_mtimes(tmp_path)
    for _ in range(5):
        table.upsert(create_local_dataframe(spark, [(0, 1)], "id long, n long"))
    assert base_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert (
        sum(
            path.stat().st_size
            for path in get_data_file_mtimes(tmp_path)
            if path not in base_mtimes
        )
        < 10_000
    )
    assert table.read().count() == 50_001 and as_dict(table.read().where("id = 0")) == {
        0: 5
    }


def test_study_converges_quickly_on_closed_cycles_at_high_damping(spark, tmp_path):
    edges = [
        (0, 1),
        (1, 0),
        (2, 3),
        (3, 4),
        (4, 2),
        (5, 0, 9.0),
        (5, 2),
        (5, 6),
        (6, 5),
        (7, 5),
        (7, 8),
    ]
    make_edges_df(spark, edges).write.parquet(str(tmp_path / "in"))
    runs = [("traditional", 0.99), ("traditional", 0.3), ("out_degree", 0.85)]
    model_args = [
        arg for jump, damping in runs for arg in ("--model", jump, str(damping))
    ]
    main(["study", str(tmp_path / "in"), str(tmp_path / "out"), *model_args])
    store = ResultStore(spark, str(tmp_path / "out"))
    network = plain.Network.of(edges).pruned()
    expected = [
        (f"{jump}@{d}", *row)
        for jump, d in runs
        for row in plain.compute_converged_scores(network, jump, d).items()
    ]
    assert_rows(store.read("scores"), expected, rel=1e-5)
    assert store.read("summary").where("converged AND iterations < 30").count() == 3


def test_rank_graph_reports_size_after_pruning(spark):
    ranking = linkwalk.rank_graph(
        linkwalk.graph_from_edges(make_edges_df(spark, [*SPIDER_TRAP_EDGES, (0, 9)])),
        max_iterations=1,
    )
    assert (ranking.n_vertices, ranking.n_edges) == (4, 8)


def test_cli_reads_directory_of_archives(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "league.zip").write_bytes(
        make_zip_bytes(("league.gml", f"banner\n{LEAGUE_GML}"))
    )
    args = [str(tmp_path / "in"), str(tmp_path / "out"), "--format", "zip-files"]
    main(["damping-sweep", *args, "--dampings", "0.85"])
    assert "league.zip" in capsys.readouterr().out
    scores = as_dict(
        spark.read.parquet(str(tmp_path / "out" / "scores")).select("id", "score")
    )
    expected = {"A": 0.201989, "B": 0.288717, "C": 0.389109, "D": 0.120186}
    assert scores == pytest.approx(expected, abs=2e-6)
    with pytest.raises(SystemExit):
        main(["damping-sweep", *args, "--dampings", "85"])
    assert "between 0 and 1" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table", "options", "column"),
    [
        ("jump-sweep", "adjacency", "--format matrices --column-is-source", "gini"),
        ("listing", "points", "--format points --max-iterations 1", "Node "),
        ("picture", "gml_docs", "--format gml", "display_label"),
        (
            "rank",
            "edges",
            "--vertices {}/vertices.parquet --max-iterations 1",
            "converged",
        ),
        ("requests", "edges", "--requests {}/run_requests.parquet", "bad_jump"),
        ("prepare", "gml_docs", "--format gml", "label"),
        ("ingest-archives", "archives", "--table", "total_weight"),
        (
            "merge-changes",
            "edge_changes",
            "--initial-edges {}/edges.parquet",
            "change_id",
        ),
        (
            "listing",
            "points",
            "--format points --neighbours 2 --max-iterations 1",
            "Node ",
        ),
        ("triangles", "edges", "", "n_triangles"),
        ("reach", "edges", "--undirected --precision 8", "effective_diameter"),
        ("depth", "edges", "--seeds {}/jump_targets.parquet", "nearest_seed"),
        ("communities", "edges", "--resolution 1e9", "community_size"),
        ("stream", "edges", "--job degrees", "in_degree"),
    ],
)
def test_cli_commands_print_report(
    spark, folder, tmp_path, capsys, command, table, options, column
):
    read_table(spark, folder, table).write.parquet(str(tmp_path / "in"))
    main(
        [
            command,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            *options.format(folder).split(),
        ]
    )
    assert column in capsys.readouterr().out


def test_cli_runs_named_query(spark, folder, tmp_path):
    main(["query", folder, str(tmp_path / "out"), "--name", "in_degree"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        plain.links(folder).nodes
    )
