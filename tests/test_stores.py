"""Tests for the graph store, live ranking and vertex dictionary across sessions and interrupted runs."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linkwalk import (
    StoredGraph,
    VertexDictionary,
    Walk,
    edge_input,
    prepare_store,
    rank_many,
)
from linkwalk.cli import main
from linkwalk.plans.graph_store import rank_store
from linkwalk.queries import stores
from linkwalk.runtime import files
from linkwalk.runtime.session import TASK_ROWS, create_local_dataframe, scoped_settings
from linkwalk.sources.tables import SCHEMAS
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows, collect_rows
from tests.samples import (
    IRREGULAR_EDGES,
    SPIDER_TRAP_EDGES,
    make_edges_df,
    make_small_graph,
)

WHEEL_EDGES = [
    *((0, n, n / 2) for n in range(1, 40)),
    *((n, (n + 1) % 40) for n in range(1, 40)),
    (7, 99),
]


def interrupt_before_commit(monkeypatch, job, *args):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "create_json", raise_interrupt)
        job(*args)


def make_changes_df(spark, changes, day=1):
    """Build one day's change feed from a ``{(src, dst): weight}`` mapping, where ``None`` marks a delete."""
    rows = [
        (
            seq,
            "delete" if weight is None else "upsert",
            *edge,
            weight,
            datetime(2026, 1, day),
        )
        for seq, (edge, weight) in enumerate(changes.items())
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["edge_changes"])


def keys(spark, *labels):
    return create_local_dataframe(spark, [(label,) for label in labels], "key string")


def test_stored_hub_is_split_across_buckets(spark, as_if_large, tmp_path):
    with scoped_settings(spark, {TASK_ROWS.key: 30}):
        stored_graph = prepare_store(
            edge_input(make_edges_df(spark, WHEEL_EDGES)), str(tmp_path / "store")
        )
    with stored_graph.links() as links:
        assert (
            len(
                as_dict(
                    links.lists.where("id = 0").groupBy(F.spark_partition_id()).count()
                )
            )
            == 4
        )
    scores_df = rank_store(
        spark, str(tmp_path / "store"), str(tmp_path / "out"), ["mapreduce"]
    )
    assert_rows(
        scores_df,
        plain.by_messages(plain.Network.of(WHEEL_EDGES).pruned()).rows("mapreduce"),
    )


def test_prepare_store_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    first_input, second_input = (
        edge_input(make_edges_df(spark, edges))
        for edges in (SPIDER_TRAP_EDGES, SPIDER_TRAP_EDGES[1:])
    )
    interrupt_before_commit(monkeypatch, prepare_store, first_input, store_dir)
    with pytest.raises(FileNotFoundError):
        rank_store(spark, store_dir, output_dir, ["in_degree"])
    assert [prepare_store(first_input, store_dir).n_edges for _ in range(2)] == [8, 8]
    assert len(files.list_names(spark, store_dir)) == 2
    rank_store(spark, store_dir, output_dir, ["in_degree"])

    assert prepare_store(second_input, store_dir).n_edges == 7
    with pytest.raises(ValueError, match="holds results"):
        rank_store(spark, store_dir, output_dir, ["in_degree"])


def test_incremental_refresh_matches_full_recompute(spark, folder):
    before = plain.compute_exact_scores(plain.links(folder))
    after = plain.compute_exact_scores(plain.apply_edge_changes(folder))
    expected = [
        (vertex, before.get(vertex), after.get(vertex)) for vertex in before | after
    ]
    assert_rows(
        stores.live_rank_refresh(spark, folder).drop("n_sent"), expected, rel=1e-3
    )


def test_incremental_loads_keep_ids_stable_and_contiguous(
    spark, as_if_large, tmp_path, monkeypatch
):
    assert (
        VertexDictionary(spark, str(tmp_path)).add(
            keys(spark, "m", "", None, "m", "Z"), "first"
        )
        == 3
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    dictionary = VertexDictionary(spark, str(tmp_path))
    interrupt_before_commit(
        monkeypatch, dictionary.add, keys(spark, "lost", "a"), "second"
    )
    second_keys_df = keys(spark, "\U0001d504", "Ｎ", "m", "m ", "a")
    assert [dictionary.add(second_keys_df, "second") for _ in range(2)] == [4, 0]

    labels = ["", "Z", "m", "a", "m ", "Ｎ", "\U0001d504"]
    expected = [
        (label, vertex_id, "first" if vertex_id < 3 else "second")
        for vertex_id, label in enumerate(labels)
    ]
    assert_rows(VertexDictionary(spark.newSession(), str(tmp_path)).entries(), expected)
    assert collect_rows(dictionary.loads()) == [("first", 0, 3), ("second", 3, 4)]
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}
    with pytest.raises(ValueError, match="stored keys are string"):
        dictionary.add(spark.range(3), "numbers")


def test_encode_reuses_existing_ids_and_assigns_new_ones(spark, tmp_path):
    dictionary = VertexDictionary(spark, str(tmp_path))
    dictionary.add(keys(spark, "c"), "known")
    assert_rows(
        dictionary.encode(make_small_graph(spark, IRREGULAR_EDGES[:2]), "links").edges,
        [(1, 2, 1.0), (2, 0, 2.0)],
    )


def test_store_cli_commands(spark, tmp_path, capsys):
    make_edges_df(spark, SPIDER_TRAP_EDGES).write.parquet(str(tmp_path / "edges"))
    make_changes_df(spark, {(2, 4567): 1.0}).write.parquet(str(tmp_path / "changes"))
    for command, source, target, options, expected_output in [
        ("store", "edges", "graph", "", "n_edges"),
        ("rank-store", "graph", "ranks", "--models out_degree", "converged"),
        ("start-live", "edges", "live", "--damping 0.01", "score"),
        ("push-changes", "changes", "live", "--batch 1", "|4567|"),
        ("add-keys", "edges", "ids", "--load monday", "|monday|0       |4 "),
    ]:
        main(
            [command, str(tmp_path / source), str(tmp_path / target), *options.split()]
        )
        assert expected_output in capsys.readouterr().out
