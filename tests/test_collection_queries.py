"""Test archive, GML document and matrix queries against reference parsing and ranking implementations."""

from collections import defaultdict
from itertools import groupby

from linkwalk.queries import documents, jobs
from tests import brute_force as plain
from tests.compare import assert_rows, collect_rows


def test_zip_members(spark, folder):
    expected = [
        (path, *member)
        for path, content in plain.table(folder, "archives")
        for member in plain.read_zip_members(content) or ()
        if member[0].endswith((".txt", ".gml"))
    ]
    assert_rows(documents.read_zip_members(spark, folder), expected)


def test_archive_ingest_statuses_and_metrics(spark, folder):
    expected = []
    for path, content in plain.table(folder, "archives"):
        document = plain.read_archive(content)
        metrics = [None] * 3
        if document.status == "ok":
            metrics = [
                len(document.nodes),
                len(document.edges()),
                sum(document.edges().values(), 0.0),
            ]
        expected.append((path, document.status, document.directed, *metrics))
    assert_rows(documents.archive_ingest(spark, folder), expected)


def test_archived_arcs(spark, folder):
    parsed_docs = {
        path: plain.read_archive(content)
        for path, content in plain.table(folder, "archives")
    }
    valid_networks = {
        path: document.network()
        for path, document in parsed_docs.items()
        if document.status == "ok"
    }
    expected = [
        (path, *arc, w)
        for path, network in valid_networks.items()
        for arc, w in network.arcs.items()
    ]
    assert_rows(documents.read_archived_arcs(spark, folder), expected)


def test_document_statuses(spark, folder):
    expected = []
    for doc_id, text in plain.table(folder, "gml_docs"):
        document = plain.read_gml(text)
        counts = (
            (len(document.nodes), len(document.entries))
            if document.status == "ok"
            else (None, None)
        )
        expected.append(
            (doc_id, document.status, document.directed, document.multigraph, *counts)
        )
    assert_rows(documents.gml_validate(spark, folder), expected)


def test_document_vertices(spark, folder):
    def format_attributes(node):
        attribute_keys = sorted(set(node) - {"id", "label"})
        return [
            f"{key}={node[key]}" for key in attribute_keys if isinstance(node[key], str)
        ]

    expected = [
        (doc_id, node["label"], int(node["id"]), format_attributes(node))
        for doc_id, document in plain.read_valid_documents(folder).items()
        for node in document.nodes
    ]
    assert_rows(documents.read_gml_vertices(spark, folder), expected)


def test_document_edges(spark, folder):
    expected = [
        (doc_id, *edge, weight, document.directed)
        for doc_id, document in plain.read_valid_documents(folder).items()
        for edge, weight in document.edges().items()
    ]
    assert_rows(documents.read_gml_edges(spark, folder), expected)


def test_archive_damping_sweep(spark, folder):
    expected = []
    for path, network in plain.read_archived_networks(folder).items():
        for damping in plain.DAMPINGS:
            run = plain.walk(network, damping, spread="no_inlinks")
            sum_ok = abs(sum(run.scores.values()) - 1) <= 1.001e-5
            expected += [
                (*row[:-1], sum_ok, row[-1])
                for row in run.rows(path, damping, with_gini=True)
            ]
    assert_rows(jobs.archive_damping_sweep(spark, folder), expected)


def test_archive_jump_sweep(spark, folder):
    expected = [
        row
        for path, network in plain.read_archived_networks(folder).items()
        for jump in ("traditional", "in_degree", "out_degree")
        for row in plain.run_jump_model(network, jump, spread="no_inlinks").rows(
            path, jump, with_gini=True
        )
    ]
    assert_rows(jobs.archive_jump_sweep(spark, folder), expected)


def test_archive_mapreduce_report(spark, folder):
    rows = sorted(
        collect_rows(jobs.archive_mapreduce_report(spark, folder)),
        key=lambda row: (row[0], row[4]),
    )
    networks = plain.read_archived_networks(folder)
    expected = [
        row[:4]
        for path, network in networks.items()
        for row in plain.by_messages(network).rows(path)
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert [row[5] for row in rows] == [f"Node {row[1]}: {row[2]:.6f}" for row in rows]
    for _, archive_rows in groupby(rows, key=lambda row: row[0]):
        _, _, scores, _, positions, _ = zip(*archive_rows, strict=True)
        assert list(scores) == sorted(scores, reverse=True)
        assert list(positions) == list(range(1, len(scores) + 1))


def test_matrix_damping_sweep(spark, folder):
    matrices, expected = defaultdict(list), []
    for matrix_id, *row in plain.table(folder, "adjacency"):
        matrices[matrix_id].append(row)
    for matrix_id, rows in matrices.items():
        n = len(rows)
        is_valid_square = all(
            cells and len(cells) == n and all(map(plain.is_amount, cells))
            for _, cells in rows
        )
        if is_valid_square and sorted(row_index for row_index, _ in rows) == list(
            range(n)
        ):
            edges = [
                (j, i, cell)
                for i, cells in rows
                for j, cell in enumerate(cells)
                if cell
            ]
            network = plain.Network.of(edges).pruned()
            for damping in plain.DAMPINGS:
                expected += plain.walk(network, damping).rows(
                    matrix_id, damping, with_gini=True
                )
    assert_rows(jobs.matrix_damping_sweep(spark, folder), expected)


def test_scored_graph(spark, folder):
    expected = []
    for doc_id, document in plain.read_valid_documents(folder).items():
        scores = plain.walk(document.network().pruned()).scores
        clubs = {node["label"]: node.get("club") for node in document.nodes}
        group_by_club = all(type(clubs[label]) is str for label in scores)
        expected += [
            (doc_id, v, clubs[v] if group_by_club else v, score)
            for v, score in scores.items()
        ]
    assert_rows(jobs.scored_graph(spark, folder), expected)
