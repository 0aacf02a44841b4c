"""Tests for source readers, using synthetic documents, archives and CSV lines, many deliberately malformed."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import linkwalk
from linkwalk.plans.ingest import (
    ArchiveCatalog,
    summarize_load_status,
    ingest_edge_files,
)
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.archives import find_unreadable_archives, unzip_batches
from linkwalk.sources.gml import read_entries
from linkwalk.sources.gml_text import ENTRIES_SCHEMA, graph_entries
from linkwalk.sources.tables import SCHEMAS, read_table
from tests.compare import as_dict, assert_rows, collect_rows
from tests.samples import LEAGUE_GML, make_gml_text, make_zip_bytes

NODES = 'node [ id 1 label "a" ] node [ id 2 label "b" ]'
EXPECTED_STATUSES = {
    "": "bad_syntax",
    "graph [ ] graph [ ]": "bad_syntax",
    "graph 1": "bad_syntax",
    "graph [ ] ]": "bad_syntax",
    "graph [ name ]": "bad_syntax",
    'graph [ name "two\nlines" ]': "bad_syntax",
    "graph [ size INF ]": "bad_syntax",
    "Graph [ ]": "bad_syntax",
    "graph [ node 1 ]": "bad_node",
    'graph [ node [ id 1.0 label "a" ] ]': "bad_node",
    "graph [ node [ id 1 label 2 ] ]": "bad_node",
    'graph [ node [ id 1 style [ label "a" ] ] ]': "bad_node",
    f'graph [ {NODES} node [ id +01 label "c" ] edge [ ] ]': "repeated_node",
    f'graph [ {NODES} node [ id 3 label "&#97;" ] ]': "repeated_node",
    f"graph [ {NODES} edge [ source 1 target 3 weight -1 ] ]": "unknown_end",
    f'graph [ {NODES} edge [ source 1 target "2" ] ]': "unknown_end",
    f"graph [ {NODES} edge [ source 1 target 2 weight 1E999 ] ]": "bad_weight",
    f'graph [ {NODES} edge [ source 1 target 2 weight "2" ] ]': "bad_weight",
    f"graph [ {NODES} edge [ source 1 target 2 weight [ ] ] ]": "bad_weight",
    f"graph [ {NODES} edge [ source 1 target 2 ] edge [ source 2 target 1 ] ]": "repeated_edge",
    f"graph [ edge [ source 1 target 2 ] edge [ source 2 target 1 ] {NODES} directed 1 ]": "ok",
    f"graph [ {NODES} edge [ source 1 source 9 target 1 weight 0 weight -1 ] ]": "ok",
    'graph[name"# ] graph ["# node [\n inner [ graph [ node 1 ] ]]': "ok",
    "graph [ " + "deep [ " * 5000 + "] " * 5001: "ok",
}


def test_gml_status_reports_first_validation_error(spark):
    documents_df = create_local_dataframe(
        spark, [(text, text) for text in EXPECTED_STATUSES], SCHEMAS["gml_docs"]
    )
    assert as_dict(linkwalk.read_gml(documents_df).report) == EXPECTED_STATUSES


def test_gml_attributes_are_unescaped_once_and_preserve_number_format(spark):
    text = 'graph [ node [ id -4 label "&amp;lt; &#55296; &nbsp;" z 1.50E1 a "x" a "y" club 7 g [ ] ] ]'
    documents = linkwalk.read_gml(
        create_local_dataframe(spark, [("g", text)], SCHEMAS["gml_docs"])
    )
    (node,) = documents.vertices.collect()
    assert (node.node_id, node.label, node.club) == (-4, "&lt; &#55296; &nbsp;", None)
    assert node.attributes == {"a": "x", "club": "7", "z": "1.50E1"}


def test_reads_gml_directory_skipping_header_lines(spark, tmp_path):
    (tmp_path / "league.gml").write_text(f"first ]\nsecond ]\n{LEAGUE_GML}")
    (tmp_path / "latin.gml").write_bytes(f"\xe9\n\n{LEAGUE_GML}".encode("latin-1"))
    (tmp_path / "notes.txt").write_text("not a graph")
    documents = linkwalk.read_gml(
        linkwalk.gml_files(spark, str(tmp_path)), skip_lines=2
    )
    statuses = {
        path.rpartition("/")[2]: status
        for path, status in as_dict(documents.report).items()
    }
    assert statuses == {"league.gml": "ok", "latin.gml": "bad_syntax"}
    assert documents.graph.edges.count() == 8


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_reads_zip_directory_and_reports_unreadable_archives(spark, tmp_path):
    (tmp_path / "good.zip").write_bytes(
        make_zip_bytes(("a.txt", "old"), ("a.txt", "new\r\n"), ("b.bin", ""))
    )
    (tmp_path / "cut.zip").write_bytes(make_zip_bytes(("a.txt", "text"))[:-5])
    archives_df = linkwalk.archive_files(spark, str(tmp_path))
    assert_rows(
        linkwalk.read_zip_members(archives_df).drop("path"), [("a.txt", 5, "new\r\n")]
    )
    assert_rows(
        find_unreadable_archives(archives_df), [(f"file:{tmp_path}/cut.zip", "bad_zip")]
    )


def test_unzip_batches_limits_output_batch_size():
    content = make_zip_bytes(*((f"{i}.txt", "x" * 100_000) for i in range(5)))
    input_batch = pa.record_batch({"path": list("abcdef"), "content": [content] * 6})
    assert input_batch.nbytes < 10_000

    def read_member_texts(archive):
        return ((archive.read(name).decode(),) for name in archive.namelist())

    schema = pa.schema({"path": pa.string(), "text": pa.string()})
    output_batches = list(
        unzip_batches([input_batch], read_member_texts, schema, max_bytes=250_000)
    )
    assert max(batch.nbytes for batch in output_batches) < 350_000
    assert (
        sum(len(text) for batch in output_batches for text in batch["text"].to_pylist())
        == 3_000_000
    )


def test_node_ids_may_exceed_64_bits(spark):
    nodes = f'node [ id {2**70} label "a" ] node [ id {2**70 + 1} label "b" ] node [ id -0 label "c" ]'
    text = f"graph [ directed 1 {nodes} edge [ source +0{2**70 + 1} target 0 ] ]"
    documents = linkwalk.read_gml(
        create_local_dataframe(spark, [("g", text)], SCHEMAS["gml_docs"])
    )
    assert as_dict(documents.vertices.select("label", "node_id")) == {
        "a": None,
        "b": None,
        "c": 0,
    }
    assert_rows(documents.edges, [("g", "b", "c", 1.0, True)])


def test_corrupt_zip_bytes_do_not_fail_the_job(spark):
    valid_zip = make_zip_bytes(("g.gml", f"\n{LEAGUE_GML}"))
    corrupt_archives = [
        (
            f"{offset}-{byte}",
            valid_zip[:offset] + bytes([byte]) + valid_zip[offset + 1 :],
        )
        for offset in range(len(valid_zip))
        for byte in (1, 12, 14, 255)
    ]
    members_df = linkwalk.read_zip_members(
        create_local_dataframe(spark, corrupt_archives, SCHEMAS["archives"])
    )
    assert {row[3] for row in collect_rows(members_df)} == {None, f"\n{LEAGUE_GML}"}


def test_reloading_a_path_replaces_its_rows(spark, tmp_path):
    def make_archives_df(**gml_by_path):
        rows = [
            (path, make_zip_bytes(("g.gml", f"\n{text}")))
            for path, text in gml_by_path.items()
        ]
        return create_local_dataframe(spark, rows, SCHEMAS["archives"])

    ArchiveCatalog(spark, str(tmp_path)).load(
        make_archives_df(a=LEAGUE_GML, b=LEAGUE_GML, c="broken")
    )
    (tmp_path / "v000000002" / "files").mkdir(parents=True)
    catalog = ArchiveCatalog(spark, str(tmp_path))
    catalog.load(make_archives_df(b="broken", c=make_gml_text([], 2)))
    expected = [
        ("a", "ok", False, 4, 4, 5.0),
        ("b", "bad_gml", None, None, None, None),
        ("c", "ok", False, 2, 0, 0.0),
    ]
    assert_rows(catalog.report(), expected)
    assert_rows(catalog.table("quarantine"), [("b", "bad_gml")])
    assert {row.path for row in catalog.table("edges").collect()} == {"a"}


def test_graph_from_adjacency_keeps_zero_rows_and_reports_skip_reasons(spark):
    rows = [
        (1, 0, [0.0, 2.0]),
        (1, 1, [0.0, 0.0]),
        (2, 1, [1.0]),
        (3, 0, None),
        (4, 0, [None]),
    ]
    graphs, skipped_df = linkwalk.graph_from_adjacency(
        create_local_dataframe(spark, rows, SCHEMAS["adjacency"])
    )
    assert_rows(graphs.vertices, [(1, 0), (1, 1)])
    assert_rows(linkwalk.reverse_edges(graphs).edges, [(1, 1, 0, 2.0)])
    assert as_dict(skipped_df) == {2: "bad_row_numbers", 3: "not_square", 4: "bad_cell"}


def test_every_csv_line_is_stored_or_quarantined_once(spark, tmp_path):
    valid_lines = ["1,2,,", "1,2,2.5,2025-03-01T10:00:00", "2,1,0,2025-03-01 10:00:00"]
    invalid_lines = {
        "malformed": [
            "1,n/a,1,",
            ",n/a,-1,",
            "1,2",
            "1,2,1,,extra",
            "1.5,2,1,",
            "1,2,1,noon",
        ],
        "no_end": [",2,NaN,", ",,,"],
        "bad_weight": ["1,2,NaN,", "1,2,Infinity,", "1,2,-Inf,", "1,2,-1,"],
    }
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "graph")
    input_dir.mkdir()
    for name, lines in {"good": valid_lines, **invalid_lines}.items():
        (input_dir / f"{name}.csv").write_text(
            "\r\n".join(["src,dst,weight,seen_at", *lines, "", ""])
        )

    load = ingest_edge_files(spark, str(input_dir), output_dir)
    assert_rows(load.table("edges"), [(1, 2, 3.5, 2), (2, 1, 0.0, 1)])
    assert_rows(
        load.table("quarantine"),
        [(line, status) for status, lines in invalid_lines.items() for line in lines],
    )
    rejected_counts = [
        (status, len(lines), None, None) for status, lines in invalid_lines.items()
    ]
    assert_rows(summarize_load_status(load), [("ok", 3, 2, 3.5), *rejected_counts])
    assert ingest_edge_files(spark, str(input_dir), output_dir).path == load.path


def test_missing_endpoints_become_vertices_with_null_attributes(spark, folder):
    vertices_df = read_table(spark, folder, "vertices")
    graph = linkwalk.graph_from_edges(read_table(spark, folder, "edges"), vertices_df)
    added_rows = collect_rows(graph.vertices.exceptAll(vertices_df))
    assert added_rows and {row[1:] for row in added_rows} == {(None, None)}
    assert graph.vertices.count() == vertices_df.count() + len(added_rows)


def test_read_entries_does_not_materialize_full_batch_as_python_objects(spark):
    arrow_type = to_arrow_type(DataType.fromDDL(ENTRIES_SCHEMA))
    texts = [LEAGUE_GML, None, "graph [", LEAGUE_GML] * 500
    batch = pa.array(texts)
    expected = pa.array(list(map(graph_entries, texts)), arrow_type)
    tracemalloc.start()
    try:
        entries = read_entries(batch, arrow_type, max_chars=2_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert entries.equals(expected) and peak_bytes < batch.nbytes
