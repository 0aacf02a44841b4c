"""Small test datasets. All names, URLs and corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from linkwalk import graph_from_edges
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
INVALID_WEIGHTS = [-1.0, nan, inf, -inf]

#: Four vertices, where vertex 2 links only to itself.
SPIDER_TRAP_EDGES = [(0, 1), (0, 2), (0, 3), (1, 0), (1, 3), (2, 2), (3, 1), (3, 2)]
#: ``a`` has no incoming edges, ``e`` is a sink, and ``d`` links only to that sink.
IRREGULAR_EDGES = [("a", "b"), ("b", "c", 2.0), ("b", "d"), ("c", "b"), ("d", "e")]
LEAGUE_GML = """graph [
  directed 0
  node [ id 0 label "A" club "north" ] node [ id 1 label "B" club "north" ]
  node [ id 2 label "C" club "south" ] node [ id 3 label "D" club "south" ]
  edge [ source 0 target 1 ] edge [ source 0 target 2 ]
  edge [ source 1 target 2 weight 2 ] edge [ source 2 target 3 ]
]"""


def make_edges_df(spark, edges):
    """Create an edge DataFrame from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""
    id_type = "string" if any(isinstance(edge[0], str) for edge in edges) else "bigint"
    rows = [(*edge, None)[:3] for edge in edges]
    return create_local_dataframe(
        spark, rows, f"src {id_type}, dst {id_type}, weight double"
    )


def make_small_graph(spark, edges, isolated=(), directed=True):
    edges_df = make_edges_df(spark, edges)
    vertices_df = create_local_dataframe(
        spark, [(vertex,) for vertex in isolated], f"id {edges_df.dtypes[0][1]}"
    )
    return graph_from_edges(edges_df, vertices_df, directed)


def make_arrow_table(name, rows):
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in (ddl.split() for ddl in SCHEMAS[name].split(","))
    ]
    schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **tables):
    """Write every input table as Parquet, leaving any table not in ``tables`` empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def make_gml_text(edges, n_nodes, header=""):
    node_entries = "".join(f'node [ id {n} label "n{n}" ]\n' for n in range(n_nodes))
    edge_entries = "".join(
        f"edge [ source {src} target {dst} weight {weight} ]\n"
        for src, dst, weight in edges
    )
    return f"graph [ {header}\n{node_entries}{edge_entries}]"


def make_edge_case_tables():
    rng = random.Random(7)
    gml_texts = _make_gml_texts(rng)
    return {
        **_make_page_tables(rng),
        **_make_league_tables(rng),
        "gml_docs": list(gml_texts.items()),
        "archives": _make_archives(gml_texts),
        "adjacency": _make_matrices(),
        "points": _make_points(rng),
        "run_requests": [
            (1, None, None, None),
            (2, "uniform", 0.85, 1000),
            (3, "in_degree", 0.9, None),
            (4, "out_degree", 1.0, 1),
            (5, "out_degree_teleport", 0.5, 4),
            (6, "traditional", 0.0, 9),
            (7, "traditional", 1.0, 3),
            (8, "Traditional", nan, 0),
            (9, "uniform", nan, 0),
            (10, "uniform", 1.01, 5),
            (11, "in_degree_teleport", 0.5, 0),
        ],
        "lineitem": [(rng.randrange(25), rng.randrange(30)) for _ in range(150)]
        + [(0, part) for part in range(26)]
        + [(1, None), (90, 77), (90, 77), (91, 78)],
    }


def _random_timestamp(rng):
    return datetime(2025, 1, 1) + timedelta(hours=rng.randrange(24 * 250))


def _make_page_tables(rng):
    ids = [-5, 0, *range(10**10, 10**10 + 28)]
    hub = ids[0]
    sink = 1
    sink_predecessor = 2
    source = 3
    zero_weight_page = 4
    isolated = 5
    unlisted = 6
    weights = [None, 1.0, 2.0, 0.5, 3.0]
    edges = [
        (src, rng.choice(ids), rng.choice(weights), _random_timestamp(rng))
        for src in ids
        for _ in range(6)
    ]
    edges += [(page, hub, None, _random_timestamp(rng)) for page in ids] + edges[:9]
    edges += [(page, sink, 5.0, _random_timestamp(rng)) for page in ids[:24]]
    edges += [
        (ids[2], sink_predecessor, 1.0, None),
        (sink_predecessor, sink, 1.0, None),
        (source, ids[3], 1e6, None),
    ]
    edges += [
        (zero_weight_page, ids[4], 0.0, None),
        (ids[5], zero_weight_page, 0.0, None),
    ]
    edges += [
        (ids[6], unlisted, 1.0, datetime(2025, 1, 31, 23, 59)),
        (ids[7], ids[7], 1.0, None),
    ]
    edges += [(None, 98, 1.0, None), (98, None, 1.0, None), (None, None, None, None)]
    edges += [
        (99, ids[1], weight, _random_timestamp(rng)) for weight in INVALID_WEIGHTS
    ]
    clubs = ["kelp", "kelp", "Kelp", "kelp ", "", None]
    labels = [
        None,
        "https://a.example/",
        "https://\U0001d504.example/",
        "https://Ｎ.example/",
    ]
    vertex_ids = [*ids, sink, sink_predecessor, source, zero_weight_page, isolated]

    day = datetime(2026, 1, 1)
    next_day = day + timedelta(days=1)
    changes = [
        (5, "upsert", ids[1], hub, 9.0, day),
        (1, "delete", ids[1], hub, nan, next_day),
        (2, "delete", ids[2], hub, None, day),
        (3, "upsert", ids[2], hub, None, day),
        (3, "upsert", ids[2], hub, None, day),
        (4, "upsert", 77, ids[3], 2.0, day),
        (6, "delete", ids[6], unlisted, None, day),
        (7, "delete", 55, 56, None, day),
        (8, "upsert", ids[3], hub, -1.0, next_day),
        (9, "UPSERT", ids[3], hub, 4.0, next_day),
        (10, None, ids[3], hub, 4.0, next_day),
        (11, "delete", None, hub, None, next_day),
    ]
    score_rows = [
        (page, "visits", edition, float(rng.randrange(9)))
        for page in ids[:26]
        for edition in (1, 2)
    ]
    score_rows += [(hub, "visits", 1, 12.0)] * 2 + [
        (404, "visits", 1, 3.0),
        (isolated, "visits", 2, 1e22),
    ]
    score_rows += [(ids[27], "visits", 1, score) for score in (None, *INVALID_WEIGHTS)]
    score_rows += [
        (page, "panel", e, 1 / len(vertex_ids) + e * 1e-9)
        for page in vertex_ids
        for e in (1, 2, 4)
    ]
    score_rows += [(page, "unrated", 1, 0.0) for page in ids[:3]] + [
        (hub, "broken", 1, nan)
    ]
    score_rows += [
        (page, "ties", 1, score)
        for page, score in enumerate([0.0078125, 0.0234375, 5e-7, 0.9999996])
    ]
    return {
        "vertices": [
            (page, rng.choice(labels), rng.choice(clubs)) for page in vertex_ids
        ],
        "edges": edges,
        "edge_changes": changes,
        "score_sheets": score_rows,
        "jump_targets": [
            (ids[1], "a.b `c`", None),
            (ids[1], "a.b `c`", None),
            (sink, "a.b `c`", 0.5),
            (ids[2], "A.B `C`", 3.0),
            (ids[3], "A.B `C`", nan),
            (404, "unknown", 1.0),
            (ids[2], "retired", 0.0),
        ],
    }


def _make_league_tables(rng):
    names = [
        "Ibex",
        "ibex",
        "Ibex ",
        "",
        "Étang",
        "Étang",
        "\U0001d504",
        "Ｎ",
        'Q "q", r',
    ]
    names += [f"Team {n}" for n in range(9)]
    weights = [None, None, 2.0, 0.5]
    games = [
        (*rng.choices(names, k=2), rng.choice(weights), _random_timestamp(rng))
        for _ in range(420)
    ]
    games += games[:5] + [("Late", "Ibex", 1.0, datetime(2026, 3, 31, 23, 59))]
    games += [
        ("Nil", "Ibex", 0.0, _random_timestamp(rng)),
        ("Undated", "ibex", 1.0, None),
    ]
    games += [
        (None, "Lost", 1.0, None),
        *(("Bad", "Ibex", w, _random_timestamp(rng)) for w in INVALID_WEIGHTS),
    ]
    clubs = ["North", "north", "South", "", None]
    teams = [(name, clubs[i % 5]) for i, name in enumerate([*names[:-1], "Idle"])]
    return {"teams": [*teams, ("Nil", "Nowhere")], "games": games}


def _make_gml_texts(rng):
    dense_edges = [
        (src, dst, rng.randrange(4))
        for src in range(7)
        for dst in range(7)
        if rng.random() < 0.5
    ]
    irregular_edges = [(0, 1, 1), (1, 2, 2), (1, 3, 1), (2, 1, 1), (3, 4, 1)]
    return {
        "league": LEAGUE_GML,
        "copy": LEAGUE_GML,
        "numbered club": LEAGUE_GML.replace('club "south"', "club 4", 1),
        "dense": make_gml_text(dense_edges, 8, "directed 1"),
        "ragged": make_gml_text(irregular_edges, 6, "directed 1"),
        "growing": make_gml_text(
            [(0, 3, 1), (1, 3, 1), (2, 3, 1), (3, 3, 1)], 4, "directed 1"
        ),
        "one arc": make_gml_text([(0, 1, 1)], 2, "directed 1"),
        "multi": make_gml_text(
            [(0, 1, 1), (1, 0, "1.5E1"), (1, 1, 0), (1, 2, 0.5)], 3, "multigraph 1"
        ),
        "edgeless": make_gml_text([], 2),
        "repeated edge": make_gml_text([(0, 1, 1), (1, 0, 1)], 2),
        "cut off": LEAGUE_GML[:-9],
        "null": None,
    }


def _make_archives(gml_texts):
    def make_archive(text):
        return make_zip_bytes(
            ("about.txt", "A made-up graph.\r\n"),
            ("data/graph.gml", f"banner ]\n{text}"),
        )

    uncompressed_zip = make_zip_bytes(
        ("a.txt", "fine"), ("g.gml", f"\n{LEAGUE_GML}"), compression=zipfile.ZIP_STORED
    )
    return [
        (f"in/{name}.zip", make_archive(text)) for name, text in gml_texts.items()
    ] + [
        ("missing.zip", None),
        ("prose.zip", b"not an archive"),
        ("cut.zip", make_archive(LEAGUE_GML)[:-10]),
        ("checksum.zip", uncompressed_zip.replace(b"north", b"North")),
        (
            "latin.zip",
            make_zip_bytes(("g.gml", f"café\n{LEAGUE_GML}".encode("latin-1"))),
        ),
        ("none.zip", make_zip_bytes(("g.GML", f"\n{LEAGUE_GML}"))),
        (
            "two.zip",
            make_zip_bytes(("a.gml", f"\n{LEAGUE_GML}"), ("b.gml", f"\n{LEAGUE_GML}")),
        ),
        ("no banner.zip", make_zip_bytes(("g.gml", LEAGUE_GML))),
    ]


def _make_matrices():
    matrices = [
        [[0, 1, 0, 0], [1, 0, 0, 1], [1, 0, 1, 1], [1, 1, 0, 0]],
        [[0, 2.5, 0], [0, 0, 0], [0, 1, 0]],
        [[0, 0], [0, 0]],
        [[4]],
        [[0, 1], [1]],
        [[0, 1], None],
        *([[0, 1], [cell, 0]] for cell in (None, *INVALID_WEIGHTS)),
    ]
    rows = [
        (matrix_id, i, cells)
        for matrix_id, matrix in enumerate(matrices)
        for i, cells in enumerate(matrix)
    ]
    invalid_index_rows = [
        (50, 1, [0, 1]),
        (50, 2, [1, 0]),
        *((51, i, [1, 1, 1]) for i in (0, 0, 2)),
    ]
    return rows[::-1] + invalid_index_rows


def _make_points(rng):
    points = [(rng.uniform(-0.08, 0.08), rng.uniform(-0.08, 0.08)) for _ in range(25)]
    points += [
        (5.0, 5.0),
        (5.125, 5.0),
        (7.0, 7.0),
        (7.0, 7.0),
        (9.0, 9.0),
        (9.0, 9.1251),
    ]
    points += [
        (4e9, -4e9),
        (4e9 + 0.0625, -4e9),
        (1e300, 1.0),
        (1e300, 1.1),
        (-1.7e308, 0.0),
    ]
    points += [(-1.7e308, -0.125), (None, 0.0), (0.0, nan), (inf, 0.0)]
    return [(point_id, x, y) for point_id, (x, y) in enumerate(points)]
