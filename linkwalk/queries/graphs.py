"""Queries that build, preprocess and compute metrics for the link, league and spatial graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.functions.numbers import zero_if_null
from linkwalk.operators import build, degrees, messages, prepare, spatial
from linkwalk.operators.neighbours import neighbour_graph
from linkwalk.operators.scores import union_with_key
from linkwalk.operators.skew import Lookup
from linkwalk.queries.definitions import (
    LEAGUE_GRAPH_CTE,
    LINK_GRAPH_CTE,
    PRUNED_GRAPH_CTE,
    TEAM_IDS_CTE,
    build_degrees_cte,
)
from linkwalk.ranking.walk import DAMPING
from linkwalk.runtime.lineage import scratch_folder
from linkwalk.sources.snapshots import SnapshotStore
from linkwalk.sources.tables import read_league_graph, read_link_graph, read_table

#: Maximum distance (inclusive) at which two points are connected by an edge.
RADIUS = 0.125


def graph_from_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return aggregated edges with their input row counts and a flag for unlisted endpoints.

    Also writes the graph's vertices and the rejected rows to a snapshot.
    """
    raw_edges, pages = (
        read_table(spark, folder, name) for name in ("edges", "vertices")
    )
    graph = build.graph_from_edges(
        raw_edges, pages, also=[F.count("*").alias("n_rows")]
    ).materialized()
    tables = {
        "vertices": graph.vertices,
        "quarantine": build.get_rejected_edges(raw_edges),
    }
    SnapshotStore(spark, scratch_folder(spark, "results")).save(tables)
    return build.flag_unlisted_endpoints(graph.edges, pages)


GRAPH_FROM_EDGES_SQL = f"""WITH {LINK_GRAPH_CTE}
SELECT *, src NOT IN (SELECT id FROM vertices) OR dst NOT IN (SELECT id FROM vertices) AS unlisted_end
FROM arcs"""


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the transposed link graph."""
    return build.reverse_edges(read_link_graph(spark, folder)).edges


REVERSE_EDGES_SQL = (
    f"WITH {LINK_GRAPH_CTE} SELECT a.dst AS src, a.src AS dst, weight FROM arcs a"
)


def to_directed(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the league graph's undirected edges into directed edges in both directions."""
    return build.to_directed(read_league_graph(spark, folder)).edges


TO_DIRECTED_SQL = f"WITH {LEAGUE_GRAPH_CTE} SELECT * FROM arcs"


def index_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Assign contiguous ids to all teams in label order."""
    return prepare.index_vertices(read_league_graph(spark, folder, listed=True))


INDEX_VERTICES_SQL = f"WITH {LEAGUE_GRAPH_CTE}, {TEAM_IDS_CTE} SELECT * FROM numbers"


def relabel_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link graph's edges with sparse page ids remapped to contiguous ids."""
    graph = read_link_graph(spark, folder).materialized()
    return prepare.relabel_graph(graph, prepare.index_vertices(graph)).edges


RELABEL_GRAPH_SQL = f"""WITH {LINK_GRAPH_CTE},
numbers AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM nodes)
SELECT s.number AS src, d.number AS dst, weight
FROM arcs a JOIN numbers s ON s.id = a.src JOIN numbers d ON d.id = a.dst"""


def drop_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages left after sink removal, with counts of their remaining and removed out-edges."""
    graph = read_link_graph(spark, folder).materialized()
    pruned = prepare.drop_sinks(graph)
    src_id = F.col("src").alias("id")
    degrees_before = graph.edges.groupBy(src_id).agg(F.count("*").alias("before"))
    degrees_after = pruned.edges.groupBy(src_id).agg(
        F.count("*").alias("after"), F.sum("weight").alias("total")
    )
    return (
        pruned.vertices.join(degrees_before, "id")
        .join(degrees_after, "id", "left")
        .select(
            "id",
            "club",
            zero_if_null("after").alias("out_degree"),
            zero_if_null("total").alias("out_weight"),
            (F.col("before") - zero_if_null("after")).alias("lost_edges"),
        )
    )


DROP_SINKS_SQL = f"""WITH {LINK_GRAPH_CTE}, {PRUNED_GRAPH_CTE}, {build_degrees_cte("kept_nodes", "kept_arcs")}
SELECT id, club, out_degree, out_weight, n_before - out_degree AS lost_edges
FROM degrees JOIN (SELECT src AS id, count(*) AS n_before FROM arcs GROUP BY 1) USING (id)
LEFT JOIN vertices USING (id)"""


def prepare_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the league graph's directed edges, indexed for ranking, with each source team's club."""
    graph, _ = prepare.prepare_graph(read_league_graph(spark, folder, listed=True))
    edges = Lookup(graph.vertices, ["id"]).join(graph.edges, ["src"], prefix="src_")
    return edges.select("src", "dst", "weight", "src_club")


PREPARE_GRAPH_SQL = f"""WITH {LEAGUE_GRAPH_CTE}, {TEAM_IDS_CTE}
SELECT s.id AS src, d.id AS dst, weight, club AS src_club
FROM arcs a JOIN numbers s ON s.label = a.src JOIN numbers d ON d.label = a.dst
LEFT JOIN teams t ON t.label = a.src"""


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vertices and edges of the link and league graphs before and after preprocessing."""
    graphs = {
        "links": read_link_graph(spark, folder),
        "league": read_league_graph(spark, folder, listed=True),
    }
    sizes = {}
    for name, graph in graphs.items():
        raw = graph.materialized()
        prepared = build.to_directed(prepare.drop_sinks(raw))
        stages = {
            "raw": degrees.graph_size(raw),
            "prepared": degrees.graph_size(prepared),
        }
        sizes[name] = union_with_key(stages, "stage", "string")
    return union_with_key(sizes, "graph", "string")


_PREPARED_SIZE_SELECT = (
    "SELECT 'prepared', (SELECT count(*) FROM kept_nodes), count(*) FROM kept_arcs"
)
GRAPH_SIZE_SQL = f"""
SELECT 'links' AS graph, * FROM (
    WITH {LINK_GRAPH_CTE}, {PRUNED_GRAPH_CTE}
    SELECT 'raw' AS stage, (SELECT count(*) FROM nodes) AS n_vertices, count(*) AS n_edges FROM arcs
    UNION ALL {_PREPARED_SIZE_SELECT})
UNION ALL
SELECT 'league', * FROM (
    WITH {LEAGUE_GRAPH_CTE}, {TEAM_IDS_CTE}, {PRUNED_GRAPH_CTE}
    SELECT 'raw', (SELECT count(*) FROM numbers), count(*) FROM pairs UNION ALL {_PREPARED_SIZE_SELECT})"""


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's weighted and unweighted in-degree and out-degree."""
    return degrees.vertex_degrees(read_link_graph(spark, folder)).select(
        "id", "in_degree", "out_degree", "in_weight", "out_weight"
    )


VERTEX_DEGREES_SQL = (
    f"WITH {LINK_GRAPH_CTE}, {build_degrees_cte()} SELECT * FROM degrees"
)


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Count each page's incoming edges."""
    return degrees.in_degree(read_link_graph(spark, folder))


IN_DEGREE_SQL = (
    f"WITH {LINK_GRAPH_CTE}, {build_degrees_cte()} SELECT id, in_degree FROM degrees"
)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Count each page's outgoing edges."""
    return degrees.out_degree(read_link_graph(spark, folder))


OUT_DEGREE_SQL = (
    f"WITH {LINK_GRAPH_CTE}, {build_degrees_cte()} SELECT id, out_degree FROM degrees"
)


def weighted_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted degrees of teams with games. Incoming and outgoing weights are equal."""
    return degrees.weighted_degrees(read_league_graph(spark, folder))


WEIGHTED_DEGREES_SQL = f"""WITH {LEAGUE_GRAPH_CTE}, {build_degrees_cte()}
SELECT id, in_weight, out_weight FROM degrees"""


def absorbing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag pages with zero incoming weight (``no_inlinks``) or zero outgoing weight (``dangling``)."""
    return degrees.absorbing_flags(read_link_graph(spark, folder))


ABSORBING_FLAGS_SQL = f"""WITH {LINK_GRAPH_CTE}, {build_degrees_cte()}
SELECT id, in_weight = 0 AS no_inlinks, out_weight = 0 AS dangling FROM degrees"""


def uniform_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return uniform initial scores for all pages."""
    return degrees.uniform_scores(read_link_graph(spark, folder))


UNIFORM_SCORES_SQL = (
    f"WITH {LINK_GRAPH_CTE} SELECT id, 1e0 / count(*) OVER () AS score FROM nodes"
)


def degree_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-degree as a fraction of all directed edges for each team with games."""
    return degrees.degree_share(read_league_graph(spark, folder), "in")


DEGREE_SHARE_SQL = f"""WITH {LEAGUE_GRAPH_CTE}, {build_degrees_cte()}
SELECT id, in_degree / sum(in_degree) OVER () AS share FROM degrees"""


def jump_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uniform, in-degree and out-degree teleport distributions of the pruned link graph."""
    return degrees.jump_distributions(
        prepare.drop_sinks(read_link_graph(spark, folder, listed=False))
    )


JUMP_DISTRIBUTIONS_SQL = f"""WITH {LINK_GRAPH_CTE}, {PRUNED_GRAPH_CTE}, {build_degrees_cte("kept_nodes", "kept_arcs")}
SELECT id, 1e0 / count(*) OVER () AS uniform_share,
       in_degree / nullif(sum(in_degree) OVER (), 0) AS in_share,
       out_degree / nullif(sum(out_degree) OVER (), 0) AS out_share
FROM degrees"""


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability of following each edge from its source page."""
    return degrees.transition_probabilities(
        read_link_graph(spark, folder, listed=False)
    )


TRANSITION_PROBABILITIES_SQL = f"""WITH {LINK_GRAPH_CTE}, {build_degrees_cte()}
SELECT src, dst, weight / out_weight AS p FROM arcs JOIN degrees ON id = src WHERE out_weight > 0"""


def edge_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score contribution sent along each edge of the pruned link graph."""
    graph = prepare.drop_sinks(read_link_graph(spark, folder, listed=False))
    return messages.edge_contributions(graph, DAMPING)


_MESSAGES_CTE = f"""{LINK_GRAPH_CTE}, {PRUNED_GRAPH_CTE},
messages AS (
    SELECT dst, src, 15e-2 / (SELECT count(*) FROM kept_nodes)
                     + 85e-2 / count(*) OVER (PARTITION BY src) AS contribution
    FROM kept_arcs)"""
EDGE_CONTRIBUTIONS_SQL = f"WITH {_MESSAGES_CTE} SELECT * FROM messages"


def contribution_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate incoming contributions into a score for each page in the pruned link graph."""
    graph = prepare.drop_sinks(read_link_graph(spark, folder, listed=False))
    return messages.contribution_scores(
        graph, messages.edge_contributions(graph, DAMPING), DAMPING
    )


CONTRIBUTION_SCORES_SQL = f"""WITH {_MESSAGES_CTE}
SELECT id, count(dst) AS n_messages,
       15e-2 / count(*) OVER () + 85e-2 * coalesce(sum(contribution), 0) AS score
FROM kept_nodes LEFT JOIN messages ON dst = id GROUP BY id"""


def radius_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of points within ``RADIUS`` of each other."""
    graph = spatial.radius_graph(read_table(spark, folder, "points"), RADIUS)
    return graph.edges.select("src", "dst", "distance")


RADIUS_GRAPH_SQL = f"""
WITH located AS (SELECT * FROM points WHERE isfinite(x) AND isfinite(y))
SELECT a.id AS src, b.id AS dst, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
FROM located a JOIN located b ON b.x BETWEEN a.x - 2 * {RADIUS} AND a.x + 2 * {RADIUS}
WHERE a.id < b.id AND distance <= {RADIUS}"""


def nearest_neighbour_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's ten nearest neighbours, ranked by distance, with no distance limit."""
    edges = neighbour_graph(read_table(spark, folder, "points"), 10).edges
    return edges.select("src", "position", "dst", "distance")


NEAREST_NEIGHBOUR_GRAPH_SQL = """
WITH located AS (SELECT * FROM points WHERE isfinite(x) AND isfinite(y))
SELECT src, row_number() OVER (PARTITION BY src ORDER BY square, dst)::INT AS position, dst,
       sqrt(square) AS distance
FROM (SELECT a.id AS src, b.id AS dst, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS square
      FROM located a JOIN located b ON a.id <> b.id)
QUALIFY position <= 10"""
