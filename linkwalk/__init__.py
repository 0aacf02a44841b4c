"""Link analysis on Spark: build graphs from tables and files, rank their vertices, and analyse the scores."""

import sys

from pyspark import cloudpickle

from linkwalk.analysis.communities import find_communities, modularity
from linkwalk.analysis.triangles import count_triangles
from linkwalk.graph import Graph
from linkwalk.operators.build import graph_from_edges, reverse_edges, to_directed
from linkwalk.operators.concordance import kendall_tau
from linkwalk.operators.inequality import gini
from linkwalk.operators.neighbours import neighbour_graph
from linkwalk.operators.prepare import drop_sinks, prepare_graph, restore_labels
from linkwalk.operators.report import ranked_report, scored_graph
from linkwalk.operators.spatial import radius_graph
from linkwalk.plans.dictionary import VertexDictionary
from linkwalk.plans.graph_store import StoredGraph, prepare_store, rank_store
from linkwalk.plans.inputs import (
    archive_input,
    edge_input,
    gml_input,
    matrix_input,
    point_input,
)
from linkwalk.plans.topics import TopicRankings
from linkwalk.ranking.models import (
    degree_teleport_rank,
    in_degree_rank,
    link_rank,
    link_rank_no_inlinks,
    link_rank_step,
    mapreduce_rank,
    out_degree_rank,
    personalized_rank,
    rank_graph,
    rank_many,
    rank_to_accuracy,
)
from linkwalk.ranking.walk import Accuracy, Ranking, Tolerance, Walk
from linkwalk.sources.archives import archive_files, read_zip_members
from linkwalk.sources.gml import gml_files, read_gml
from linkwalk.sources.matrices import graph_from_adjacency

__all__ = [
    "Accuracy",
    "Graph",
    "Ranking",
    "StoredGraph",
    "Tolerance",
    "TopicRankings",
    "VertexDictionary",
    "Walk",
    "archive_files",
    "archive_input",
    "count_triangles",
    "degree_teleport_rank",
    "drop_sinks",
    "edge_input",
    "find_communities",
    "gini",
    "gml_files",
    "gml_input",
    "graph_from_adjacency",
    "graph_from_edges",
    "in_degree_rank",
    "kendall_tau",
    "link_rank",
    "link_rank_no_inlinks",
    "link_rank_step",
    "mapreduce_rank",
    "matrix_input",
    "modularity",
    "neighbour_graph",
    "out_degree_rank",
    "personalized_rank",
    "point_input",
    "prepare_graph",
    "prepare_store",
    "radius_graph",
    "rank_graph",
    "rank_many",
    "rank_store",
    "rank_to_accuracy",
    "ranked_report",
    "read_gml",
    "read_zip_members",
    "restore_labels",
    "reverse_edges",
    "scored_graph",
    "to_directed",
]

# Pickle the helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
